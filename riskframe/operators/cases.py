"""Look up individual audit trail cases for analysts acting on a decision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, expr, inline, lit

from riskframe.functions.columns import content_hash, quoted
from riskframe.operators.frames import get_top_rows
from riskframe.operators.running import count_before, running_totals
from riskframe.sources.schemas import ACTUAL, DECISION, SCORE
from riskframe.sources.tables import present_columns, require_columns

PAGE_SIZE = 200

_OUTCOME_COLUMNS = ("position", SCORE, ACTUAL, DECISION)


def assign_case_ids(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Prepend a sequential ``case_id`` column, ordered by transaction ID and content hash.

    ``df`` must contain the same rows as the materialized ``decisions``, with any added columns.
    IDs are deterministic except among identical rows.
    """
    sort_keys = [col("transaction_id"), content_hash(sorted(decisions.columns))]
    numbered_df = running_totals(
        df, [], sort_keys, {"case_id": count_before()}, stand_in=decisions
    )
    return numbered_df.select("case_id", *map(quoted, df.columns))


def get_first_cases(audit_trail: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the full rows with the lowest case IDs, with a zero-based ``position``.

    Only the ID column is fully scanned. Other columns are read only where those IDs are stored.
    """
    require_columns(audit_trail, ["case_id"], "The audit trail")
    lowest_ids = audit_trail.select("case_id").orderBy("case_id").limit(limit)
    (last_id,) = lowest_ids.agg(F.max("case_id")).first()
    return get_top_rows(
        audit_trail.filter(col("case_id") <= last_id), [col("case_id")], limit, first=0
    )


def find_case(audit_trail: DataFrame, case_id: int) -> DataFrame:
    """Return the case with the given ID, or an empty DataFrame if it is not found."""
    require_columns(audit_trail, ["case_id"], "The audit trail")
    return audit_trail.filter(col("case_id") == case_id)


def find_payment_cases(audit_trail: DataFrame, transaction_id: int | str) -> DataFrame:
    """Return all cases for a payment, or an empty DataFrame if it is not found."""
    require_columns(audit_trail, ["case_id", "transaction_id"], "The audit trail")
    lookup_key = lit(transaction_id).try_cast(
        audit_trail.schema["transaction_id"].dataType
    )
    return audit_trail.filter(col("transaction_id") == lookup_key)


def find_riskiest_case(audit_trail: DataFrame) -> DataFrame:
    """Return the case with the highest score, breaking ties by lowest ID."""
    require_columns(audit_trail, ["case_id"], "The audit trail")
    top_row = audit_trail.orderBy(desc(SCORE), "case_id").select("case_id").first()
    return find_case(audit_trail, top_row.case_id) if top_row else audit_trail


def unpivot_case_features(cases: DataFrame) -> DataFrame:
    """Unpivot to one row per case and feature, with the value cast to both double and string."""
    outcome_cols = present_columns(cases, _OUTCOME_COLUMNS)
    feature_cols = [
        name for name in cases.columns if name not in ("case_id", *outcome_cols)
    ]

    def build_array_sql(data_type: str) -> str:
        return f"array({', '.join(f'try_cast({quoted(name)} as {data_type})' for name in feature_cols)})"

    fields = arrays_zip(
        lit(feature_cols).alias("field"),
        expr(build_array_sql("double")).alias("field_number"),
        expr(build_array_sql("string")).alias("field_text"),
    )
    unpivoted_df = cases.select("case_id", *outcome_cols, inline(fields))
    return unpivoted_df.select(
        "case_id", "field", *outcome_cols, "field_number", "field_text"
    )
