"""Jobs that build and analyze customer and merchant history features for each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, isnotnull, posexplode

from riskframe.functions.columns import to_double_array
from riskframe.operators import history, point_in_time
from riskframe.operators.frames import map_indexes_to_names, table_size, union_all
from riskframe.operators.labels import join_and_label
from riskframe.operators.multiplicity import DISPUTED_ROWS, UNDISPUTED_ROWS
from riskframe.operators.profiles import profile
from riskframe.operators.ranking import accumulate_threshold_counts, compute_auc_metrics
from riskframe.operators.skew import use_small_tasks
from riskframe.plans.datasets import load_weighted_tables
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    ACTUAL,
    ALL_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    CUSTOMER_HISTORY,
    DISPUTES,
    LABEL,
    MERCHANT_FEATURES,
    MERCHANT_HISTORY,
    ORDERS,
    RAW_NUMERIC_FEATURES,
    ROW_IDS,
    SCORE,
    TRANSACTIONS,
)
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.versions import Version
from riskframe.sources.workspace import Output, Report, Workspace

# Columns of the joined table that are compared with the history features.
CURRENT_COLUMNS = (
    *ROW_IDS,
    "canonical_order_id",
    LABEL,
    *RAW_NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
)

_PREVIEW_ROWS = 10
_BUILDERS = {
    CUSTOMER_HISTORY.name: (history.customer_history, TRANSACTIONS),
    MERCHANT_HISTORY.name: (history.merchant_history, DISPUTES),
}


def history_stage(
    name: str, inputs: Inputs, workspace: Workspace, reuse: bool = True
) -> Version:
    """Build or reuse ``customer_history`` or ``merchant_history`` and return its saved version."""
    build, other_table = _BUILDERS[name]
    if not (reuse and workspace.is_current(name, inputs, [ORDERS, other_table])):
        lineage = inputs.signatures(ORDERS, other_table)
        with scratch_scope(inputs.spark):
            df = workspace.save(
                name, build(inputs.orders(strict=True), inputs.read(other_table))
            )
        workspace.finish(name, _history_reports(df), lineage, [name])
    return workspace.saved(name)


def _history_reports(df: DataFrame) -> dict[str, Report]:
    features = df.columns[1:]
    return {
        "size": table_size(df),
        "first_rows": df.orderBy(asc_nulls_last("order_id"), *features).limit(
            _PREVIEW_ROWS
        ),
        "profile": lambda: profile(df, features),
        "cold_start": history.first_order_share(df, features[0]),
    }


def payments_with_history(inputs: Inputs) -> DataFrame:
    """Return the ``CURRENT_COLUMNS`` and eleven history features for each joined row."""
    transactions, orders, disputes = inputs.raw_tables(strict=True)
    joined, *histories = run_concurrently(
        inputs.spark,
        lambda: join_and_label(transactions, orders, disputes, CURRENT_COLUMNS),
        lambda: history.customer_history(orders, transactions),
        lambda: history.merchant_history(orders, disputes),
    )
    return history.attach_histories(
        joined, *histories, transactions=transactions, orders=orders
    )


def build_customer_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Compute eight customer history features per order and save ``customer_history``."""
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    return history_stage(CUSTOMER_HISTORY.name, inputs, workspace, reuse=False).read()


def build_merchant_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Aggregate the merchant's prior orders and disputes per order; save ``merchant_history``."""
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    return history_stage(MERCHANT_HISTORY.name, inputs, workspace, reuse=False).read()


def attach_history_features(spark: SparkSession, source: Source) -> DataFrame:
    """Join each labelled payment's current features with its customer and merchant history."""
    return payments_with_history(Inputs.of(spark, source)).drop("canonical_order_id")


def merchant_cold_start(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many orders have no prior order with the same merchant."""
    return history.cold_start(Inputs.of(spark, source).orders())


def history_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the eleven history features with exact counts, moments and quartiles."""
    transactions, orders, disputes = Inputs.of(spark, source).raw_tables(strict=True)

    def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
        return profile(materialize(df.select(*features)), features)

    with scratch_scope(spark):
        profiles = run_concurrently(
            spark,
            lambda: profile_features(
                history.customer_history(orders, transactions), CUSTOMER_FEATURES
            ),
            lambda: profile_features(
                history.merchant_history(orders, disputes), MERCHANT_FEATURES
            ),
        )
    return union_all(profiles)


def feature_signal_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the univariate dispute ROC-AUC of each numeric current and history feature.

    An AUC near 0.5 means no signal, and one near 0 or 1 suggests target leakage.
    """
    inputs = Inputs.of(spark, source)
    transactions, orders, disputes = inputs.raw_tables(strict=True)
    with use_small_tasks(transactions, orders, disputes):
        histories = run_concurrently(
            spark,
            lambda: history.customer_history(orders, transactions),
            lambda: history.merchant_history(orders, disputes),
        )
        df = union_all(load_weighted_tables(inputs, RAW_NUMERIC_FEATURES, *histories))
        values = posexplode(to_double_array(ALL_NUMERIC_FEATURES)).alias("index", SCORE)
        unpivoted = df.select(DISPUTED_ROWS, UNDISPUTED_ROWS, values).filter(
            isnotnull(SCORE)
        )
        class_counts = unpivoted.groupBy("index", SCORE).agg(
            F.sum(DISPUTED_ROWS).alias("positives"),
            F.sum(UNDISPUTED_ROWS).alias("negatives"),
        )
        metrics = compute_auc_metrics(
            accumulate_threshold_counts(class_counts, ["index"]), ["index"]
        )
        summary = materialize(
            metrics.select("index", "positives", "negatives", "roc_auc")
        )
    return map_indexes_to_names(summary, ALL_NUMERIC_FEATURES, "feature").fillna(
        0, ["positives", "negatives"]
    )


def customer_history_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Build customer history as of each purchase, counting delays only for delivered orders."""
    inputs = Inputs.of(spark, source)
    return point_in_time.known_customer_history(
        inputs.orders(strict=True), inputs.transactions()
    )


def merchant_history_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Build merchant history as of each purchase, counting only disputes already opened."""
    inputs = Inputs.of(spark, source)
    return point_in_time.known_merchant_history(
        inputs.orders(strict=True), inputs.disputes()
    )


def history_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly leakage: disputes counted in merchant history before they were opened."""
    inputs = Inputs.of(spark, source)
    return point_in_time.monthly_leakage(inputs.orders(strict=True), inputs.disputes())
