"""Per-column statistics of the joined table, computed without running the full join.

Duplicate keys on both sides of a join cause fan-out. Each column comes from only one side,
though, so its distribution is that of the side's own rows, weighted by their join multiplicity.
The cost therefore scales with the inputs, regardless of the size of the join output.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from riskframe.functions.columns import indicator, null_to_zero
from riskframe.operators.frames import union_all
from riskframe.operators.joins import lookup_join
from riskframe.operators.labels import DISPUTE_MATCHES, ORDER_MATCHES, with_match_counts
from riskframe.sources.scratch import materialize

DISPUTED_ROWS = "disputed_rows"
UNDISPUTED_ROWS = "undisputed_rows"


def joined_row_weight() -> Column:
    """Return the total weight of a ``weight_by_join_multiplicity`` row, which is at least one."""
    return col(DISPUTED_ROWS) + col(UNDISPUTED_ROWS)


def weight_by_join_multiplicity(
    transactions: DataFrame,
    orders: DataFrame,
    disputes: DataFrame,
    *histories: DataFrame
) -> list[DataFrame]:
    """Return payments, orders and each history with ``disputed_rows`` and ``undisputed_rows``.

    These weights count a row's occurrences in ``join_and_label`` followed by ``attach_histories``.
    As in that join, unpaid orders are excluded and unmatched payments have nulls on the other
    sides. Each history must have one row per order row. The payments are materialized, so pass
    only the required columns.
    """
    payments = materialize(with_match_counts(transactions, orders, disputes))

    def build_weight_columns(num_order_tables: int) -> dict[str, Column]:
        fan_out = math.prod([coalesce(ORDER_MATCHES, lit(1))] * num_order_tables)
        return {
            DISPUTED_ROWS: null_to_zero(DISPUTE_MATCHES) * fan_out,
            UNDISPUTED_ROWS: indicator(isnull(DISPUTE_MATCHES)).cast("long") * fan_out,
        }

    order_weight_cols = build_weight_columns(len(histories))
    matched_payments = payments.filter(isnotnull(ORDER_MATCHES))
    order_weights_df = matched_payments.groupBy(
        col("canonical_order_id").alias("order_id")
    ).agg(*(F.sum(weight).alias(name) for name, weight in order_weight_cols.items()))
    unmatched_payments = payments.filter(isnull(ORDER_MATCHES)).withColumns(
        order_weight_cols
    )

    def attach_weights(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, order_weights_df, ["order_id"], stand_in=orders)
        return union_all(
            [
                joined_df.dropna(subset=DISPUTED_ROWS),
                unmatched_payments.select(*order_weight_cols),
            ]
        )

    weighted_payments = payments.withColumns(
        build_weight_columns(len(histories) + 1)
    ).drop(ORDER_MATCHES, DISPUTE_MATCHES)
    return [weighted_payments, *map(attach_weights, (orders, *histories))]
