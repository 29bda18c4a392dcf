"""Order features computed from the previous orders of the same customer or merchant.

Orders are sorted by purchase time, nulls last, with ties broken by ascending order id. Previous
orders contribute their final outcome, even if it only became known later; see ``point_in_time``
for history features without this look-ahead bias.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from riskframe.functions.columns import days_between, nulls_last, null_to_zero
from riskframe.operators.frames import count_rows
from riskframe.operators.joins import equi_join
from riskframe.operators.labels import flag_disputed_orders, with_order_values
from riskframe.operators.running import (
    count_before,
    max_before,
    running_totals,
    sum_before,
)
from riskframe.sources.schemas import (
    CUSTOMER_HISTORY,
    LABEL,
    MERCHANT_HISTORY,
    PURCHASED_AT,
)

DELIVERY_DELAY = "delivery_delay_days"
CUSTOMER_INPUTS = (
    "order_id",
    "customer_id",
    PURCHASED_AT,
    "order_status",
    DELIVERY_DELAY,
)
MERCHANT_INPUTS = ("order_id", "merchant_id", PURCHASED_AT)


def mask_undefined_features(
    is_defined: Column, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Set each feature to null on rows where ``is_defined`` is not true."""
    return {name: when(is_defined, value) for name, value in features.items()}


def with_customer_history(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the eight customer features to each order row; they are null without a customer id."""
    aggregations = {
        "_orders": count_before(),
        "_spend": sum_before("order_value"),
        "_canceled": sum_before("is_canceled"),
        "_delayed": sum_before("is_delayed"),
        "_delay_days": sum_before(DELIVERY_DELAY),
        "_last_purchase": max_before(PURCHASED_AT),
    }
    # Status and delay break ties between rows that share an order id but differ in value.
    order_by = nulls_last(PURCHASED_AT, "order_id", "order_status", DELIVERY_DELAY)
    enriched_df = with_order_values(orders, transactions)
    totals_df = running_totals(
        enriched_df, ["customer_id"], order_by, aggregations, stand_in=orders
    )
    features = {
        "customer_previous_order_count": col("_orders"),
        "customer_previous_total_spend": col("_spend"),
        "customer_previous_avg_order_value": try_divide("_spend", "_orders"),
        "customer_previous_cancel_count": col("_canceled"),
        "customer_previous_cancellation_rate": try_divide("_canceled", "_orders"),
        "customer_previous_avg_delivery_delay": when(
            isnotnull(DELIVERY_DELAY), try_divide("_delay_days", "_orders")
        ),
        "customer_previous_delayed_order_rate": try_divide("_delayed", "_orders"),
        "customer_days_since_previous_order": days_between(
            col("_last_purchase"), col(PURCHASED_AT)
        ),
    }
    features_df = totals_df.withColumns(
        mask_undefined_features(isnotnull("customer_id"), features)
    )
    return features_df.drop(*aggregations, "order_value", "is_canceled", "is_delayed")


def customer_history(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return ``order_id`` and the eight customer features for each order row."""
    features_df = with_customer_history(orders.select(*CUSTOMER_INPUTS), transactions)
    return features_df.select(CUSTOMER_HISTORY.columns)


def merchant_features(
    previous_order_count: Column, previous_dispute_count: Column
) -> dict[str, Column]:
    """Build the three merchant features from the counts; they are null without a merchant id."""
    features = {
        "merchant_previous_order_count": previous_order_count,
        "merchant_previous_dispute_count": previous_dispute_count,
        "merchant_previous_dispute_rate": try_divide(
            previous_dispute_count, previous_order_count
        ),
    }
    return mask_undefined_features(isnotnull("merchant_id"), features)


def with_merchant_history(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add the order's own ``is_disputed`` and the three merchant features to each order row."""
    aggregations = {"_orders": count_before(), "_disputed": sum_before(LABEL)}
    flagged_df = flag_disputed_orders(orders, disputes)
    order_by = nulls_last(PURCHASED_AT, "order_id")
    totals_df = running_totals(
        flagged_df, ["merchant_id"], order_by, aggregations, stand_in=orders
    )
    return totals_df.withColumns(merchant_features(*map(col, aggregations))).drop(
        *aggregations
    )


def merchant_history(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return ``order_id`` and the three merchant features for each order row."""
    features_df = with_merchant_history(orders.select(*MERCHANT_INPUTS), disputes)
    return features_df.select(MERCHANT_HISTORY.columns)


def attach_histories(
    joined_df: DataFrame,
    *histories: DataFrame,
    transactions: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Left join each history table to ``joined_df`` on the order id.

    If the inputs are not materialized, pass their source ``transactions`` and ``orders`` so that
    hot keys can be detected without computing the inputs twice.
    """
    # Joining on the payment's foreign key reuses the partitioning from its join with the orders.
    join_key = "canonical_order_id"
    left_stand_in = transactions or joined_df
    for history in histories:
        joined_df = equi_join(
            joined_df,
            history.withColumnRenamed("order_id", join_key),
            join_key,
            join_key,
            left_stand_in=left_stand_in,
            right_stand_in=(orders or history).withColumnRenamed("order_id", join_key),
        )
    return joined_df


def cold_start(orders: DataFrame) -> DataFrame:
    """Count order rows with no previous order for their merchant (exactly one per merchant)."""
    counts = count_rows(orders, "rows", ["merchant_id"]).agg(
        null_to_zero(F.sum("rows")).alias("order_rows"),
        count("merchant_id").alias("cold_start_rows"),
        null_to_zero(F.sum(when(isnull("merchant_id"), col("rows")))).alias(
            "unknown_merchant_rows"
        ),
    )
    return counts.withColumn(
        "cold_start_share", try_divide("cold_start_rows", "order_rows")
    )


def first_order_share(history: DataFrame, order_count_col: str) -> DataFrame:
    """Return the count and share of history rows whose previous order count is 0."""
    first_order_count = count_if(col(order_count_col) == 0)
    return history.agg(
        first_order_count.alias("cold_start_rows"),
        try_divide(first_order_count, count("*")).alias("cold_start_share"),
    )
