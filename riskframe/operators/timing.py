"""Analyze when disputes are opened relative to order purchase and delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from riskframe.functions.columns import days_between
from riskframe.operators.labels import left_join_orders
from riskframe.operators.profiles import profile
from riskframe.sources.schemas import DELIVERED_AT, OPENED_AT, PURCHASED_AT
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import present_columns

DELIVERY_GAP = "days_delivery_minus_dispute"
PURCHASE_GAP = "days_dispute_minus_purchase"
ORDER_TIMES = ("order_id", PURCHASED_AT, DELIVERED_AT)

_GAP_STATISTICS = {
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "maximum",
}


def dispute_timeline(disputes: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join disputes to order timestamps, adding delivery and purchase gaps and ``timing``.

    A dispute appears once per matching order row. 'at_delivery' means the same timestamp, not the
    same day.
    """
    id_cols = present_columns(
        disputes, ["dispute_id", "transaction_id", "canonical_order_id"]
    )
    joined_df = left_join_orders(
        disputes.select(*id_cols, OPENED_AT), orders.select(*ORDER_TIMES)
    )
    opened_at = col(OPENED_AT)
    delivered_at = col(DELIVERED_AT)
    return joined_df.drop("order_id").withColumns(
        {
            DELIVERY_GAP: days_between(opened_at, delivered_at),
            PURCHASE_GAP: days_between(col(PURCHASED_AT), opened_at),
            "timing": when(opened_at < delivered_at, "before_delivery")
            .when(opened_at == delivered_at, "at_delivery")
            .when(opened_at > delivered_at, "after_delivery")
            .otherwise("unknown"),
        }
    )


def timing_counts() -> list[Column]:
    """Return aggregate expressions that count timeline rows in each timing category."""
    delivery_gap = col(DELIVERY_GAP)
    return [
        count("*").alias("total"),
        count_if(delivery_gap > 0).alias("before_delivery"),
        count_if(delivery_gap == 0).alias("at_delivery"),
        count_if(delivery_gap < 0).alias("after_delivery"),
        count_if(isnull(DELIVERED_AT)).alias("missing_delivery"),
        count_if(col(PURCHASE_GAP) < 0).alias("before_purchase"),
    ]


def daily_timing(timeline: DataFrame) -> DataFrame:
    """Aggregate the timing counts by dispute open date."""
    dated_df = timeline.filter(isnotnull(OPENED_AT))
    return dated_df.groupBy(col(OPENED_AT).cast("date").alias("opened_day")).agg(
        *timing_counts()
    )


def timing_summary(timeline: DataFrame) -> DataFrame:
    """Return one row with the timing counts, their shares and summary statistics for both gaps."""
    gaps = materialize(timeline.select(DELIVERED_AT, DELIVERY_GAP, PURCHASE_GAP))
    profile_rows = profile(gaps, [DELIVERY_GAP, PURCHASE_GAP]).collect()
    profiles = {row.feature: row for row in profile_rows}

    def build_stat_columns(prefix: str, gap_col: str) -> list[Column]:
        return [
            lit(profiles[gap_col][field]).cast("double").alias(f"{prefix}_{name}")
            for name, field in _GAP_STATISTICS.items()
        ]

    counts = gaps.agg(
        *timing_counts(),
        count(DELIVERY_GAP).alias("both_dates"),
        count(PURCHASE_GAP).alias("purchase_gap_count"),
    )
    timings = ("before", "at", "after")
    return counts.select(
        "total",
        "missing_delivery",
        try_divide("missing_delivery", "total").alias("missing_share"),
        "both_dates",
        *(f"{t}_delivery" for t in timings),
        *(
            try_divide(f"{t}_delivery", "both_dates").alias(f"{t}_share")
            for t in timings
        ),
        *build_stat_columns("delivery_gap", DELIVERY_GAP),
        "purchase_gap_count",
        *build_stat_columns("purchase_gap", PURCHASE_GAP),
        "before_purchase",
    )
