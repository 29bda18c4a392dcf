"""Analyze dispute concentration by year, segment and merchant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    year,
)

from riskframe.operators.frames import get_top_rows
from riskframe.operators.labels import PAIR_COUNTS, flag_disputed_orders
from riskframe.sources.schemas import LABEL, PURCHASED_AT

SEGMENT_DIMENSIONS = ("payment_type", "order_channel", "transaction_status")
MIN_TRANSACTIONS = 20
TOP_MERCHANTS = 10
Z_95_PERCENT = 1.96


def _compute_dispute_rates(counts: DataFrame, *group_cols: str) -> DataFrame:
    totals = counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in PAIR_COUNTS)
    )
    return totals.withColumn(
        "dispute_rate", col("disputed_count") / col("transaction_count")
    )


def summarize_purchase_years(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute yearly counts and first and last purchase times, for all and for disputed orders."""
    dated_orders = orders.select("order_id", PURCHASED_AT).filter(
        isnotnull(PURCHASED_AT)
    )
    disputed_purchase_time = when(col(LABEL) == 1, col(PURCHASED_AT))
    return (
        flag_disputed_orders(dated_orders, disputes)
        .groupBy(year(PURCHASED_AT).alias("purchase_year"))
        .agg(
            count("*").alias("order_count"),
            F.sum(LABEL).alias("disputed_count"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.min(disputed_purchase_time).alias("first_disputed_purchase"),
            F.max(disputed_purchase_time).alias("last_disputed_purchase"),
        )
    )


def yearly_counts(yearly_summary: DataFrame) -> DataFrame:
    """Select total and disputed order counts from ``summarize_purchase_years``, sorted by year."""
    return yearly_summary.select(
        "purchase_year", "order_count", "disputed_count"
    ).orderBy("purchase_year")


def purchase_range(yearly_summary: DataFrame) -> DataFrame:
    """Return the overall first and last purchase times from ``summarize_purchase_years``."""
    agg_funcs = {
        "first_purchase": F.min,
        "last_purchase": F.max,
        "first_disputed_purchase": F.min,
        "last_disputed_purchase": F.max,
    }
    return yearly_summary.agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )


def segment_rates(
    counts: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute segment dispute rates from ``count_labelled_pairs``, highest first per dimension."""
    segments = counts.unpivot(
        list(PAIR_COUNTS), list(dimensions), "dimension", "segment"
    ).dropna()
    rates = _compute_dispute_rates(segments, "dimension", "segment")
    return rates.orderBy("dimension", desc("dispute_rate"), "segment")


def merchant_rates(counts: DataFrame) -> DataFrame:
    """Compute dispute rates per merchant ID, including null, from ``count_labelled_pairs``."""
    return _compute_dispute_rates(counts, "merchant_id")


def filter_established_merchants(
    rates: DataFrame, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Filter ``merchant_rates`` to non-null merchants with enough payments for a reliable rate."""
    has_min_transactions = col("transaction_count") >= min_transactions
    return rates.filter(isnotnull("merchant_id") & has_min_transactions)


def overall_rate(rates: DataFrame) -> DataFrame:
    """Return one row with the dispute rate across all payments in ``merchant_rates``."""
    dispute_rate = try_divide(F.sum("disputed_count"), F.sum("transaction_count"))
    return rates.agg(dispute_rate.alias("overall_rate"))


def rate_dispersion(
    rates: DataFrame, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Return one row with the unweighted sample standard deviation of established merchant rates."""
    stddev = stddev_samp("dispute_rate").alias("merchant_rate_std")
    return filter_established_merchants(rates, min_transactions).agg(stddev)


def top_merchants(
    rates: DataFrame,
    limit: int = TOP_MERCHANTS,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return the established merchants with the highest dispute rates, plus the overall rate."""
    sort_keys = [-col("dispute_rate"), col("merchant_id")]
    top_df = get_top_rows(
        filter_established_merchants(rates, min_transactions), sort_keys, limit
    ).drop("disputed_count")
    return top_df.withColumn("overall_rate", overall_rate(rates).scalar())


def rate_z_test(
    rates: DataFrame, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Run a z-test of each established merchant's dispute count against the overall rate."""
    merchants = filter_established_merchants(rates, min_transactions).withColumn(
        "p", overall_rate(rates).scalar()
    )
    expected = col("transaction_count") * col("p")
    z_score = try_divide(
        col("disputed_count") - expected, sqrt(expected * (1 - col("p")))
    )
    verdict = when(z_score > Z_95_PERCENT, "high").when(z_score < -Z_95_PERCENT, "low")
    return merchants.select(
        "merchant_id",
        "transaction_count",
        "disputed_count",
        expected.alias("expected_count"),
        z_score.alias("z_score"),
        verdict.otherwise("chance").alias("verdict"),
    )
