"""Data quality audit jobs for the label and the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import concentration, integrity, labels, timing
from riskframe.operators.concentration import (
    MIN_TRANSACTIONS,
    SEGMENT_DIMENSIONS,
    TOP_MERCHANTS,
)
from riskframe.operators.frames import concat_summary_columns
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import DISPUTES, ORDERS, RAW_TABLES
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Output, Workspace

TIMING_AUDIT = "dispute_timing"
TARGET_AUDIT = "dispute_target"


def timing_stage(inputs: Inputs, workspace: Workspace, reuse: bool = True) -> DataFrame:
    """Return the timing audit summary, computing and saving it if needed."""
    if not (reuse and workspace.is_current(TIMING_AUDIT, inputs, [DISPUTES, ORDERS])):
        signatures = inputs.signatures(DISPUTES, ORDERS)
        with scratch_scope(inputs.spark):
            timeline = timing.dispute_timeline(inputs.disputes(), inputs.orders())
            workspace.finish(
                TIMING_AUDIT, {"summary": timing.timing_summary(timeline)}, signatures
            )
    return workspace.report(TIMING_AUDIT, "summary")


def target_stage(inputs: Inputs, workspace: Workspace, reuse: bool = True) -> DataFrame:
    """Return the label audit summary, computing and saving it if needed."""
    if not (reuse and workspace.is_current(TARGET_AUDIT, inputs, RAW_TABLES)):
        signatures = inputs.signatures(*RAW_TABLES)
        with scratch_scope(inputs.spark):
            reports = _target_reports(*inputs.raw_tables(strict=True))
            workspace.finish(TARGET_AUDIT, reports, signatures)
    return workspace.report(TARGET_AUDIT, "summary")


def _target_reports(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> dict[str, DataFrame]:
    group_by = ["merchant_id", *SEGMENT_DIMENSIONS]
    counts, yearly_stats = run_concurrently(
        orders.sparkSession,
        lambda: materialize(
            labels.count_labelled_pairs(transactions, orders, disputes, group_by)
        ),
        lambda: materialize(concentration.summarize_purchase_years(orders, disputes)),
    )
    rates = concentration.merchant_rates(counts)
    return {
        "summary": concat_summary_columns(
            integrity.key_summary(transactions, orders, disputes),
            concentration.purchase_range(yearly_stats),
            concentration.overall_rate(rates),
            concentration.rate_dispersion(rates),
        ),
        "years": concentration.yearly_counts(yearly_stats),
        "segments": concentration.segment_rates(counts),
        "top_merchants": concentration.top_merchants(rates),
    }


def _merchant_rates(spark: SparkSession, source: Source) -> DataFrame:
    tables = Inputs.of(spark, source).raw_tables()
    return concentration.merchant_rates(
        labels.count_labelled_pairs(*tables, ["merchant_id"])
    )


def audit_dispute_timing(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Check that disputes open after delivery; otherwise delivery features would leak the label."""
    return timing_stage(
        Inputs.of(spark, source), Workspace.of(spark, output), reuse=False
    )


def audit_dispute_target(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Audit the label: class balance, duplicate IDs, time coverage and merchant concentration.

    Returns a one-row summary, and also reports orders per year, segment rates and top merchants.
    """
    return target_stage(
        Inputs.of(spark, source), Workspace.of(spark, output), reuse=False
    )


def dispute_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each dispute's open time with its order's purchase and delivery times."""
    inputs = Inputs.of(spark, source)
    return timing.dispute_timeline(inputs.disputes(), inputs.orders())


def yearly_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and disputed orders per purchase year, to show if disputes cluster in time."""
    inputs = Inputs.of(spark, source)
    yearly_stats = concentration.summarize_purchase_years(
        inputs.orders(), inputs.disputes()
    )
    return concentration.yearly_counts(yearly_stats)


def segment_dispute_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare dispute rates across payment types, order channels and transaction statuses."""
    tables = Inputs.of(spark, source).raw_tables()
    return concentration.segment_rates(
        labels.count_labelled_pairs(*tables, SEGMENT_DIMENSIONS)
    )


def merchant_dispute_rates(
    spark: SparkSession, source: Source, *, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Return the dispute rate of each merchant with at least ``min_transactions`` payments."""
    rates = _merchant_rates(spark, source)
    return concentration.filter_established_merchants(rates, min_transactions)


def top_dispute_merchants(
    spark: SparkSession,
    source: Source,
    *,
    count: int = TOP_MERCHANTS,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return the merchants with the highest dispute rates, along with the overall rate."""
    rates = materialize(_merchant_rates(spark, source))
    return concentration.top_merchants(rates, count, min_transactions)


def merchant_rate_noise_test(
    spark: SparkSession, source: Source, *, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Run a z-test on merchant dispute rates to distinguish outliers from sampling noise."""
    rates = materialize(_merchant_rates(spark, source))
    return concentration.rate_z_test(rates, min_transactions)


def join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report table sizes, unmatched rows and join fan-out caused by duplicate IDs."""
    return labels.join_coverage(*Inputs.of(spark, source).raw_tables())


def label_definition_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the dispute rate across the four label definitions used by jobs."""
    return labels.compare_label_definitions(*Inputs.of(spark, source).raw_tables())


def repeated_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate IDs and multi-dispute payments, separating exact duplicates from conflicts."""
    return integrity.find_duplicate_keys(*Inputs.of(spark, source).raw_tables())


def broken_link_report(spark: SparkSession, source: Source) -> DataFrame:
    """List payments and disputes with missing, orphaned or inconsistent foreign keys."""
    return integrity.find_referential_violations(*Inputs.of(spark, source).raw_tables())
