"""Monitor whether the assumptions behind the model and its review budget still hold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.functions.columns import indicator, ratio_or_zero
from riskframe.operators.frames import union_all
from riskframe.operators.joins import prefilter_by_batch_keys
from riskframe.operators.ranking import is_positive
from riskframe.operators.timing import ORDER_TIMES, daily_timing, dispute_timeline
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    ACTUAL,
    DECISION,
    DECISION_TRAIL,
    DISPUTES,
    OPENED_AT,
    SCORE,
)
from riskframe.sources.scratch import materialize
from riskframe.sources.workspace import Output
from riskframe.streaming.runner import StreamJob


def _daily_totals(days: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in days.columns if name != "opened_day")
    return days.groupBy("opened_day").agg(*sums)


def stream_daily_dispute_timing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Count disputes per day by timing relative to delivery. Late data updates its original day."""
    job = StreamJob.of(
        "dispute_timing", spark, source, output, files_per_batch, poll_seconds
    )
    table = job.table("days", "opened_day")

    def update_daily_counts(disputes: DataFrame, batch_id: int) -> None:
        orders = job.inputs.orders().select(*ORDER_TIMES)
        batch_orders = prefilter_by_batch_keys(
            orders, "order_id", disputes, "canonical_order_id"
        )
        daily_counts = daily_timing(dispute_timeline(disputes, batch_orders))
        table.accumulate(daily_counts, batch_id, _daily_totals)

    job.run(
        update_daily_counts, job.arrivals(DISPUTES, ["canonical_order_id", OPENED_AT])
    )
    return table.read()


def _decision_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(DECISION).agg(
        F.sum("cases").alias("cases"),
        F.sum("disputed").alias("disputed"),
        F.min("min_score").alias("min_score"),
        (F.sum(col("mean_score") * col("cases")) / F.sum("cases")).alias("mean_score"),
        F.max("max_score").alias("max_score"),
    )


def stream_review_monitor(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Stream the audit trail and publish case volume and dispute metrics per decision.

    On the 'escalate' row, the last three columns are the review precision, budget and recall.
    If a job saved the trail, its current version is streamed and metrics are tracked per version.
    """
    inputs, version = Inputs.of(spark, source).at_current_version(DECISION_TRAIL)
    job_name = f"review_monitor/{version}" if version else "review_monitor"
    job = StreamJob.of(job_name, spark, inputs, output, files_per_batch, poll_seconds)
    table = job.table("figures", DECISION)

    def update_metrics(cases: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            return
        score_cols = dict.fromkeys(("min_score", "mean_score", "max_score"), col(SCORE))
        count_cols = {"cases": lit(1), "disputed": indicator(is_positive())}
        case_metrics = cases.withColumns(count_cols | score_cols)
        previous_metrics = [table.read()] if table.exists() else []
        metrics = materialize(
            _decision_totals(union_all([case_metrics, *previous_metrics]))
        )
        total_cases, total_disputed = metrics.agg(
            F.sum("cases"), F.sum("disputed")
        ).first()
        ratio_cols = {
            "dispute_rate": col("disputed") / col("cases"),
            "case_share": col("cases") / total_cases,
            "dispute_share": ratio_or_zero("disputed", lit(total_disputed)),
        }
        table.create(metrics.withColumns(ratio_cols), [batch_id])

    job.run(update_metrics, job.arrivals(DECISION_TRAIL, [DECISION, ACTUAL, SCORE]))
    return table.read()
