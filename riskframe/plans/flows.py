"""The two end-to-end pipelines. On a rerun, both resume from the first incomplete stage.

A stage is complete only if it saved its reports, which is its last step, and its inputs have
not changed since. ``fresh`` reruns every stage and overwrites the previous outputs.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskframe.errors import InputError
from riskframe.models.comparison import FOREST_MODEL
from riskframe.models.forest import MAX_TRAINING_ROWS, TREES, Forest
from riskframe.models.risk_model import RiskModel
from riskframe.operators.bootstrap import RESAMPLES
from riskframe.operators.frames import concat_summary_columns
from riskframe.operators.review import REVIEW_SHARE
from riskframe.plans.audit_trail import metrics_stage
from riskframe.plans.audits import target_stage, timing_stage
from riskframe.plans.datasets import joined_stage
from riskframe.plans.experiments import comparison_stage
from riskframe.plans.features import feature_stage
from riskframe.plans.history import history_stage
from riskframe.plans.training import (
    AUDIT_TRAIL,
    MODEL,
    TRAINING,
    train_and_save,
    training_lineage,
)
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    CUSTOMER_HISTORY,
    CUTOFF,
    DECISION_TRAIL,
    JOINED,
    MERCHANT_HISTORY,
    MODEL_NAME,
)
from riskframe.sources.scratch import scratch_scope
from riskframe.sources.workspace import Output, Workspace


def _with_workspace_audit_trail(inputs: Inputs, workspace: Workspace) -> Inputs:
    """Return a copy of the inputs using the audit trail of the workspace's latest training run."""
    if workspace.versions(AUDIT_TRAIL).latest() is None:
        raise InputError(
            "Neither source nor output holds an audit trail. Train a model first."
        )
    trail_path = workspace.location(AUDIT_TRAIL)
    return replace(
        inputs, locations={**inputs.locations, DECISION_TRAIL.name: trail_path}
    )


def run_core_flow(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    fresh: bool = False,
    review_share: Fraction = REVIEW_SHARE,
) -> DataFrame:
    """Build a model and audit trail from the raw tables, and return the review metrics.

    Saves ``joined``, ``features``, ``model`` and ``audit_trail``, each built from the previous one.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    # Reading validates the required columns, so invalid input fails before any stage runs.
    inputs.raw_tables()
    joined = joined_stage(inputs, workspace, reuse=not fresh)
    features = feature_stage(joined, workspace)
    if not workspace.is_finished(TRAINING, training_lineage(features, review_share)):
        with scratch_scope(spark):
            train_and_save(features, workspace, review_share)
    metrics, model, join_stats = run_concurrently(
        spark,
        lambda: metrics_stage(
            _with_workspace_audit_trail(inputs, workspace), workspace
        ),
        lambda: RiskModel.load(spark, workspace.location(MODEL)),
        lambda: workspace.report(JOINED.name, "matches"),
    )
    return concat_summary_columns(join_stats, metrics).select(
        "joined_rows",
        "disputed_rows",
        lit(len(model.coefficients)).alias("feature_count"),
        col("total").alias("test_rows"),
        col("disputed").alias("test_disputed"),
        lit(model.cutoff).alias(CUTOFF),
        "reviewed",
        "caught",
        "review_precision",
        "review_recall",
        "review_lift",
        "roc_auc",
        "average_precision",
    )


def run_investigation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    fresh: bool = False,
    trees: int = TREES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Run both audits, both histories, the model comparison and the business metrics in order.

    Returns a one-row summary. Reads the audit trail from the source, falling back to a previous
    training run in the output directory. Does not modify the audit trail or the model.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    reuse = not fresh
    if not inputs.find(DECISION_TRAIL):
        inputs = _with_workspace_audit_trail(inputs, workspace)

    timing = timing_stage(inputs, workspace, reuse)
    target = target_stage(inputs, workspace, reuse)
    history_stage(CUSTOMER_HISTORY.name, inputs, workspace, reuse)
    history_stage(MERCHANT_HISTORY.name, inputs, workspace, reuse)
    forest = Forest(trees, max_training_rows)
    comparison = comparison_stage(inputs, workspace, forest, resamples, reuse)
    metrics = metrics_stage(inputs, workspace, reuse)

    def read_cold_start_share(stage: str, alias: str) -> DataFrame:
        return workspace.report(stage, "cold_start").select(
            col("cold_start_share").alias(alias)
        )

    def get_model_metric(model_name: str, metric: str) -> Column:
        return F.max(when(col(MODEL_NAME) == model_name, col(metric)))

    return concat_summary_columns(
        timing.select("after_share", "before_purchase"),
        target.select("dispute_rate", "merchant_rate_std"),
        read_cold_start_share(CUSTOMER_HISTORY.name, "new_customer_share"),
        read_cold_start_share(MERCHANT_HISTORY.name, "new_merchant_share"),
        comparison.agg(
            get_model_metric("A", "roc_auc").alias("auc_current"),
            get_model_metric("B", "roc_auc").alias("auc_customer"),
            get_model_metric("D", "roc_auc").alias("auc_merchant"),
            get_model_metric(FOREST_MODEL, "roc_auc").alias("auc_forest"),
            get_model_metric(FOREST_MODEL, "auc_lower").alias("auc_lower"),
            get_model_metric(FOREST_MODEL, "auc_upper").alias("auc_upper"),
        ),
        metrics.select("review_lift"),
    )
