"""Jobs that train, save and inspect the production model."""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.models.risk_model import RiskModel
from riskframe.models.training import TOP_COEFFICIENTS, TrainingResult, train
from riskframe.operators import splits
from riskframe.operators.classification import classification_report, confusion_matrix
from riskframe.operators.features import (
    FEATURE_INPUTS,
    FeatureEncoding,
    feature_columns,
)
from riskframe.operators.frames import concat_summary_columns, union_all
from riskframe.operators.labels import join_and_label
from riskframe.operators.ranking import ranking_quality
from riskframe.operators.review import REVIEW_SHARE, decision_at, decision_counts
from riskframe.plans.datasets import joined_stage
from riskframe.plans.features import feature_stage, saved_encoding
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import ACTUAL, CUTOFF, DECISION, LABEL, ROW_IDS, SCORE
from riskframe.sources.scratch import materialize
from riskframe.sources.versions import Version
from riskframe.sources.workspace import Output, Workspace

TRAINING = "training"
MODEL = "model"
AUDIT_TRAIL = "audit_trail"


def prepare_training_data(
    transactions: DataFrame,
    orders: DataFrame,
    disputes: DataFrame,
    condition: Column | bool = True,
) -> tuple[DataFrame, FeatureEncoding]:
    """Return the joined training data and its fitted encoding, without writing stage tables."""
    numeric_columns = (*feature_columns(transactions), *feature_columns(orders))
    training_columns = {
        *ROW_IDS,
        *splits.SPLIT_IDS,
        LABEL,
        *FEATURE_INPUTS,
        *numeric_columns,
    }
    available_columns = (
        *transactions.columns,
        *orders.columns,
        *disputes.columns,
        LABEL,
    )
    columns = [
        name for name in dict.fromkeys(available_columns) if name in training_columns
    ]
    joined_df = join_and_label(transactions, orders, disputes, columns)
    joined_df = materialize(joined_df.filter(lit(condition)))
    return joined_df, FeatureEncoding.fit(joined_df)


def _freeze_next_model_version(
    training: TrainingResult, workspace: Workspace, review_share: Fraction
) -> RiskModel:
    latest = workspace.versions(MODEL).latest()
    return training.freeze(
        latest.details["model_id"] + 1 if latest else 1, review_share
    )


def train_and_save(
    features: Version, workspace: Workspace, review_share: Fraction = REVIEW_SHARE
) -> tuple[TrainingResult, RiskModel]:
    """Train on a saved feature table, then save the model, the audit trail and the reports."""
    spark = workspace.spark
    encoding = saved_encoding(features)
    training = train(encoding.vocabulary.collapse(features.read()), encoding)
    model = _freeze_next_model_version(training, workspace, review_share)
    audit_df, _ = run_concurrently(
        spark,
        lambda: workspace.save(AUDIT_TRAIL, training.audit_trail(model.cutoff)),
        lambda: model.save(spark, workspace.location(MODEL)),
    )
    reports = {
        "ranking": partial(ranking_quality, audit_df),
        "classes": partial(classification_report, audit_df),
        "confusion": partial(confusion_matrix, audit_df),
        "decisions": partial(decision_counts, audit_df),
        "top_coefficients": training.top_coefficients,
        "convergence": partial(training.fit.convergence, spark),
    }
    lineage = training_lineage(features, review_share)
    workspace.finish(TRAINING, reports, lineage, [MODEL, AUDIT_TRAIL])
    return training, model


def training_lineage(features: Version, review_share: Fraction) -> list[str]:
    """Return the lineage that a completed training run must match to be reused."""
    return [features.location, f"review share {review_share}"]


def train_risk_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    review_share: Fraction = REVIEW_SHARE,
) -> DataFrame:
    """Train the dispute model, score the holdout set, and save ``model`` and ``audit_trail``.

    Returns every row with its split. Holdout rows also have a score, cutoff and decision.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    features = feature_stage(joined_stage(inputs, workspace), workspace)
    training, model = train_and_save(features, workspace, review_share)
    base_columns = (*ROW_IDS, ACTUAL, splits.SPLIT)
    decision_columns = {CUTOFF: lit(model.cutoff), DECISION: decision_at(model.cutoff)}
    holdout_df = training.held_out.select(*base_columns, SCORE).withColumns(
        decision_columns
    )
    return union_all(
        [holdout_df, training.rows.filter(splits.is_training()).select(*base_columns)]
    )


def top_risk_coefficients(
    spark: SparkSession, source: Source, *, count: int = TOP_COEFFICIENTS
) -> DataFrame:
    """Return the production model's features with the highest unscaled coefficients."""
    joined_df, encoding = prepare_training_data(*Inputs.of(spark, source).raw_tables())
    return train(encoding.index(joined_df), encoding).top_coefficients(count)


def reload_and_rescore(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Train, save and reload ``model``, then score every raw payment with both instances.

    Matching scores confirm that all fitted state was persisted.
    """
    workspace = Workspace.of(spark, output)
    joined_df, encoding = prepare_training_data(*Inputs.of(spark, source).raw_tables())
    trained = _freeze_next_model_version(
        train(encoding.index(joined_df), encoding), workspace, REVIEW_SHARE
    )
    trained.save(spark, workspace.location(MODEL))
    reloaded = RiskModel.load(spark, workspace.location(MODEL))

    return reloaded.score(
        trained.with_score(joined_df.drop(LABEL), "trained_score")
    ).select(
        *ROW_IDS,
        "trained_score",
        col(SCORE).alias("reloaded_score"),
        lit(reloaded.cutoff).alias(CUTOFF),
        decision_at(reloaded.cutoff).alias(DECISION),
    )


def split_leakage_check(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether splitting an order's payments across train and test sets inflates ROC AUC."""
    joined_df, encoding = prepare_training_data(*Inputs.of(spark, source).raw_tables())
    features = encoding.index(joined_df)
    schemes = {"by_row": splits.stratified_split, "by_order": splits.grouped_split}

    def evaluate(scheme: str) -> DataFrame:
        training = train(features, encoding, schemes[scheme])
        overlap_df = splits.split_overlap(training.rows)
        metrics_df = ranking_quality(training.held_out)
        return concat_summary_columns(overlap_df, metrics_df).select(
            lit(scheme).alias("scheme"),
            "total_rows",
            "train_rows",
            "test_rows",
            col("shared_groups").alias("shared_orders"),
            "roc_auc",
        )

    return union_all(
        run_concurrently(spark, *(partial(evaluate, scheme) for scheme in schemes))
    )
