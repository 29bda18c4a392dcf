"""Approximate jobs that trade a small, documented error for lower cost on very large tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import estimates
from riskframe.operators.frames import union_all
from riskframe.operators.multiplicity import joined_row_weight
from riskframe.operators.review import REVIEW_SHARE
from riskframe.plans.datasets import load_weighted_tables
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    ENTITY_IDS,
    HOLDOUT_SCORES,
    MODEL_NAME,
    RAW_NUMERIC_FEATURES,
    RAW_TABLES,
)
from riskframe.sources.tables import present_columns


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and tertiles of the six raw numeric features, within 0.1% rank error."""
    weighted_df = union_all(
        load_weighted_tables(Inputs.of(spark, source), RAW_NUMERIC_FEATURES)
    )
    return estimates.estimate_quantiles(
        weighted_df, RAW_NUMERIC_FEATURES, joined_row_weight()
    )


def approx_key_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of each ID column in the raw tables, with about 1% error."""
    tables = zip(RAW_TABLES, Inputs.of(spark, source).raw_tables())
    ids_by_table = {
        spec.name: df.select(present_columns(df, ENTITY_IDS)) for spec, df in tables
    }
    return estimates.estimate_distinct_keys(ids_by_table)


def approx_review_cutoff(
    spark: SparkSession, source: Source, *, review_share: Fraction = REVIEW_SHARE
) -> DataFrame:
    """Estimate each model's review cutoff, with exact escalation and captured dispute counts."""
    cases = Inputs.of(spark, source).read(HOLDOUT_SCORES)
    return estimates.estimate_cutoffs(cases, [MODEL_NAME], review_share)


def approx_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision without shuffling its scores."""
    cases = Inputs.of(spark, source).read(HOLDOUT_SCORES)
    metrics = estimates.estimate_ranking_quality(cases, [MODEL_NAME]).drop("negatives")
    return metrics.withColumnsRenamed(
        {"roc_auc": "auc_estimate", "average_precision": "average_precision_estimate"}
    )
