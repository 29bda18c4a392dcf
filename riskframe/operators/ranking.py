"""Ranking metrics for dispute scores: exact ROC and precision-recall curves and their areas.

The functions take cases with a non-null ``risk_score`` and ``actual_disputed``, and aggregate by
``groups``, such as a model name. Scores are never rounded or binned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, try_divide

from riskframe.functions.columns import null_to_zero
from riskframe.operators.frames import add_row_numbers
from riskframe.operators.running import (
    count_before,
    group_sum,
    running_totals,
    sum_before,
    window_totals,
)
from riskframe.sources.schemas import ACTUAL, SCORE
from riskframe.sources.scratch import materialize


def is_positive() -> Column:
    return col(ACTUAL).eqNullSafe(1)


def compute_threshold_counts(
    cases: DataFrame,
    groups: Sequence[str] = (),
    *extra_aggs: Column,
    few_scores: bool = False
) -> DataFrame:
    """Return classification counts per group, using each distinct score as a threshold.

    ``positives`` and ``negatives`` count the cases at the score, ``true_positives`` and
    ``false_positives`` those at or above it, and ``all_positives`` and ``all_negatives`` the
    whole group. ``higher_scores`` counts the distinct scores above it. ``extra_aggs`` adds
    aggregates per score. Set ``few_scores`` only if score cardinality per group is bounded.
    """
    score_counts_df = cases.groupBy(*groups, SCORE).agg(
        count_if(is_positive()).alias("positives"),
        count_if(~is_positive()).alias("negatives"),
        *extra_aggs,
    )
    return accumulate_threshold_counts(score_counts_df, groups, few_scores)


def accumulate_threshold_counts(
    score_counts_df: DataFrame, groups: Sequence[str] = (), few_scores: bool = False
) -> DataFrame:
    """Build the ``compute_threshold_counts`` output from pre-aggregated counts.

    The input has one row per group and score, with ``positives`` and ``negatives`` columns.
    """
    aggs = {
        "higher_scores": count_before(),
        "true_positives": sum_before("positives"),
        "false_positives": sum_before("negatives"),
        "all_positives": group_sum("positives"),
        "all_negatives": group_sum("negatives"),
    }
    score_desc = [-col(SCORE)]
    if few_scores:
        cumulative_df = window_totals(score_counts_df, groups, score_desc, aggs)
    else:
        cumulative_df = running_totals(
            materialize(score_counts_df), groups, score_desc, aggs
        )
    return cumulative_df.withColumns(
        {
            "true_positives": col("true_positives") + col("positives"),
            "false_positives": col("false_positives") + col("negatives"),
        }
    )


def _precision() -> Column:
    return col("true_positives") / (col("true_positives") + col("false_positives"))


def compute_auc_metrics(
    thresholds_df: DataFrame, groups: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, ROC-AUC and average precision from ``compute_threshold_counts`` output.

    Tied scores count half in the AUC. Average precision is step-wise, not trapezoidal.
    """
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(negatives * (col("true_positives") - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return thresholds_df.groupBy(*groups).agg(
        null_to_zero(F.sum(positives + negatives)).alias("cases"),
        null_to_zero(F.sum(positives)).alias("positives"),
        null_to_zero(F.sum(negatives)).alias("negatives"),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(F.sum(positives * _precision()), F.sum(positives)).alias(
            "average_precision"
        ),
        *extra_aggs,
    )


def ranking_quality(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return class counts, ``roc_auc`` and ``average_precision`` per group; null if undefined."""
    return compute_auc_metrics(compute_threshold_counts(cases, groups), groups)


def rank_by_auc(cases: DataFrame, model: str) -> DataFrame:
    """Return each model's ranking metrics and its ``position`` by descending ROC-AUC."""
    sort_keys = [isnull("roc_auc"), -col("roc_auc"), col(model)]
    ranked_df = add_row_numbers(ranking_quality(cases, [model]), sort_keys)
    return ranked_df.select(
        model, "cases", "positives", "roc_auc", "average_precision", "position"
    )


def compute_curve_points(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return all ROC and precision-recall curve points, numbered by descending score."""
    return compute_threshold_counts(cases, groups).select(
        *groups,
        (col("higher_scores") + 1).alias("position"),
        col(SCORE).alias("threshold"),
        "true_positives",
        "false_positives",
        _precision().alias("precision_value"),
        try_divide("true_positives", "all_positives").alias("recall_value"),
        try_divide("false_positives", "all_negatives").alias("false_positive_rate"),
    )
