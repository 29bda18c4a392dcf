"""Jobs that evaluate multiple models using their scores on the same holdout set."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from riskframe.operators import bootstrap, ranking, review
from riskframe.operators.bootstrap import RESAMPLES
from riskframe.operators.calibration import calibrate, fit_calibration
from riskframe.operators.classification import confusion_matrix
from riskframe.operators.review import MISS_COSTS, REVIEW_SHARE
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import ACTUAL, CUTOFF, HOLDOUT_SCORES, MODEL_NAME, SCORE
from riskframe.sources.workspace import Output, Workspace


def _scores(spark: SparkSession, source: Source) -> DataFrame:
    return Inputs.of(spark, source).read(HOLDOUT_SCORES)


def rank_models(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the models by exact ROC-AUC and report their average precision."""
    return ranking.rank_by_auc(_scores(spark, source), MODEL_NAME)


def confusion_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's confusion matrix at the 0.5 threshold."""
    return confusion_matrix(_scores(spark, source), [MODEL_NAME])


def threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return ranking.compute_curve_points(_scores(spark, source), [MODEL_NAME])


def cost_based_cutoff(
    spark: SparkSession, source: Source, *, miss_costs: Sequence[int] = MISS_COSTS
) -> DataFrame:
    """Find each model's minimum-cost cutoff for each value in ``miss_costs``.

    Each value is the cost of a missed dispute as a multiple of the cost of one review.
    """
    return review.find_min_cost_cutoffs(
        _scores(spark, source), [MODEL_NAME], miss_costs
    )


def review_decisions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    review_share: Fraction = REVIEW_SHARE,
) -> DataFrame:
    """Escalate each model's highest-risk cases (10% by default) and save ``review_decisions``."""
    cases = _scores(spark, source).select(MODEL_NAME, "case_id", SCORE)
    decisions = review.decide_by_budget(cases, [MODEL_NAME], review_share)
    return Workspace.of(spark, output).save("review_decisions", decisions)


def calibrate_risk_scores(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Convert each model's class-balanced scores into calibrated probabilities.

    The mapping is saved as ``calibration``, which ``calibrate`` can apply to new scores.
    """
    cases = _scores(spark, source).select(MODEL_NAME, "case_id", SCORE, ACTUAL)
    mapping = Workspace.of(spark, output).save(
        "calibration", fit_calibration(cases, [MODEL_NAME])
    )
    return calibrate(cases, mapping, [MODEL_NAME])


def merchant_review_queue(
    spark: SparkSession, source: Source, *, review_share: Fraction = REVIEW_SHARE
) -> DataFrame:
    """Build a ranked review queue of each merchant's highest-risk cases (10% by default)."""
    id_cols = (MODEL_NAME, "case_id", "merchant_id")
    cases = (
        _scores(spark, source).select(*id_cols, SCORE).filter(isnotnull("merchant_id"))
    )
    queues = review.review_queues(cases, [MODEL_NAME, "merchant_id"], review_share)
    case_count = col("group_cases").alias("merchant_cases")
    return queues.select(*id_cols, case_count, SCORE, CUTOFF, "queue_position")


def bootstrap_auc_interval(
    spark: SparkSession, source: Source, *, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute a 95% bootstrap CI for each model's ROC-AUC, to separate weak signal from noise."""
    return bootstrap.auc_interval(_scores(spark, source), MODEL_NAME, resamples)


def paired_auc_difference(
    spark: SparkSession,
    source: Source,
    *,
    baseline: str = "A",
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Test whether each model's ROC-AUC exceeds the baseline's, using a paired bootstrap."""
    return bootstrap.auc_gain_interval(
        _scores(spark, source), MODEL_NAME, baseline, resamples
    )
