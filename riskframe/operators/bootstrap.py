"""Bootstrap confidence intervals for ROC-AUC, without duplicating the cases for each resample.

Uses the Poisson bootstrap: in each resample, a case gets a Poisson(1) weight determined by a hash
of its ``case_id``. Cases are sorted by score once. Each task computes partial sums per score
segment and resample, and a window combines the segments. The result is independent of
partitioning, and two models that score the same cases get the same resamples.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
    percentile,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskframe.operators.ranking import is_positive
from riskframe.operators.running import sum_before, window_totals
from riskframe.session import SEED
from riskframe.sources.schemas import ACTUAL, SCORE

RESAMPLES = 1_000
INTERVAL_95_PERCENT = (0.025, 0.975)

# Each case reads its weights from one of this many offsets into a shared array of Poisson draws.
_WEIGHT_OFFSETS = 2**20
_CASES_PER_SEGMENT = 10_000
_SEGMENT_SUMS_SCHEMA = (
    "resample int, lowest double, positives double, negatives double, margin double"
)

Batches = Iterator[pd.DataFrame]


def _make_segment_aggregator(
    group_cols: list[str], resamples: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build the ``mapInPandas`` function that computes partial sums per segment and resample.

    Helpers are nested so that executors do not need to import this package.
    ``margin`` is the weight of concordant positive-negative pairs minus that of discordant pairs.
    """

    def compute_weighted_sums(
        cases: pd.DataFrame, get_weights: Callable
    ) -> dict[str, np.ndarray]:
        scores, positive_mask, offsets = (
            cases[name].to_numpy() for name in (SCORE, ACTUAL, "offset")
        )
        negative_scores = scores[~positive_mask]
        num_below = np.searchsorted(negative_scores, scores[positive_mask], "left")
        num_at_or_below = np.searchsorted(
            negative_scores, scores[positive_mask], "right"
        )
        splits, split_indices = np.unique(
            np.concatenate([num_below, num_at_or_below]), return_inverse=True
        )
        bin_weights = [
            get_weights(bin_offsets).sum(axis=0, dtype=np.int32)
            for bin_offsets in np.split(offsets[~positive_mask], splits)
        ]
        cum_weights = np.cumsum(bin_weights, axis=0, dtype=np.int32)
        margins = (
            cum_weights[split_indices[: len(num_below)]]
            + cum_weights[split_indices[len(num_below) :]]
            - cum_weights[-1]
        )
        positive_weights = get_weights(offsets[positive_mask])
        return {
            "positives": positive_weights.sum(axis=0, dtype=np.float64),
            "negatives": cum_weights[-1].astype(np.float64),
            "margin": (margins * positive_weights).sum(axis=0, dtype=np.float64),
        }

    def split_into_segments(cases: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # Ties at either end may continue in an adjacent batch. Emit them as separate segments
        # with zero margin, so that the partial sums for a tied score can simply be added.
        for start in range(0, len(cases), _CASES_PER_SEGMENT):
            chunk = cases.iloc[start : start + _CASES_PER_SEGMENT]
            scores = chunk[SCORE].to_numpy()
            inner_start = np.searchsorted(scores, scores[0], "right")
            inner_end = max(inner_start, np.searchsorted(scores, scores[-1], "left"))
            segments = (
                chunk[:inner_start],
                chunk[inner_start:inner_end],
                chunk[inner_end:],
            )
            yield from (segment for segment in segments if len(segment))

    def aggregate_segments(batches: Batches) -> Batches:
        draws = np.random.default_rng(seed).poisson(1.0, _WEIGHT_OFFSETS + resamples)
        windows = np.lib.stride_tricks.sliding_window_view(
            draws.astype(np.uint8), resamples + 1
        )

        def get_weights(offsets: np.ndarray) -> np.ndarray:
            weights = windows[offsets]
            weights[:, 0] = 1
            return weights

        for batch in batches:
            for key, cases in batch.groupby(group_cols, sort=False, dropna=False):
                for segment in split_into_segments(cases):
                    yield pd.DataFrame(
                        {
                            **dict(zip(group_cols, key)),
                            "resample": np.arange(resamples + 1, dtype=np.int32),
                            "lowest": segment[SCORE].iloc[0],
                            **compute_weighted_sums(segment, get_weights),
                        }
                    )

    return aggregate_segments


def bootstrap_aucs(
    cases: DataFrame,
    group_cols: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``cases`` and ``auc`` per group and ``resample``; resample 0 is the original data.

    The AUC is null if either class is missing from a resample.
    """
    offset = pmod(xxhash64(lit(seed), "case_id"), lit(_WEIGHT_OFFSETS)).cast("int")
    partition_cols = [*group_cols, SCORE, "offset"]
    sorted_cases = (
        cases.select(
            *group_cols, SCORE, is_positive().alias(ACTUAL), offset.alias("offset")
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*group_cols, SCORE)
    )
    schema = StructType(
        [*cases.select(*group_cols).schema, *StructType.fromDDL(_SEGMENT_SUMS_SCHEMA)]
    )
    segment_sums = (
        sorted_cases.mapInPandas(
            _make_segment_aggregator(list(group_cols), resamples, seed), schema
        )
        .repartition(*group_cols, "resample")
        .groupBy(*group_cols, "resample", "lowest")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "margin"))
        )
    )
    running_aggs = {
        "lower_positives": sum_before("positives"),
        "lower_negatives": sum_before("negatives"),
    }
    cumulative_df = window_totals(
        segment_sums, [*group_cols, "resample"], [col("lowest")], running_aggs
    )

    positives = col("positives")
    negatives = col("negatives")
    cross_segment_margin = positives * col("lower_negatives") - negatives * col(
        "lower_positives"
    )
    num_pairs = F.sum(positives) * F.sum(negatives)
    return cumulative_df.groupBy(*group_cols, "resample").agg(
        F.sum(positives + negatives).cast("bigint").alias("cases"),
        try_divide(
            num_pairs + F.sum(col("margin") + cross_segment_margin), 2 * num_pairs
        ).alias("auc"),
    )


def _point_estimate(name: str) -> Column:
    return F.max(when(col("resample") == 0, col(name)))


def _bootstrap_value(value: Column) -> Column:
    return when(col("resample") > 0, value)


def auc_interval(
    cases: DataFrame, model_col: str, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute each model's exact ROC-AUC with its bootstrap mean and 95% confidence interval."""
    auc = _bootstrap_value(col("auc"))
    lower, upper = (percentile(auc, quantile) for quantile in INTERVAL_95_PERCENT)
    return (
        bootstrap_aucs(cases, [model_col], resamples, seed)
        .groupBy(model_col)
        .agg(
            _point_estimate("cases").alias("cases"),
            _point_estimate("auc").alias("roc_auc"),
            count(auc).cast("int").alias("resamples_used"),
            avg(auc).alias("auc_mean"),
            lower.alias("auc_lower"),
            upper.alias("auc_upper"),
        )
    )


def auc_gain_interval(
    cases: DataFrame,
    model_col: str,
    baseline: str,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the 95% confidence interval of each model's AUC minus the baseline's.

    Only cases scored by both models are compared. A case may appear at most once per model, and
    its label is taken from the baseline.
    """
    is_baseline = col(model_col) == baseline
    baseline_cases = cases.where(is_baseline).select(
        "case_id", ACTUAL, col(SCORE).alias("baseline")
    )
    matched_cases = (
        cases.where(~is_baseline)
        .select(model_col, "case_id", SCORE)
        .join(baseline_cases, "case_id")
    )
    exploded_scores = posexplode(array(SCORE, "baseline")).alias("side", SCORE)
    unpivoted_df = matched_cases.select(model_col, "case_id", ACTUAL, exploded_scores)
    paired_aucs = (
        bootstrap_aucs(unpivoted_df, [model_col, "side"], resamples, seed)
        .groupBy(model_col, "resample")
        .agg(
            F.max("cases").alias("cases"),
            min_by("auc", "side").alias("model_auc"),
            max_by("auc", "side").alias("baseline_auc"),
        )
    )
    gain = _bootstrap_value(col("model_auc") - col("baseline_auc"))
    lower, upper = (percentile(gain, quantile) for quantile in INTERVAL_95_PERCENT)
    verdict = (
        when(lower > 0, "better")
        .when(upper < 0, "worse")
        .when(lower.isNotNull(), "same")
    )
    return paired_aucs.groupBy(model_col).agg(
        *(
            _point_estimate(name).alias(name)
            for name in ("cases", "model_auc", "baseline_auc")
        ),
        lower.alias("gain_lower"),
        upper.alias("gain_upper"),
        verdict.alias("verdict"),
    )
