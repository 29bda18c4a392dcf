"""Calibrate scores to probabilities using exact isotonic regression.

The pool adjacent violators algorithm merges adjacent scores whose dispute rates do not increase.
Merge order does not affect the result, so each slice of the sorted scores is first reduced to a
few blocks independently, and then progressively larger groups of adjacent slices are merged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    size,
    sort_array,
    struct,
)

from riskframe.functions.columns import floor_divide
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.ranking import compute_threshold_counts
from riskframe.operators.search import with_count_below
from riskframe.sources.schemas import SCORE
from riskframe.sources.scratch import materialize

PROBABILITY = "dispute_probability"

_SLICES_PER_RUN = 256


def fit_calibration(
    cases: DataFrame, group_cols: Sequence[str], scores_per_slice: int = 250_000
) -> DataFrame:
    """Fit a non-decreasing step function from score to label for each group.

    Each step has a ``low_score``, ``high_score``, ``cases``, ``positives`` and probability.
    """

    def pool_adjacent_violators(steps: pa.Table) -> pa.Table:
        steps, blocks = steps.sort_by("low_score"), []
        for low, high, count, positives in zip(
            *(steps[name].to_pylist() for name in step_cols)
        ):
            while blocks and blocks[-1][3] * count >= positives * blocks[-1][2]:
                low, _, prev_count, prev_positives = blocks.pop()
                count = count + prev_count
                positives = positives + prev_positives
            blocks.append((low, high, count, positives))
        keys = {name: steps[name][: len(blocks)] for name in (*group_cols, "slice")}
        return pa.table(keys | dict(zip(step_cols, map(list, zip(*blocks)))))

    step_cols = ("low_score", "high_score", "cases", "positives")
    steps = compute_threshold_counts(cases, group_cols).select(
        *group_cols,
        floor_divide(col("higher_scores"), scores_per_slice).alias("slice"),
        col(SCORE).alias("low_score"),
        col(SCORE).alias("high_score"),
        (col("positives") + col("negatives")).alias("cases"),
        "positives",
    )
    while True:
        steps = materialize(
            steps.groupBy(*group_cols, "slice").applyInArrow(
                pool_adjacent_violators, steps.schema
            )
        )
        if steps.filter("slice > 0").isEmpty():
            return steps.drop("slice").withColumn(
                PROBABILITY, col("positives") / col("cases")
            )
        steps = steps.withColumn("slice", floor_divide(col("slice"), _SLICES_PER_RUN))


def calibrate(
    cases: DataFrame, steps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the probability of the first step whose ``high_score`` is at least the case's score.

    Scores above every step use the last one. The probability is null for groups without steps.
    """
    sorted_steps = sort_array(collect_list(struct("high_score", PROBABILITY)))
    step_arrays = sorted_steps["high_score"].alias("_ends"), sorted_steps[
        PROBABILITY
    ].alias("_values")
    lookup_df = materialize(steps.groupBy(*group_cols).agg(*step_arrays))
    (max_steps,) = lookup_df.agg(F.max(size("_ends"))).first()
    joined_df = adaptive_lookup_join(cases, lookup_df, group_cols)
    indexed_df = with_count_below(
        joined_df, "_step", col("_ends"), max_steps or 0, col(SCORE)
    )
    probability = get("_values", least("_step", size("_values") - 1))
    return indexed_df.withColumn(PROBABILITY, probability).drop(
        "_ends", "_values", "_step"
    )
