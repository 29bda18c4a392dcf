"""Select scored cases for manual review and compute review metrics.

A review budget is a share of the cases. Its cutoff is the exact, linearly interpolated score
quantile at ``1 - share``. Cases tied at the cutoff are all reviewed, so ties can push the
reviewed share over the budget.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import (
    floor_divide,
    null_to_zero,
    quoted,
    ratio_or_zero,
)
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.ranking import (
    compute_auc_metrics,
    is_positive,
    compute_threshold_counts,
)
from riskframe.operators.running import (
    count_before,
    group_max,
    group_sum,
    running_totals,
)
from riskframe.operators.sketches import RANK_ERROR, sketch_quantiles
from riskframe.operators.skew import is_small
from riskframe.sources.schemas import ACTUAL, BOOLEAN, CUTOFF, DECISION, SCORE

ESCALATE, RESOLVE = "escalate", "resolve"
REVIEW_SHARE = Fraction(1, 10)
MISS_COSTS = (5, 10, 20)

_CUTOFF_BAND_MARGIN = 0.0025


def parse_review_share(share: Fraction | float) -> Fraction:
    """Validate the share's range and convert it to an exact fraction, so 0.1 becomes 1/10."""
    if not 0 < share <= 1:
        raise InputError(f"A review share must be above 0 and at most 1, not {share}.")
    return Fraction(share).limit_denominator()


def decision_at(cutoff: Column | float) -> Column:
    """Return 'escalate' for a score at or above the cutoff, otherwise 'resolve'."""
    return when(col(SCORE) >= cutoff, ESCALATE).otherwise(RESOLVE)


def _interpolate(
    upper: Column, lower: Column, scaled_rank: Column, scale: int
) -> Column:
    """Interpolate between the two scores adjacent to descending rank ``scaled_rank / scale``."""
    return upper - (upper - lower) * ((scaled_rank % scale) / scale)


def _budget_cutoffs(
    cases: DataFrame, groups: Sequence[str], budgets: range, scale: int
) -> DataFrame:
    """Compute the cutoff and review counts per group and budget (in units of ``1 / scale``)."""
    reviewed_count = col("true_positives") + col("false_positives")
    count_above = reviewed_count - col("positives") - col("negatives")
    total_count = col("all_positives") + col("all_negatives")
    last_rank = greatest(total_count - 1, lit(1))
    # A budget's cutoff lies at descending rank (total_count - 1) * budget / scale. A score is
    # adjacent to it when that rank is strictly between ``count_above - 1`` and ``reviewed_count``.
    min_budget = greatest(
        floor_divide((count_above - 1) * scale, last_rank) + 1, lit(budgets[0])
    )
    max_budget = when(
        reviewed_count < total_count,
        floor_divide(reviewed_count * scale - 1, last_rank),
    )
    max_budget = least(max_budget, lit(budgets[-1]))
    adjacent_scores_df = compute_threshold_counts(cases, groups).withColumn(
        "budget",
        explode(when(min_budget <= max_budget, sequence(min_budget, max_budget))),
    )
    scaled_rank = (F.max(total_count) - 1) * col("budget")
    return adjacent_scores_df.groupBy(*groups, "budget").agg(
        _interpolate(F.max(SCORE), F.min(SCORE), scaled_rank, scale).alias(CUTOFF),
        F.max(SCORE).alias("lowest_reviewed"),
        F.max(total_count).alias("cases"),
        F.max("all_positives").alias("disputed"),
        F.min(reviewed_count).alias("reviewed"),
        F.min("true_positives").alias("caught"),
    )


def _review_metric_columns() -> list[Column]:
    """Derive precision, recall and lift from the case, disputed, reviewed and caught counts."""
    precision = ratio_or_zero("caught", "reviewed")
    return [
        precision.alias("review_precision"),
        ratio_or_zero("caught", "disputed").alias("review_recall"),
        try_divide(precision, try_divide("disputed", "cases")).alias("review_lift"),
    ]


def _clamp_scores_around_cutoff(
    cases: DataFrame, groups: Sequence[str], share: Fraction
) -> DataFrame:
    """Clamp scores to a narrow band around the cutoff.

    This preserves the exact cutoff and leaves only about 0.5% of the distinct scores to shuffle.
    """
    if is_small(cases):
        return cases
    band = [
        min(max(1 - share + offset, 0), 1)
        for offset in (-_CUTOFF_BAND_MARGIN, _CUTOFF_BAND_MARGIN)
    ]
    cases_with_bounds = adaptive_lookup_join(
        cases, sketch_quantiles(cases, groups, SCORE, band), groups
    )
    # The band must contain both scores adjacent to the cutoff, even with worst-case sketch error.
    safety_margin = (
        min(_CUTOFF_BAND_MARGIN, float(share), float(1 - share)) - RANK_ERROR
    )
    low = col("quantiles")[0]
    high = col("quantiles")[1]
    clamped_score = when(
        col("value_count") * safety_margin > 3, least(greatest(SCORE, low), high)
    )
    return cases_with_bounds.select(
        *groups, coalesce(clamped_score, SCORE).alias(SCORE)
    )


def decide_by_budget(
    cases: DataFrame, groups: Sequence[str], share: Fraction = REVIEW_SHARE
) -> DataFrame:
    """Add the per-group ``cutoff`` and each case's ``decision``. Labels are not used."""
    share = parse_review_share(share)
    unlabelled_df = _clamp_scores_around_cutoff(cases, groups, share).withColumn(
        ACTUAL, lit(0)
    )
    budget = range(share.numerator, share.numerator + 1)
    cutoffs_df = _budget_cutoffs(unlabelled_df, groups, budget, share.denominator)
    cases_with_cutoff = adaptive_lookup_join(
        cases, cutoffs_df.select(*groups, CUTOFF, "lowest_reviewed"), groups
    )
    # Compare against an observed score so rounding in the cutoff cannot affect the decision.
    decision = decision_at(col("lowest_reviewed"))
    return cases_with_cutoff.withColumn(DECISION, decision).drop("lowest_reviewed")


def review_queues(
    cases: DataFrame, groups: Sequence[str], share: Fraction = REVIEW_SHARE
) -> DataFrame:
    """Return the cases within each group's budget, with ``queue_position`` by descending score."""
    share = parse_review_share(share)
    rank = col("_rank")
    scaled_rank = (col("group_cases") - 1) * share.numerator
    last_reviewed_rank = floor_divide(scaled_rank, share.denominator)
    ranked_df = running_totals(
        cases,
        groups,
        [-col(SCORE), col("case_id")],
        {"_rank": count_before(), "group_cases": group_sum(lit(1))},
        {
            "_upper": group_max(when(rank == last_reviewed_rank, col(SCORE))),
            "_lower": group_max(when(rank == last_reviewed_rank + 1, col(SCORE))),
        },
    )
    upper = col("_upper")
    lower = coalesce("_lower", "_upper")
    cutoff = _interpolate(upper, lower, scaled_rank, share.denominator)
    queued_df = ranked_df.filter(col(SCORE) >= upper)
    numbered_df = queued_df.withColumns({CUTOFF: cutoff, "queue_position": rank + 1})
    return numbered_df.drop("_rank", "_upper", "_lower")


def budget_curve(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the cutoff and review metrics for each budget from 1% to 100%."""
    return _budget_cutoffs(cases, groups, range(1, 101), 100).select(
        *groups,
        col("budget").cast("int").alias("budget_percent"),
        CUTOFF,
        "reviewed",
        "caught",
        *_review_metric_columns(),
    )


def find_min_cost_cutoffs(
    cases: DataFrame, groups: Sequence[str] = (), miss_costs: Sequence[int] = MISS_COSTS
) -> DataFrame:
    """Find the minimum-cost cutoff per group and ``miss_cost``.

    A false positive costs 1 and a false negative (a missed dispute) costs ``miss_cost``. A null
    cutoff means no cases are reviewed. Ties are broken by taking the highest cutoff.
    """

    def build_candidate(
        cutoff: Column, true_positives: Column, false_positives: Column
    ) -> Column:
        false_negatives = col("all_positives") - true_positives
        return struct(
            (false_positives + col("miss_cost") * false_negatives).alias("total_cost"),
            (true_positives + false_positives).alias("reviewed"),
            cutoff.alias(CUTOFF),
            false_positives.alias("false_alarms"),
            false_negatives.alias("missed"),
        )

    # Lowering the cutoff to a score with no disputes only adds cost. Keep the top score so
    # that groups with no disputes still produce a row.
    thresholds_df = compute_threshold_counts(cases, groups)
    thresholds_df = thresholds_df.filter(
        (col("positives") > 0) | (col("higher_scores") == 0)
    )
    zero = lit(0).cast("bigint")
    best_candidate = least(
        build_candidate(col(SCORE), col("true_positives"), col("false_positives")),
        build_candidate(lit(None).cast("double"), zero, zero),
    )
    costs_df = thresholds_df.withColumn("miss_cost", explode(lit(list(miss_costs))))
    min_cost_df = costs_df.groupBy(*groups, "miss_cost").agg(
        F.min(best_candidate).alias("best")
    )
    fields = (CUTOFF, "reviewed", "false_alarms", "missed", "total_cost")
    return min_cost_df.select(
        *groups, "miss_cost", *(f"best.{name}" for name in fields)
    )


def review_metrics(trail: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute review metrics for the stored decisions and ranking metrics for their scores."""
    is_reviewed = col(DECISION) == ESCALATE
    conditions = {"reviewed": is_reviewed, "caught": is_reviewed & is_positive()}
    thresholds_df = compute_threshold_counts(
        trail, groups, *(count_if(conditions[name]).alias(name) for name in conditions)
    )
    totals_df = compute_auc_metrics(
        thresholds_df,
        groups,
        *(null_to_zero(F.sum(name)).alias(name) for name in conditions),
    )
    return totals_df.withColumnRenamed("positives", "disputed").select(
        *groups,
        "cases",
        "disputed",
        *conditions,
        try_divide("disputed", "cases").alias("dispute_rate"),
        *_review_metric_columns(),
        "roc_auc",
        "average_precision",
    )


def review_metrics_by_flag(trail: DataFrame) -> DataFrame:
    """Compute ``review_metrics`` per ``segment``: the cases where one boolean column is true."""
    flag_cols = [field.name for field in trail.schema if field.dataType == BOOLEAN]
    flag_values = expr(f"array({', '.join(map(quoted, flag_cols))})").cast(
        "array<boolean>"
    )
    exploded_df = trail.select(
        SCORE, ACTUAL, DECISION, posexplode(flag_values).alias("flag", "is_set")
    )
    metrics_df = review_metrics(exploded_df.filter("is_set"), ["flag"])
    segment = get(lit(flag_cols).cast("array<string>"), "flag")
    return metrics_df.select(segment.alias("segment"), "*").drop("flag")


def decision_counts(trail: DataFrame) -> DataFrame:
    """Return one row with the number of evaluated, escalated and resolved cases."""
    counts_df = trail.agg(
        count("*").alias("evaluated"),
        count_if(col(DECISION) == ESCALATE).alias("escalated"),
        count_if(col(DECISION) == RESOLVE).alias("resolved"),
    )
    return counts_df.withColumn("escalated_share", try_divide("escalated", "evaluated"))
