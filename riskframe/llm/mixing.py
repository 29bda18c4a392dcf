"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source's target is first filled with whole copies of all its documents. For the remainder,
every document gets an inclusion probability proportional to its priority, capped at 1. Documents
are ranked by random odds divided by their inclusion odds, and the first ones, up to a
predetermined sample size, get one extra copy.

The plan is computed on a narrow projection and has one row per source. The full documents are
never sorted, and are not shuffled as long as the plan table is small.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    try_element_at,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import (
    UNIFORM_SCALE,
    column,
    indicator,
    deterministic_uniform,
    ratio_or_zero,
)
from riskframe.llm.rows import ROW, ROW_KEY, unwrap_rows, wrap_rows, wrap_rows_with_key
from riskframe.llm.texts import word_count
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.running import (
    count_before,
    group_sum,
    running_totals,
    sum_before,
    window_totals,
)
from riskframe.session import SEED
from riskframe.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Source join keys are prefixed so that a null source joins like any other and sorts last.
_NAMED, _UNNAMED = "0", "1"
# Ranks are log odds ratios, which stay far above this sentinel when computed from doubles.
_ALWAYS_SAMPLED_RANK = -1_000.0
_BINS_PER_RANK_UNIT = 32


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    source: str = "source",
    size: Column | None = None,
    priority: Column | None = None,
    fixed: Literal["size", "count"] = "size",
    seed: int = SEED,
) -> DataFrame:
    """Add or replace each row's ``size``, ``source_size``, source ``target`` and ``copies``.

    A ``share`` of the total size is allocated to the sources by ``weights``: either a mapping, in
    which missing sources have weight 0, or a sequence cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    ``size`` defaults to the word count of ``text``, and ``priority`` defaults to the size. Pass a
    quality score instead, or a constant to avoid length bias. With ``fixed="size"``, a source's
    sample size matches its remainder to within half a document. With ``"count"``, the sample has
    the expected number of documents, and its size matches only in expectation.

    Null is treated as its own source, and a null or negative size as 0. Rows without a positive
    size and a positive, finite priority get whole copies only. Duplicate rows are sampled
    independently. The result depends only on the seed and the row values. Empty input gives
    empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, share, max_copies]
    ):
        raise InputError("Weights, share and copies must be finite and not negative.")
    if fixed not in ("size", "count"):
        raise InputError(f"A sample has a fixed 'size' or 'count', not {fixed!r}.")

    size = word_count(col("text")) if size is None else size
    wrapped_df = wrap_rows_with_key(
        documents,
        source=coalesce(
            concat(lit(_NAMED), column(source).cast("string")), lit(_UNNAMED)
        ),
        size=greatest(size.cast("long"), lit(0)),
        priority=(size if priority is None else priority).cast("double"),
    )
    narrow_df = materialize(wrapped_df.drop(ROW))
    targets = _compute_source_targets(narrow_df, weights, share, max_copies)
    scales = _compute_inclusion_scales(narrow_df, targets)
    measure = col("size") if fixed == "size" else lit(1)
    cutoffs = _find_rank_cutoffs(
        adaptive_lookup_join(narrow_df, scales, ["source"]), _pareto_rank(seed), measure
    )
    plan = targets.join(scales, "source", "left").join(cutoffs, "source", "left")

    ranked = adaptive_lookup_join(wrapped_df, materialize(plan), ["source"])
    ranked = ranked.withColumn("rank", _pareto_rank(seed))
    is_sampled = (_rank_bin() < col("last_bin")) | (col("rank") <= col("last_rank"))
    mixed = ranked.withColumn("copies", col("whole_copies") + indicator(is_sampled))
    return unwrap_rows(mixed, "size", "source_size", "target", "copies")


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row by its ``copies`` value, dropping rows where it is null or 0."""
    wrapped_df = wrap_rows(df, copies=column(copies).cast("int"))
    return unwrap_rows(
        wrapped_df.select(ROW, explode(array_repeat(lit(True), "copies")))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(
            [_UNNAMED if name is None else f"{_NAMED}{name}" for name in weights]
        )
        weight_map = map_from_arrays(keys, lit([float(w) for w in weights.values()]))
        weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
        return sources.withColumn("weight", weight)
    numbered = running_totals(sources, [], [col("source")], {"number": count_before()})
    index = (col("number") % len(weights)).cast("int")
    return materialize(
        numbered.withColumn("weight", lit([float(w) for w in weights])[index])
    )


def _solve_water_filling(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each group's ``level`` at which ``least(cap, level * weight)`` sums to ``amount``.

    Rows saturate in order of ``cap / weight``. Assuming the wrong number of saturated rows
    underestimates the level, so the highest candidate is correct. Weights must be positive.
    """
    totals = {
        "full": sum_before("cap"),
        "weight_before": sum_before("weight"),
        "all_weight": group_sum("weight"),
    }
    cumulative = running_totals(df, group_cols, [col("cap") / col("weight")], totals)
    remaining_weight = greatest(col("all_weight") - col("weight_before"), col("weight"))
    level = (col("amount") - col("full")) / remaining_weight
    return cumulative.groupBy(*group_cols).agg(F.max(level).alias("level"))


def _compute_source_targets(
    df: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into copies and a remainder."""
    sizes = materialize(df.groupBy("source").agg(F.sum("size").alias("source_size")))
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_weights(sizes, weights).withColumns(
        {"cap": col("source_size") * max_copies, "amount": lit(float(budget))}
    )
    level = (
        _solve_water_filling(sources.filter("weight > 0"), []).first()["level"] or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * level)
    whole_copies = floor(ratio_or_zero(target, "source_size"))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * col("source_size")).alias("remainder"),
    )


def _is_eligible() -> Column:
    return (col("size") > 0) & (col("priority") > 0) & (col("priority") < math.inf)


def _compute_inclusion_scales(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the probability per unit priority that yields each source's remainder on average."""
    by_priority = df.filter(_is_eligible()).groupBy("source", "priority")
    caps = by_priority.agg(F.sum("size").alias("cap"))
    remainders = targets.select("source", col("remainder").alias("amount"))
    strata = adaptive_lookup_join(caps, remainders, ["source"]).filter("amount > 0")
    strata = materialize(strata.withColumn("weight", col("cap") * col("priority")))
    return materialize(
        _solve_water_filling(strata, ["source"]).withColumnRenamed("level", "scale")
    )


def _pareto_rank(seed: int) -> Column:
    """Return log(random odds / inclusion odds), or null for a row that cannot be sampled."""

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    draw = greatest(deterministic_uniform(seed, ROW_KEY), lit(UNIFORM_SCALE))
    inclusion_prob = when(_is_eligible(), col("scale") * col("priority"))
    return when(inclusion_prob >= 1, _ALWAYS_SAMPLED_RANK).otherwise(
        log_odds(draw) - log_odds(inclusion_prob)
    )


def _rank_bin() -> Column:
    return floor(col("rank") * _BINS_PER_RANK_UNIT)


def _find_rank_cutoffs(df: DataFrame, rank: Column, measure: Column) -> DataFrame:
    """Find each source's cutoff bin and the highest rank sampled from that bin.

    A histogram locates the bin, so only that bin's rows are sorted, regardless of source size.
    """
    ranked = df.withColumns({"rank": rank, "measure": measure}).filter(
        isnotnull("rank")
    )
    inclusion_prob = least(col("scale") * col("priority"), lit(1.0))
    bins = ranked.groupBy("source", _rank_bin().alias("last_bin")).agg(
        F.sum("measure").alias("held"),
        F.sum(inclusion_prob * col("measure")).alias("expected"),
    )
    totals = {"before": sum_before("held"), "wanted": group_sum("expected")}
    bins = window_totals(bins, ["source"], [col("last_bin")], totals)
    # Round so that floating-point summation order cannot decide a tie.
    bins = bins.withColumn("room", F.round("wanted", 3) - col("before"))
    cutoff_bins = bins.filter("room > 0 AND room <= held").select(
        "source", "last_bin", "room"
    )
    cutoff_bins = materialize(cutoff_bins)

    in_last_bin = adaptive_lookup_join(ranked, cutoff_bins, ["source"]).filter(
        _rank_bin() == col("last_bin")
    )
    last_bin_totals = {"used": sum_before("measure")}
    cumulative = running_totals(in_last_bin, ["source"], [col("rank")], last_bin_totals)
    sampled = cumulative.filter("used + measure / 2 <= room")
    last_ranks = sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))
    return cutoff_bins.join(last_ranks, "source", "left")
