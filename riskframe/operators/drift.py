"""Measure feature drift from a baseline using the population stability index (PSI) per period."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from riskframe.functions.columns import (
    column,
    null_to_zero,
    quoted,
    string_array_literal,
)
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.quantiles import OrderStatistics
from riskframe.operators.vocabulary import MISSING_LEVEL
from riskframe.sources.scratch import materialize

BINS = 10
MIN_SHARE = 0.0001


def population_stability(
    df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute ``psi`` per period and feature, using rows with a null period as the baseline.

    Numeric features must be non-null and are binned at the baseline's deciles. Categorical
    features are binned by value. The result is empty if there are no baseline rows. ``df`` is
    scanned several times.
    """
    is_baseline = isnull(period_col)
    bins = [
        bin_expr.cast("string")
        for bin_expr in _decile_bins(df.filter(is_baseline), numeric_cols)
    ]
    bins += [coalesce(column(name), lit(MISSING_LEVEL)) for name in categorical_cols]
    binned_df = df.select(period_col, posexplode(array(*bins)).alias("feature", "bin"))
    bin_counts = materialize(binned_df.groupBy(period_col, "feature", "bin").count())
    period_counts = (
        bin_counts.filter("feature = 0")
        .groupBy(period_col)
        .agg(F.sum("count").alias("period_rows"))
    )
    baseline_count = (
        period_counts.filter(is_baseline)
        .agg(null_to_zero(F.sum("period_rows")))
        .first()[0]
    )

    expected = try_divide("count", lit(baseline_count)).alias("expected")
    baseline_bins = bin_counts.filter(is_baseline).select("feature", "bin", expected)
    # PSI of a period's missing bins = the empty-bin PSI of all bins minus that of its observed bins.
    empty_bin_psi = F.sum(_psi_term(lit(0.0), col("expected")))
    baseline_totals = baseline_bins.groupBy("feature").agg(
        empty_bin_psi.alias("whole"), F.count("*").alias("bins")
    )
    period_bins = adaptive_lookup_join(
        bin_counts.filter(~is_baseline), period_counts, [period_col]
    )
    grouped_bins = adaptive_lookup_join(
        period_bins, baseline_bins, ["feature", "bin"]
    ).groupBy(period_col, "feature", "period_rows")
    psi_sums = grouped_bins.agg(
        F.sum(_psi_term(col("count") / col("period_rows"), col("expected"))).alias(
            "present"
        ),
        empty_bin_psi.alias("not_empty"),
        F.count("expected").alias("met"),
    )
    missing_bin_psi = when(col("met") < col("bins"), col("whole") - col("not_empty"))
    return psi_sums.join(baseline_totals, "feature").select(
        period_col,
        string_array_literal([*numeric_cols, *categorical_cols])[col("feature")].alias(
            "feature"
        ),
        lit(baseline_count).cast("bigint").alias("baseline_rows"),
        "period_rows",
        (col("present") + null_to_zero(missing_bin_psi)).alias("psi"),
    )


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (greatest(share, lit(MIN_SHARE)) for share in (actual, expected))
    return (actual - expected) * log(actual / expected)


def _decile_bins(baseline: DataFrame, numeric_cols: Sequence[str]) -> list[Column]:
    """Return each column's bin index: how many of the nine baseline deciles are below the value."""
    order_stats = OrderStatistics(baseline, numeric_cols)
    ranks = {
        name: [
            math.ceil(Fraction(decile * count, BINS)) - 1
            for decile in range(1, BINS)
            if count
        ]
        for name, count in order_stats.counts.items()
    }
    edges = order_stats.at_ranks(
        (name, rank) for name in numeric_cols for rank in ranks[name]
    )

    def build_edge_comparisons(name: str) -> list[str]:
        return [
            f"int({quoted(name)} > double('{edges[name, rank]!r}'))"
            for rank in ranks[name]
        ]

    return [
        expr(" + ".join(["0", *build_edge_comparisons(name)])) for name in numeric_cols
    ]
