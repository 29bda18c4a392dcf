"""Sketch-based estimates with known error, for when a scan is affordable but a shuffle is not."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode

from riskframe.functions.columns import to_double_array, indicator, null_to_zero
from riskframe.operators.frames import map_indexes_to_names, union_all
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.ranking import (
    compute_auc_metrics,
    is_positive,
    compute_threshold_counts,
)
from riskframe.operators.review import REVIEW_SHARE, parse_review_share
from riskframe.operators.search import with_count_below
from riskframe.operators.sketches import (
    sketch_distinct,
    sketch_bin_edges,
    sketch_quantiles,
)
from riskframe.sources.schemas import ACTUAL, CUTOFF, SCORE
from riskframe.sources.scratch import materialize

NAMED_QUANTILES = {
    "p25": 0.25,
    "low_third": 1 / 3,
    "p50": 0.5,
    "high_third": 2 / 3,
    "p75": 0.75,
}

_SCORE_EDGES = 4_095


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Estimate the named quantiles of each column, along with its exact value count.

    ``weight`` is each row's frequency weight and must be a positive integer.
    """
    exploded_values = posexplode(to_double_array(columns)).alias("index", "value")
    values_df = df.select(exploded_values, lit(weight).alias("weight"))
    quantiles_df = sketch_quantiles(
        values_df, ["index"], "value", NAMED_QUANTILES.values(), values_df.weight
    )
    quantile_names = posexplode(lit(list(NAMED_QUANTILES))).alias(
        "place", "quantile_name"
    )
    exploded_df = map_indexes_to_names(quantiles_df, columns, "feature").select(
        "*", quantile_names
    )
    return exploded_df.select(
        "feature",
        "quantile_name",
        null_to_zero("value_count").alias("value_count"),
        get("quantiles", "place").alias("estimate"),
    )


def estimate_distinct_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each table column."""
    key_names, exploded_dfs = [], []
    for table_name, df in tables.items():
        exploded_df = df.select(posexplode(array(*df.columns)).alias("index", "value"))
        exploded_dfs.append(
            exploded_df.withColumn("index", col("index") + len(key_names))
        )
        key_names += [f"{table_name}.{name}" for name in df.columns]
    distinct_counts = sketch_distinct(union_all(exploded_dfs), ["index"], "value")
    return map_indexes_to_names(distinct_counts, key_names, "key_name").fillna(0)


def estimate_cutoffs(
    cases: DataFrame, group_cols: Sequence[str], review_share: Fraction = REVIEW_SHARE
) -> DataFrame:
    """Estimate each group's review cutoff, with exact escalated and true positive counts for it."""
    # Materialize the cutoffs, since recomputing the sketch may give slightly different values.
    cutoffs = materialize(
        sketch_quantiles(
            cases, group_cols, SCORE, [1 - parse_review_share(review_share)]
        )
    )
    cutoff = col("quantiles")[0]
    is_escalated = col(SCORE) >= cutoff
    return (
        adaptive_lookup_join(cases, cutoffs, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("cases"),
            F.max(cutoff).alias(CUTOFF),
            count_if(is_escalated).alias("escalated"),
            count_if(is_escalated & is_positive()).alias("caught"),
            (count_if(is_escalated) / count("*")).alias("escalated_share"),
        )
    )


def estimate_ranking_quality(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate ``ranking_quality`` in two scans, within 0.001 for AUC and 0.005 for precision.

    Scores are binned at approximate quantiles of the positives. Each edge gets its own bin, which
    keeps ties exact, and under 0.1% of the positives fall between adjacent edges, regardless of
    the score distribution. Only the ordering within those bins is lost.
    """
    edges_df = materialize(
        sketch_bin_edges(cases.filter(is_positive()), group_cols, SCORE, _SCORE_EDGES)
    )
    cases_with_edges = adaptive_lookup_join(cases, edges_df, group_cols)
    score, edges = col(SCORE), col("edges")
    indexed_df = with_count_below(cases_with_edges, "below", edges, _SCORE_EDGES, score)
    bin_number = 2 * col("below") + indicator(get(edges, "below") == score)
    binned_df = indexed_df.select(*group_cols, ACTUAL, bin_number.alias(SCORE))
    return compute_auc_metrics(
        compute_threshold_counts(binned_df, group_cols, few_scores=True), group_cols
    )
