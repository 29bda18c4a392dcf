"""Approximate quantiles and distinct counts from one scan.

Spark merges the sketches of all partitions of a group in a single task, which is a bottleneck
at very high partition counts. This module uses a two-level merge instead.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from riskframe.functions.columns import double_array_literal, floor_divide
from riskframe.operators.running import group_sum, sum_before, window_totals

_SHARDS = 256
_PARTITIONS_PER_SHARD = 64
_ACCURACY = 10_000
_GRID_POINTS = 8_000
_GRID = [(point + 0.5) / _GRID_POINTS for point in range(_GRID_POINTS)]
_LOG2_NOMINAL_ENTRIES = 14

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 1 / _ACCURACY + 1 / (2 * _GRID_POINTS)


def _group_by_shard(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> GroupedData:
    shard_id = floor_divide(spark_partition_id(), _PARTITIONS_PER_SHARD) % _SHARDS
    return df.select(*groups, value_col, shard_id.alias("shard")).groupBy(
        *groups, "shard"
    )


def _explode_weight_bits(df: DataFrame, weight: Column | None) -> DataFrame:
    """Explode each row into one row per set bit of its weight, with the bit's value as ``unit``.

    Spark's sketch does not support weights, but rows with the same unit can be sketched unweighted.
    """
    if weight is None:
        return df.withColumn("unit", lit(1))
    bits_df = df.withColumn("bit", explode(sequence(lit(0), length(F.bin(weight)) - 1)))
    return bits_df.filter(bit_get(weight, "bit") == 1).withColumn(
        "unit", expr("1L << bit")
    )


def _shard_quantiles(
    df: DataFrame, groups: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each shard's evenly spaced quantiles and ``size``. Output per group is bounded."""
    grid = double_array_literal(_GRID)
    units_df = _explode_weight_bits(df.filter(isnotnull(value_col)), weight)
    shards_df = _group_by_shard(units_df, [*groups, "unit"], value_col).agg(
        F.sum("unit").alias("size"),
        percentile_approx(value_col, grid, _ACCURACY).alias("grid"),
    )
    return shards_df.select(*groups, "size", posexplode("grid").alias("point", "value"))


def sketch_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    probabilities: Iterable[float],
    weight: Column | None = None,
) -> DataFrame:
    """Return a column's exact ``value_count`` and a few approximate ``quantiles`` per group.

    ``weight`` is a frequency weight and must be a positive integer.
    """
    return (
        _shard_quantiles(df, groups, value_col, weight)
        .groupBy(*groups)
        .agg(
            F.sum(when(col("point") == 0, col("size"))).alias("value_count"),
            percentile("value", double_array_literal(probabilities), col("size")).alias(
                "quantiles"
            ),
        )
    )


def sketch_bin_edges(
    df: DataFrame, groups: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return up to ``num_bins`` ascending ``edges`` per group for equal-frequency binning."""
    aggs = {"before": sum_before("size"), "total": group_sum("size")}
    cumulative_df = window_totals(
        _shard_quantiles(df, groups, value_col), groups, [col("value")], aggs
    )
    bin_id = floor(col("before") / col("total") * num_bins)
    edges_df = cumulative_df.groupBy(*groups, bin_id).agg(F.min("value").alias("edge"))
    return edges_df.groupBy(*groups).agg(sort_array(collect_set("edge")).alias("edges"))


def sketch_distinct(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count``, and a ``distinct_estimate``, per group.

    The estimate is exact up to 16,384 values and has a standard error of 0.8% beyond that. It
    depends only on the set of values, so duplicates and row order do not affect it.
    """
    shards_df = _group_by_shard(df, groups, value_col).agg(
        count("*").alias("rows"),
        count_if(isnull(value_col)).alias("nulls"),
        theta_sketch_agg(value_col, _LOG2_NOMINAL_ENTRIES).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", _LOG2_NOMINAL_ENTRIES)
    return shards_df.groupBy(*groups).agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        theta_sketch_estimate(merged_sketch).alias("distinct_estimate"),
    )
