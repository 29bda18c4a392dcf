"""Uniformly shuffle rows into exact-size shards using a hypergeometric communication matrix.

A uniform permutation sends a random number of rows from each partition to each shard. Sampling
those counts up front from the same distribution leaves only local work (Gustedt, 2003): permute
each partition, split it by its row of the matrix, exchange, and permute each shard again.
Rows are processed entirely by Spark expressions; only the bounded matrix is sampled in Python.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    lit,
    posexplode,
    row_number,
)

from riskframe.errors import InputError
from riskframe.functions.columns import deterministic_uniform
from riskframe.llm.rows import ROW, ROW_KEY, unwrap_rows, wrap_rows_with_key
from riskframe.operators.running import sum_before, window_totals
from riskframe.operators.search import with_count_below
from riskframe.session import SEED

# Caps the size of both broadcasts: the allocation matrix and the shard segment offsets.
MAX_CELLS = 2**20

_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 512
_PARTITION_DRAW, _LOCAL_DRAW, _FINAL_DRAW = range(3)


def assign_shards(df: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (gapless position within the shard).

    Shard sizes differ by at most one row, with larger shards first, and every permutation is
    equally likely. The result depends only on the seed and the row values, which may be null or of
    any length. Duplicate rows are assigned independently. With fewer rows than shards, the last
    shards are empty.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise InputError(f"The number of shards must lie between 1 and {MAX_CELLS:,}.")
    row_count = df.count()
    target_partitions = max(math.ceil(row_count / _ROWS_PER_PARTITION), _MIN_PARTITIONS)
    num_partitions = min(target_partitions, MAX_CELLS // num_shards)
    num_segments = min(
        math.ceil(target_partitions / num_shards), MAX_CELLS // num_shards
    )

    # Partition by hash: Spark's partitioning can change between jobs as executors join or leave.
    partition_id = floor(_uniform_by_row_key(seed, _PARTITION_DRAW) * num_partitions)
    keyed = wrap_rows_with_key(df).withColumn("partition", partition_id)
    partition_sizes = dict(keyed.groupBy("partition").count().collect())
    matrix = sample_allocation_matrix(
        [partition_sizes.get(i, 0) for i in range(num_partitions)],
        [
            row_count // num_shards + (i < row_count % num_shards)
            for i in range(num_shards)
        ],
        np.random.default_rng(seed % 2**64),
    )
    return unwrap_rows(
        _with_slots(_deal(keyed, matrix, seed), num_segments, seed), "shard", "slot"
    )


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = SEED) -> None:
    """Shuffle rows into a new Parquet directory. Each shard's file names sort in slot order."""
    sharded = assign_shards(df, num_shards, seed).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_allocation_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], rng: np.random.Generator
) -> list[list[int]]:
    """Sample how many rows each partition sends to each shard under a uniform permutation."""
    capacities, matrix = list(shard_sizes), []
    for unassigned in partition_sizes:
        remaining_capacity, allocations = sum(capacities), []
        for capacity in capacities:
            remaining_capacity -= capacity
            allocations.append(
                _sample_hypergeometric(capacity, remaining_capacity, unassigned, rng)
            )
            unassigned -= allocations[-1]
        capacities = [
            capacity - allocated for capacity, allocated in zip(capacities, allocations)
        ]
        matrix.append(allocations)
    return matrix


def _sample_hypergeometric(
    ngood: int, nbad: int, nsample: int, rng: np.random.Generator
) -> int:
    """Sample a hypergeometric count. NumPy's built-in sampler is limited to a billion items."""
    low = max(0, nsample - nbad)
    high = min(nsample, ngood)
    if low == high:
        return low
    # Truncate the tails, whose probabilities are too small to sample at double precision.
    mean = nsample * ngood // (ngood + nbad)
    max_deviation = 40 + 10 * math.isqrt(mean)
    low = max(low, mean - max_deviation)
    high = min(high, mean + max_deviation)
    counts = np.arange(low, high, dtype=float)
    pmf_ratios = (
        (ngood - counts)
        * (nsample - counts)
        / ((counts + 1) * (nbad - nsample + counts + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _uniform_by_row_key(seed: int, salt: int) -> Column:
    return deterministic_uniform(seed, lit(salt), ROW_KEY)


def _deal(df: DataFrame, matrix: list[list[int]], seed: int) -> DataFrame:
    """Permute each partition and assign consecutive row ranges to shards according to the matrix."""
    end_offsets = from_json(
        lit(json.dumps([list(accumulate(allocations)) for allocations in matrix])),
        "array<array<long>>",
    )
    boundaries = df.sparkSession.range(1).select(
        posexplode(end_offsets).alias("partition", "ends")
    )
    shuffle_window = Window.partitionBy("partition").orderBy(
        _uniform_by_row_key(seed, _LOCAL_DRAW), ROW_KEY
    )
    ranked = df.withColumn("rank", row_number().over(shuffle_window))
    ranked = ranked.join(broadcast(boundaries), "partition")
    sharded = with_count_below(
        ranked, "shard", col("ends"), len(matrix[0]), col("rank")
    )
    return sharded.select(ROW, ROW_KEY, "shard")


def _with_slots(df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Permute each shard to assign slots, sorting by segment so no task gets a whole shard."""
    sort_key = _uniform_by_row_key(seed, _FINAL_DRAW)
    segment_keys = ["shard", "segment"]
    df = df.withColumn("segment", floor(sort_key * num_segments))
    segment_sizes = df.groupBy(*segment_keys).count()
    segment_offsets = window_totals(
        segment_sizes, ["shard"], [col("segment")], {"start": sum_before("count")}
    )
    shuffle_window = Window.partitionBy(*segment_keys).orderBy(sort_key, ROW_KEY)
    ranked = df.withColumn("rank", row_number().over(shuffle_window))
    joined = ranked.join(broadcast(segment_offsets), segment_keys, "left")
    return joined.withColumn("slot", col("start") + col("rank") - 1)
