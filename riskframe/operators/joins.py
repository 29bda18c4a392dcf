"""Skew-aware joins that stay parallel when one key dominates either side.

Adaptive query execution cannot split skewed partitions on the right side of a left join or in a
join that reads an aggregate, and both are common here. Hot keys are therefore salted: their rows
on the skewed side are spread across salt buckets, and their rows on the other side are replicated
to every bucket. All other keys join as usual in the same shuffle. A side is broadcast only after
a size check.

Hot keys are detected by sampling. If a side is expensive to compute or is a stream, pass a
``stand_in``: a materialized table with the same keys, which is sampled instead.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from riskframe.errors import InputError
from riskframe.functions.columns import quoted
from riskframe.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    is_broadcastable,
    is_small,
    salt_bucket_count,
    salt_hash,
)
from riskframe.session import run_concurrently
from riskframe.sources.scratch import materialize

_KEY, _MATCHED = "_key", "_matched"
_UNSALTED = -1
_MAX_CLUSTERS, _MAX_RANGES = 4_096, 24


@dataclass(frozen=True)
class _Salt:
    """Salting plan for one side of a join: its hot keys and the number of salt buckets."""

    side: str
    keys: Mapping[Hashable, int]
    pieces: int

    @classmethod
    def find(cls, side: str, df: DataFrame, key: Column) -> "_Salt | None":
        hot_keys = find_hot_keys(df, key)
        return (
            cls(
                side,
                hot_keys,
                salt_bucket_count(df.sparkSession, max(hot_keys.values())),
            )
            if hot_keys
            else None
        )

    @property
    def piece(self) -> str:
        return f"_{self.side}_piece"

    @property
    def copy(self) -> str:
        return f"_{self.side}_copy"

    def cut(self, skewed_df: DataFrame, key: Column) -> DataFrame:
        bucket = pmod(salt_hash(skewed_df), lit(self.pieces)).cast("int")
        return skewed_df.withColumn(
            self.piece,
            when(isin_null_safe(key, self.keys), bucket).otherwise(_UNSALTED),
        )

    def replicate(self, df: DataFrame, key: Column) -> DataFrame:
        all_buckets = sequence(lit(0), lit(self.pieces - 1))
        buckets = when(isin_null_safe(key, self.keys), all_buckets).otherwise(
            lit([_UNSALTED])
        )
        return df.withColumn(self.copy, explode(buckets))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    keep_unmatched: bool = True,
    left_stand_in: DataFrame | None = None,
    right_stand_in: DataFrame | None = None,
) -> DataFrame:
    """Left join on equal keys, or inner join if ``keep_unmatched`` is false.

    Null keys never match. If both join keys have the same name, the column appears once.
    """
    left_key_col = col(left_key)
    right_key_col = col(_KEY)
    right_keys_df = (right_stand_in or right).select(right_key).dropna()
    right = right.withColumn(_KEY, col(right_key)).filter(right_key_col.isNotNull())
    if right_key == left_key:
        right = right.drop(right_key)
    _reject_clashes(left, right)

    left_salt = right_salt = None
    if not is_broadcastable(right):
        left_salt, right_salt = run_concurrently(
            left.sparkSession,
            lambda: _Salt.find("left", left_stand_in or left, left_key_col),
            lambda: _Salt.find("right", right_keys_df, col(right_key)),
        )
    if left_salt:
        left, right = left_salt.cut(left, left_key_col), left_salt.replicate(
            right, right_key_col
        )
    if right_salt:
        left, right = right_salt.replicate(left, left_key_col), right_salt.cut(
            right, right_key_col
        )

    salts = [salt for salt in (left_salt, right_salt) if salt]
    conditions = [
        left_key_col == right_key_col,
        *(col(s.piece) == col(s.copy) for s in salts),
    ]
    joined_df = left.join(right, conditions, "left" if keep_unmatched else "inner")
    if right_salt:
        # Right-side hot keys always have matches, so unmatched replicas just hit an empty bucket.
        joined_df = joined_df.filter(
            right_key_col.isNotNull() | (col(right_salt.copy) == _UNSALTED)
        )
    return joined_df.drop(
        _KEY, *(name for salt in salts for name in (salt.piece, salt.copy))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table that has one row per key. Unmatched rows get null values."""
    lookup_keys = [f"{_KEY}_{index}" for index in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    _reject_clashes(df, lookup_df)
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    key_hash = xxhash64(*keys)
    salt = (
        None
        if is_broadcastable(lookup_df)
        else _Salt.find("left", stand_in or df, key_hash)
    )
    if not salt:
        return df.join(lookup_df, conditions, "left").drop(*lookup_keys)

    # Cast the lookup keys, since equal values only have equal hashes if their types match.
    cast_keys = [
        col(lookup_key).try_cast(df.schema[key].dataType)
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    df, lookup_df = salt.cut(df, key_hash), salt.replicate(
        lookup_df, xxhash64(*cast_keys)
    )
    conditions.append(col(salt.piece) == col(salt.copy))
    return df.join(lookup_df, conditions, "left").drop(
        *lookup_keys, salt.piece, salt.copy
    )


def flag_matches(
    df: DataFrame, keys_df: DataFrame, flag_col: str, stand_in: DataFrame | None = None
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``keys_df`` on all of its columns."""
    lookup_df = keys_df.distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_df, keys_df.columns, stand_in).withColumn(
        flag_col, isnotnull(flag_col)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, joining on all of its columns."""
    return flag_matches(df, keys_df, _MATCHED).filter(_MATCHED).drop(_MATCHED)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, joining on all of its columns."""
    return flag_matches(df, keys_df, _MATCHED).filter(~col(_MATCHED)).drop(_MATCHED)


def materialize_if_estimated_large(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of a large table if Spark estimates the summary to be large too."""
    return summary_df if is_small(summary_df) else materialize(summary_df)


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a typically small table if its size allows, otherwise use ``lookup_join``."""
    lookup_df = materialize_if_estimated_large(lookup_df)
    if not is_small(lookup_df):
        return lookup_join(df, lookup_df, keys, stand_in)
    output_cols = dict.fromkeys([*df.columns, *lookup_df.columns])
    return df.join(broadcast(lookup_df), list(keys), "left").select(
        *map(quoted, output_cols)
    )


def prefilter_by_batch_keys(
    df: DataFrame, key: str, batch_df: DataFrame, batch_key: str
) -> DataFrame:
    """Prefilter a large table to the rows that could match a batch, without shuffling the table.

    Range predicates covering the batch keys are pushed down to the scan for file skipping, so an
    outlier key costs one extra file. If the batch keys are small enough to broadcast, a semi join
    then keeps only the matching rows.
    """
    if is_broadcastable(df):
        return df
    keys_df = batch_df.select(col(batch_key).alias(_KEY))
    predicates = (
        col(key).between(low, high) for low, high in _key_ranges(keys_df.dropna())
    )
    filtered_df = df.filter(reduce(or_, predicates, lit(False)))
    if not is_broadcastable(keys_df):
        return filtered_df
    return filtered_df.join(keys_df.distinct(), col(key) == col(_KEY), "left_semi")


def _key_ranges(keys_df: DataFrame) -> list[tuple]:
    """Return up to ``_MAX_RANGES`` ranges that cover the keys, split at the widest gaps."""
    bounds = F.min(_KEY), F.max(_KEY)
    if not isinstance(keys_df.schema[_KEY].dataType, IntegralType):
        return [keys_df.agg(*bounds).first()]
    for shift_bits in range(8, 64, 8):
        clusters_df = keys_df.groupBy(
            shiftright(col(_KEY).cast("long"), shift_bits)
        ).agg(*bounds)
        if (
            len(clusters := clusters_df.coalesce(1).take(_MAX_CLUSTERS + 1))
            <= _MAX_CLUSTERS
        ):
            break
    min_keys, max_keys = (
        sorted(cluster[field_index] for cluster in clusters) for field_index in (1, 2)
    )
    gap_indexes = sorted(
        range(1, len(clusters)), key=lambda i: max_keys[i - 1] - min_keys[i]
    )
    split_points = sorted({0, *gap_indexes[: _MAX_RANGES - 1], len(clusters)})
    return [
        (min_keys[start], max_keys[end - 1]) for start, end in pairwise(split_points)
    ]


def _reject_clashes(left: DataFrame, right: DataFrame) -> None:
    left_cols = {name.lower() for name in left.columns}
    duplicate_cols = [name for name in right.columns if name.lower() in left_cols]
    if duplicate_cols:
        raise InputError(
            f"Both sides of a join have the column(s) {', '.join(duplicate_cols)}."
        )
