"""Exact, skew-tolerant running totals over ordered groups of any size.

A window sends each group to one task, which fails for the largest merchant or for all scores of
a model. This module range-partitions hot groups into slices by sort key. The window runs per
slice, and its result is merged with the partial aggregates of the group's other slices, read
from a small broadcast table. Rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    greatest,
    least,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from riskframe.functions.columns import null_to_zero
from riskframe.operators.search import with_count_below
from riskframe.operators.skew import find_hot_keys, isin_null_safe, salt_bucket_count
from riskframe.session import SEED
from riskframe.sources.scratch import materialize

_SLICE = "_slice"
_SORT_KEY = "_sort_key"
_TIE_BREAK = "_tie_break"
_SAMPLES_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class _WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    EARLIER = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate and the function that merges its partial results across slices."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    reach: _WindowFrame
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum over the preceding rows in the group; 0 if there are none."""
    return WindowAggregate(
        value,
        F.sum,
        _WindowFrame.EARLIER,
        lambda offset, slice_sum: null_to_zero(offset) + null_to_zero(slice_sum),
    )


def count_before() -> WindowAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> WindowAggregate:
    """Take the maximum over the preceding rows in the group; null if there are none."""
    return WindowAggregate(value, F.max, _WindowFrame.EARLIER, greatest)


def min_after(value: Column | str) -> WindowAggregate:
    """Take the minimum over the following rows in the group; null if there are none."""
    return WindowAggregate(value, F.min, _WindowFrame.LATER, least)


def group_sum(value: Column | str) -> WindowAggregate:
    """Sum over the whole group."""
    return WindowAggregate(value, F.sum, _WindowFrame.ALL, coalesce)


def group_max(value: Column | str) -> WindowAggregate:
    """Take the maximum over the whole group."""
    return WindowAggregate(value, F.max, _WindowFrame.ALL, coalesce)


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    *steps: Mapping[str, WindowAggregate],
    stand_in: DataFrame | None = None,
    store: bool = True,
) -> DataFrame:
    """Add one column per aggregate in each step; a step may reference columns from earlier steps.

    ``order`` takes plain sort keys, sorted ascending with nulls first. Negate a numeric key to
    sort descending, and see ``nulls_last``. The order of rows tied on all keys is unspecified.
    Null keys form their own group.

    ``rows`` is evaluated more than once, so its keys must be deterministic. If it is expensive,
    pass ``stand_in``, a cheaper DataFrame with a similar key distribution, to sample instead.
    ``rows`` is then computed only once, and materialized if a group is hot. With ``store=False``,
    the rows of hot groups are recomputed rather than materialized.
    """
    sliced = _slice_hot_groups(rows, stand_in or rows, groups, order)
    if sliced is None:
        return window_totals(rows, groups, order, *steps)

    rows, is_hot = sliced
    if stand_in is not None and store:
        rows = materialize(rows)
    for step in steps:
        rows = _add_sliced_aggregates(rows, is_hot, groups, order, step)
    return rows.drop(_SLICE, _TIE_BREAK)


def window_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    *steps: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups known to be small."""
    for step in steps:
        rows = rows.withColumns(
            {
                name: agg.merge(
                    lit(None), _aggregate_over_window(agg, agg.value, groups, order)
                )
                for name, agg in step.items()
            }
        )
    return rows


def _window_spec(
    partition_cols: Sequence[str], order: Sequence[Column], frame: _WindowFrame
) -> WindowSpec:
    # Spark recomputes a shrinking frame for every row; a growing one takes linear time.
    sort_keys = [key.desc() for key in order] if frame is _WindowFrame.LATER else order
    frame_end = Window.unboundedFollowing if frame is _WindowFrame.ALL else -1
    window = Window.partitionBy(*partition_cols).orderBy(*sort_keys)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_over_window(
    agg: WindowAggregate,
    value: Column | str,
    partition_cols: Sequence[str],
    order: Sequence[Column],
) -> Column:
    return agg.aggregate(value).over(_window_spec(partition_cols, order, agg.reach))


def _add_sliced_aggregates(
    rows: DataFrame,
    is_hot: Column,
    groups: Sequence[str],
    order: Sequence[Column],
    step: Mapping[str, WindowAggregate],
) -> DataFrame:
    partition_cols = [*groups, _SLICE]
    # Ungrouped slices all form one group, but a constant key would make Spark log warnings.
    group_key = struct(*groups) if groups else col(_SLICE) >= 0
    slice_aggs_df = (
        rows.filter(is_hot)
        .groupBy(group_key.alias("_rest_group"), col(_SLICE).alias("_rest_slice"))
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in step.items()))
    )
    cross_slice_df = slice_aggs_df.select(
        "_rest_group",
        "_rest_slice",
        *(
            _aggregate_over_window(
                agg, name, ["_rest_group"], [col("_rest_slice")]
            ).alias(f"_rest_of_{name}")
            for name, agg in step.items()
        ),
    )
    join_condition = (group_key == col("_rest_group")) & (
        col(_SLICE) == col("_rest_slice")
    )
    merged_cols = {
        name: agg.merge(
            col(f"_rest_of_{name}"),
            _aggregate_over_window(agg, agg.value, partition_cols, order),
        )
        for name, agg in step.items()
    }
    # Safe to broadcast at any input size: there is one row per slice of a hot group, so at most
    # about MAX_SALT_BUCKETS + MAX_HOT_KEYS rows.
    return (
        rows.join(broadcast(cross_slice_df), join_condition, "left")
        .withColumns(merged_cols)
        .drop(*cross_slice_df.columns)
    )


def _slice_hot_groups(
    rows: DataFrame, stand_in: DataFrame, groups: Sequence[str], order: Sequence[Column]
) -> tuple[DataFrame, Column] | None:
    """Return the rows with slice numbers and a hot-group predicate, or None if no group is hot."""
    if groups:
        hot_keys = find_hot_keys(stand_in, xxhash64(*groups))
        hot_row_count = sum(hot_keys.values())
        is_hot = isin_null_safe(xxhash64(*groups), hot_keys)
    else:
        hot_row_count = stand_in.count() or 1
        is_hot = lit(True)
    if not hot_row_count:
        return None

    sample_rate = min(
        1.0,
        salt_bucket_count(rows.sparkSession, hot_row_count)
        * _SAMPLES_PER_SLICE
        / hot_row_count,
    )
    keys = [*map(col, groups), *order]
    boundaries = _sample_slice_boundaries(stand_in.filter(is_hot), keys, sample_rate)
    if len(set(boundaries)) < len(boundaries):
        # Rows tied on every key exceed one slice. Splitting them needs a materialized random key.
        rows = materialize(rows.withColumn(_TIE_BREAK, rand()))
        keys.append(col(_TIE_BREAK))
        boundaries = _sample_slice_boundaries(rows.filter(is_hot), keys, sample_rate)
    keyed_df = rows.withColumn(_SORT_KEY, when(is_hot, _sort_key(keys)))
    array_type = ArrayType(keyed_df.schema[_SORT_KEY].dataType)
    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), array_type, _LOSSLESS_JSON_OPTIONS
    )
    sliced_df = with_count_below(
        keyed_df, _SLICE, boundary_array, len(boundaries), col(_SORT_KEY)
    )
    return sliced_df.drop(_SORT_KEY), is_hot


def _sort_key(keys: Sequence[Column]) -> Column:
    return struct(*(key.alias(f"key_{index}") for index, key in enumerate(keys)))


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[Column], sample_rate: float
) -> list[str]:
    """Return ascending sort keys, as JSON, that split the rows into roughly equal slices.

    ``sample_rate`` targets ``_SAMPLES_PER_SLICE`` keys per slice, so the sample is bounded too.
    """
    sample_df = rows.select(_sort_key(keys).alias("key")).sample(
        fraction=sample_rate, seed=SEED
    )
    sorted_keys = sort_array(collect_list("key"))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    return sample_df.agg(
        transform(boundaries, lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS))
    ).first()[0]
