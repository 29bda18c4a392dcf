"""Deterministic train/test splits and balanced class weights.

Rows are assigned to a split by a seeded hash of their IDs. Unlike ``randomSplit``, the assignment
is independent of row order, storage layout and partitioning, and is stable across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from riskframe.errors import FitError
from riskframe.functions.columns import (
    UNIFORM_SCALE,
    content_hash,
    deterministic_uniform,
)
from riskframe.operators.quantiles import OrderStatistics
from riskframe.operators.repeats import with_duplicate_index
from riskframe.session import SEED
from riskframe.sources.schemas import DOUBLE, LABEL, ROW_IDS
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import present_columns

SPLIT, DRAW = "split", "split_draw"
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SHARE = Fraction(1, 5)
CLASSES = (0, 1)

SPLIT_IDS = ("transaction_id", "canonical_order_id", "dispute_id")


def is_training() -> Column:
    return col(SPLIT) == TRAIN


def is_test() -> Column:
    return col(SPLIT) == TEST


def _sampling_keys_by_class(label: str) -> dict[str, Column]:
    """Return one sampling key column per class, null for rows outside that class."""
    return {f"class_{value}": when(col(label) == value, col(DRAW)) for value in CLASSES}


def stratified_split(
    rows: DataFrame,
    label: str = LABEL,
    ids: Sequence[str] = SPLIT_IDS,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
    together: bool = False,
) -> DataFrame:
    """Hold out exactly ``test_share`` of each class of a 0/1 label, rounded to the nearest row.

    Adds ``split``, which is 'unlabelled' for a null label, and ``split_draw``, a random per-row
    sampling key. Rows with the same IDs are sampled independently unless ``together`` is set.
    In that case they are sampled as one group, and only the group at a class's cutoff can span
    both splits. Rows without any ID are grouped only with their exact duplicates.

    ``rows`` is scanned several times. The result is materialized and cheap to reuse.
    """
    ids = present_columns(rows, ids)
    id_hash = xxhash64(label, *ids)
    # Round doubles so that partition-dependent floating-point error in sums cannot affect ordering.
    double_cols = {field.name for field in rows.schema if field.dataType == DOUBLE}
    row_hash = content_hash(sorted(rows.columns), rounded=double_cols)
    sampling_key = deterministic_uniform(seed, id_hash, "_copy")
    if together:
        has_id = reduce(or_, map(isnotnull, ids), lit(False))
        group_key = deterministic_uniform(
            seed, id_hash, when(has_id, 0).otherwise(row_hash)
        )
        sampling_key = group_key + col("_copy") * UNIFORM_SCALE
    indexed_df = with_duplicate_index(rows, "_copy", id_hash, row_hash)
    keyed_df = materialize(indexed_df.withColumn(DRAW, sampling_key).drop("_copy"))

    class_keys = _sampling_keys_by_class(label)
    stats = OrderStatistics(keyed_df.withColumns(class_keys), list(class_keys))
    test_sizes = {
        name: math.floor(count * test_share + Fraction(1, 2))
        for name, count in stats.counts.items()
    }
    cutoffs = stats.at_ranks(
        (name, size - 1) for name, size in test_sizes.items() if size
    )
    split_expr = when(isnull(label), UNLABELLED)
    for (name, _), cutoff in cutoffs.items():
        split_expr = split_expr.when(class_keys[name] <= cutoff, TEST)
    return keyed_df.withColumn(SPLIT, split_expr.otherwise(TRAIN))


def model_split(rows: DataFrame) -> DataFrame:
    """Apply the ``stratified_split`` used by models, keeping duplicate joined rows in one split.

    This prevents train/test leakage and makes the training rows identifiable by their IDs.
    """
    return stratified_split(rows, ids=ROW_IDS, together=True)


def grouped_split(
    rows: DataFrame,
    group: str = "canonical_order_id",
    ids: Sequence[str] = SPLIT_IDS,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Hold out about ``test_share`` of the groups, keeping each intact, without a shuffle."""
    row_key = deterministic_uniform(seed, *present_columns(rows, ids))
    sampling_key = when(isnull(group), row_key).otherwise(
        deterministic_uniform(seed, group)
    )
    return rows.withColumn(
        SPLIT, when(sampling_key < float(test_share), TEST).otherwise(TRAIN)
    )


def split_overlap(rows: DataFrame, group: str = "canonical_order_id") -> DataFrame:
    """Return one row with the train and test sizes and the number of groups present in both."""
    group_counts = rows.groupBy(group).agg(
        count_if(is_training()).alias(TRAIN), count_if(is_test()).alias(TEST)
    )
    return group_counts.agg(
        (F.sum(TRAIN) + F.sum(TEST)).alias("total_rows"),
        F.sum(TRAIN).alias("train_rows"),
        F.sum(TEST).alias("test_rows"),
        count_if(isnotnull(group) & (least(TRAIN, TEST) > 0)).alias("shared_groups"),
    )


def class_sizes(train_df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row count per class, raising ``FitError`` if either class is empty."""
    counts = train_df.agg(*(count_if(col(label) == value) for value in CLASSES)).first()
    sizes = dict(zip(CLASSES, counts))
    for value, size in sizes.items():
        if not size:
            raise FitError(
                f"No training row has {label} = {value}; a model needs both classes."
            )
    return sizes


def stratified_sample(
    train_df: DataFrame, max_rows: int, label: str = LABEL
) -> tuple[DataFrame, dict[int, int]]:
    """Downsample a split to at most ``max_rows`` rows, selected by sampling key.

    Returns the sample and its class counts. The minority class gets up to half of ``max_rows``.
    """
    sizes = class_sizes(train_df, label)
    if sum(sizes.values()) <= max_rows:
        return train_df, sizes
    if max_rows < len(CLASSES):
        raise FitError(f"{max_rows} training row(s) cannot hold both classes.")
    minority = min(sizes, key=sizes.get)
    minority_quota = min(sizes[minority], max_rows // 2)
    quotas = {
        c: minority_quota if c == minority else max_rows - minority_quota
        for c in CLASSES
    }
    class_keys = _sampling_keys_by_class(label)
    stats = OrderStatistics(train_df.withColumns(class_keys), list(class_keys))
    cutoffs = stats.at_ranks(
        (name, size - 1) for name, size in zip(class_keys, quotas.values())
    )
    is_sampled = reduce(
        or_, (class_keys[name] <= cutoff for (name, _), cutoff in cutoffs.items())
    )
    return train_df.filter(is_sampled), quotas


def balanced_class_weight(
    class_counts: Mapping[int, int], label: str = LABEL
) -> Column:
    """Return each row's balanced class weight: ``total_count / (2 * class_count)``."""
    total = sum(class_counts.values())
    weight = lit(None).cast("double")
    for value, count in class_counts.items():
        weight = when(col(label) == value, total / (2 * count)).otherwise(weight)
    return weight
