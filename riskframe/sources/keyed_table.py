"""A partitioned Parquet table with batch upserts whose cost scales with the affected data."""

import logging
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegralType, StructType

from riskframe.errors import InputError
from riskframe.functions.columns import floor_divide, null_to_zero
from riskframe.operators.frames import union_all
from riskframe.operators.joins import semi_join, lookup_join, prefilter_by_batch_keys
from riskframe.operators.skew import estimated_bytes
from riskframe.sources import storage
from riskframe.sources.scratch import materialize
from riskframe.sources.versions import Version, VersionStore

logger = logging.getLogger(__name__)

BLOCK_BYTES_SETTING = "spark.riskframe.keyBlockBytes"
DEFAULT_BLOCK_BYTES = 128 * 2**20

# A batch name, or a monotonically increasing streaming micro-batch id.
Batch = str | int

_BLOCK = "key_block"
_SEQUENCE = "_sequence"
_REMOVED = "_removed"
_NEWEST = "_newest"
# Caps the size of the block metadata. Beyond this limit, blocks grow larger instead.
_MAX_BLOCKS = 2**16
_SPLIT_GROWTH_FACTOR = 4


class KeyedTable:
    """A merge-on-read table in which a batch's rows replace all rows with the same ``key``.

    The base snapshot is partitioned into blocks on the first key column: by range for integers,
    otherwise by hash. A merge only appends the batch to a changelog, and a key lookup reads only
    the matching blocks. Once ``max_batches`` have accumulated, compaction rewrites the affected
    blocks, and the new snapshot references the unchanged blocks in place.

    Rows with a null key are never replaced. With ``recency`` columns, the row with the highest
    values in those columns is kept, regardless of batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        recency: Sequence[str] = (),
        max_batches: int = 12,
    ):
        self.spark, self.location = spark, location
        self.key = list(key)
        self.recency = list(recency)
        self.max_batches = max_batches
        self._snapshots = VersionStore(spark, location)

    def exists(self) -> bool:
        return self._snapshots.latest() is not None

    def details(self) -> dict[str, Any]:
        """Return the snapshot metadata, including the details passed to ``create``."""
        return self._snapshot().details

    def create(
        self, df: DataFrame, batches: Sequence[Batch] = (), **details: Any
    ) -> None:
        """Create or overwrite the table with ``df``, recording ``batches`` as already merged."""
        layout = {
            "key": self.key,
            "recency": self.recency,
            "blocks": 1,
            "block_width": None,
        }
        self._write(
            df, {**details, **layout, "batches": list(batches), "kept_blocks": {}}
        )

    def merged_batches(self) -> list[Batch]:
        """Return the merged batch names, oldest first, followed by the highest numeric batch id."""
        if (snapshot := self._snapshots.latest()) is None:
            return []
        versions = [snapshot, *reversed(list(self._changes(snapshot).finished()))]
        batches = [
            batch for version in versions for batch in version.details["batches"]
        ]
        numeric_ids = [batch for batch in batches if isinstance(batch, int)]
        return [batch for batch in batches if isinstance(batch, str)] + numeric_ids[-1:]

    def has_merged(self, batch: Batch) -> bool:
        """Return whether the batch has already been merged, logging a message if so."""
        merged_ids = [
            batch_id
            for batch_id in self.merged_batches()
            if isinstance(batch_id, type(batch))
        ]
        is_merged = (
            batch in merged_ids
            if isinstance(batch, str)
            else batch <= max(merged_ids, default=-1)
        )
        if is_merged:
            logger.info("%s already holds the batch %s.", self.location, batch)
        return is_merged

    def merge(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows atomically, skipping the batch if it has already been merged.

        ``removed`` lists keys whose stored rows are deleted even if ``df`` has no replacement.
        """
        batches = [] if batch is None else [batch]
        if batches and self.has_merged(batch):
            return
        if (snapshot := self._snapshots.latest()) is None:
            self.create(df, batches)
            return
        changes_df = df.withColumn(_REMOVED, lit(False))
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.withColumn(_REMOVED, lit(True))]
            )
        changelog = self._changes(snapshot)
        changelog.write(changes_df, batches=batches)
        if len(list(changelog.finished())) >= self.max_batches:
            self.compact()

    def accumulate(
        self,
        increments: DataFrame,
        batch: Batch,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add a batch to running totals, exactly once.

        ``aggregate`` receives the increments unioned with the stored rows for their keys, and
        must return one row per key.
        """
        if self.has_merged(batch):
            return
        if self.exists():
            increments = materialize(aggregate(increments))
            increments = union_all(
                [increments, self.rows_for(increments.select(*self.key))]
            )
        self.merge(aggregate(increments), batch)

    def compact(self) -> None:
        """Compact the changelog into a new snapshot, rewriting the affected blocks."""
        snapshot = self._snapshot()
        batch_dfs = [version.read() for version in self._changes(snapshot).finished()]
        if not batch_dfs:
            return
        folders = _block_folders(snapshot)
        affected_blocks = self._blocks_of(union_all(batch_dfs), snapshot)
        unchanged_blocks = {
            block: folder
            for block, folder in folders.items()
            if block not in affected_blocks
        }
        details = {
            **snapshot.details,
            "batches": self.merged_batches(),
            "kept_blocks": unchanged_blocks,
        }
        self._write(self._current(snapshot, affected_blocks), details)

    def read(self) -> DataFrame:
        """Read the latest snapshot with the changelog applied."""
        return self._current(self._snapshot())

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Return all current rows in the blocks that the given leading key values map to."""
        snapshot = self._snapshot()
        return self._current(snapshot, self._blocks_of(keys, snapshot))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching the given keys."""
        leading_key = self.key[0]
        return semi_join(
            prefilter_by_batch_keys(
                self.rows_near(keys), leading_key, keys, leading_key
            ),
            keys,
        )

    def _current(
        self, snapshot: Version, blocks: Collection[int] | None = None
    ) -> DataFrame:
        folders = _block_folders(snapshot)
        paths = (
            folders[block] for block in folders if blocks is None or block in blocks
        )
        reader = self.spark.read.schema(StructType.fromJson(snapshot.details["schema"]))
        snapshot_df = reader.parquet(
            *(storage.join_path(self.location, path) for path in paths)
        )
        batch_dfs = [
            version.read().withColumn(_SEQUENCE, lit(-age))
            for age, version in enumerate(self._changes(snapshot).finished())
        ]
        if not batch_dfs:
            return snapshot_df
        changes_df = union_all(batch_dfs)
        if blocks is not None:
            changes_df = changes_df.filter(
                self._block(snapshot.details).isin(list(blocks))
            )

        # Snapshot rows have a null sequence number, which sorts lowest.
        rank = struct(*self.recency, _SEQUENCE) if self.recency else col(_SEQUENCE)
        candidate_dfs = (
            [snapshot_df.dropna(subset=self.recency)] if self.recency else []
        )
        max_rank_df = (
            union_all([changes_df, *candidate_dfs])
            .groupBy(*self.key)
            .agg(F.max(rank).alias(_NEWEST))
        )
        joined_df = lookup_join(
            union_all([snapshot_df, changes_df]), max_rank_df, self.key
        )
        is_current = isnull(_NEWEST) | (rank == col(_NEWEST))
        current_df = joined_df.filter(is_current & ~col(_REMOVED).eqNullSafe(True))
        return current_df.drop(_SEQUENCE, _REMOVED, _NEWEST)

    def _block(self, details: dict[str, Any]) -> Column:
        leading_key = col(self.key[0])
        width = details["block_width"]
        partition_value = (
            null_to_zero(floor_divide(leading_key, width))
            if width
            else xxhash64(leading_key)
        )
        return (
            pmod(partition_value, lit(details["blocks"]))
            if details["blocks"] > 1
            else lit(0)
        )

    def _blocks_of(self, df: DataFrame, snapshot: Version) -> set[int]:
        if snapshot.details["blocks"] == 1:
            return {0}
        blocks_df = df.select(self._block(snapshot.details)).distinct()
        return {block for (block,) in blocks_df.collect()}

    def _write(self, df: DataFrame, details: dict[str, Any]) -> None:
        previous_folders = _block_folders(self._snapshot()) if self.exists() else {}
        with self._snapshots.add(
            **{**details, "schema": df.schema.jsonValue()}
        ) as folder:
            if details["blocks"] == 1:
                df.write.parquet(storage.join_path(folder, f"{_BLOCK}=0"))
            else:
                rebalanced_df = df.withColumn(_BLOCK, self._block(details)).hint(
                    "rebalance", _BLOCK
                )
                sorted_df = rebalanced_df.sortWithinPartitions(_BLOCK, *self.key)
                sorted_df.write.partitionBy(_BLOCK).parquet(folder)
        snapshot = self._snapshot()
        referenced_paths = [
            *previous_folders.values(),
            *_block_folders(snapshot).values(),
        ]
        self._snapshots.discard_superseded(
            {path.partition("/")[0] for path in referenced_paths}
        )
        self._split_if_outgrown(snapshot)

    def _split_if_outgrown(self, snapshot: Version) -> None:
        """Repartition the whole table, but only after each fourfold increase in size."""
        details = snapshot.details
        num_written_blocks = max(
            len(_block_folders(snapshot)) - len(details["kept_blocks"]), 1
        )
        target_bytes = int(
            self.spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        size_ratio = (
            storage.size(self.spark, snapshot.location)
            / num_written_blocks
            / target_bytes
        )
        if size_ratio < _SPLIT_GROWTH_FACTOR:
            return
        df = self._current(snapshot)
        if (row_count := df.count()) <= _SPLIT_GROWTH_FACTOR * details.get(
            "rows_at_split", 0
        ):
            return
        num_blocks = min(math.ceil(estimated_bytes(df) / target_bytes), _MAX_BLOCKS)
        width = None
        if isinstance(df.schema[self.key[0]].dataType, IntegralType):
            # Use the interquartile range so that outlier ids do not widen the block ranges.
            q1, q3 = df.approxQuantile(self.key[0], [0.25, 0.75], 0.01) or (0, 0)
            width = min(max(math.ceil(2 * (q3 - q1) / num_blocks), 1), 2**62)
        layout = {
            "blocks": num_blocks,
            "block_width": width,
            "kept_blocks": {},
            "rows_at_split": row_count,
        }
        self._write(df, {**details, **layout})

    def _snapshot(self) -> Version:
        if (snapshot := self._snapshots.latest()) is None:
            raise InputError(f"No table has been saved at {self.location}.")
        # Treat a legacy unpartitioned snapshot as a single block stored in the snapshot folder.
        legacy_layout = {
            "blocks": 1,
            "block_width": None,
            "kept_blocks": {0: snapshot.name},
        }
        return replace(snapshot, details=legacy_layout | snapshot.details)

    def _changes(self, snapshot: Version) -> VersionStore:
        return VersionStore(
            self.spark, storage.join_path(snapshot.location, "_changes")
        )


def _block_folders(snapshot: Version) -> dict[int, str]:
    """Map each non-empty block to its folder, relative to the table location."""
    partition_names = storage.matching_names(
        snapshot.spark, snapshot.location, f"{_BLOCK}=*"
    )
    unchanged_blocks = {
        int(block): folder for block, folder in snapshot.details["kept_blocks"].items()
    }
    return unchanged_blocks | {
        int(name.partition("=")[2]): f"{snapshot.name}/{name}"
        for name in partition_names
    }
