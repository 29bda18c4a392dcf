"""An exact Jaccard similarity join on word shingles, with multiple prefix filters.

Under any global ordering, two similar sets share a shingle in their short prefixes. A pair is a
candidate only if it does so under every ordering, and only candidates are verified (Rong et al.,
2013). Pairs are never materialized, so near-duplicate clusters can be of any size:

1. A frequency sketch of all texts defines the first ordering, rarest first, which keeps common
   phrases and shared passages out of the prefixes.
2. The prefixes of distinct texts are shuffled once, and those with too little overlap are pruned.
3. For each shingle, one of its texts is chosen as the hub. Texts with a common hub form a
   neighbourhood, so every pair that passes the first filter shares a neighbourhood.
4. Neighbourhoods are split into bounded tiles, where all filters are applied and the remaining
   candidates are verified. Cross-tile pairs are then checked unless they are already connected.

Each distinct text is one graph node, so exact duplicates are never compared. Texts and shingles
are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframe.errors import InputError
from riskframe.functions.columns import column
from riskframe.llm.components import connected_components, with_roots
from riskframe.llm.rows import unwrap_rows, wrap_rows
from riskframe.llm.shingles import (
    Tile,
    sketch_counter_index,
    min_overlap,
    prefix_length,
    ranking,
    shingle_sets,
)
from riskframe.llm.texts import (
    iter_batch_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.repeats import with_duplicate_index
from riskframe.operators.running import (
    WindowAggregate,
    group_max,
    group_sum,
    running_totals,
)
from riskframe.session import parallelism
from riskframe.sources.scratch import materialize

_SKETCH_SEGMENTS = 256
# Shuffled prefixes are extended by the minimum overlap divided by this value, and the required
# number of shared shingles increases accordingly.
_EXTENSION = 16
# A fixed per-text overhead makes the byte limit bound the number of texts in a tile as well.
_BYTES_PER_TEXT = 8_192
_CROSS_BLOCK_FACTOR = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles are at least ``threshold`` similar.

    Tokenization follows ``texts.split_words``. The other fields affect performance, never results:
    ``orders`` is the number of global orderings, ``sketch_bits`` is log2 of the number of sketch
    counters, and ``block_bytes`` is the approximate amount of text per tile.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    sketch_bits: int = 22
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            not 0 < self._ratio <= 1
            or min(self.width, self.orders) < 1
            or self.sketch_bits < 8
        ):
            raise InputError(
                "Give a threshold in (0, 1], a word, an order and 8 sketch bits."
            )

    def components(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest reachable id).

        Null texts and texts without words have no shingles and match nothing. Every row is a
        separate document, even if its id is duplicated. Rows with a null id are matched as usual,
        but ``component_id`` is null only if the component has no other id.
        """
        return self._classify(documents, key, text).select(
            "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
        )

    def deduplicate(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the row with the lowest id in each component, preserving all its columns.

        Among rows with the same id and text, an arbitrary one is kept.
        """
        duplicates = self._classify(documents, key, text).filter(
            col("leader") != _document_sort_key()
        )
        drop_keys = duplicates.select(
            xxhash64("node", "doc_id").alias("identity")
        ).distinct()
        keyed = wrap_rows(
            documents, identity=xxhash64(xxhash64(column(text)), column(key))
        )
        unique_rows = with_duplicate_index(keyed, "copy", col("identity")).filter(
            "copy = 0"
        )
        flagged = adaptive_lookup_join(
            unique_rows, drop_keys.withColumn("follows", lit(True)), ["identity"]
        )
        return unwrap_rows(flagged.filter(isnull("follows")))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _classify(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return each row's id, node, shingle count and component representative (``leader``)."""
        texts = documents.select(
            column(key).alias("doc_id"),
            xxhash64(column(text)).alias("node"),
            column(text).alias("text"),
        )
        limit_arrow_batch_size(documents.sparkSession)
        sketch = documents.sparkSession.sparkContext.broadcast(
            self._frequency_sketch(texts)
        )
        # A materialized row id is stable across retries and cheaper to shuffle than a hash.
        numbered = self._prefixes(texts, sketch).withColumn(
            "row", monotonically_increasing_id()
        )
        prefixes = materialize(numbered)
        components = self._connect(_build_neighbourhoods(prefixes, texts), sketch)

        labelled = with_roots(
            prefixes.select("doc_id", "node", "n_shingles"), components
        )
        labelled = labelled.withColumn("root", when(col("n_shingles") > 0, col("root")))
        groups = labelled.filter(isnotnull("root")).groupBy("root")
        representatives = groups.agg(
            F.min(_document_sort_key()).alias("leader"), count("*").alias("rows")
        )
        joined = adaptive_lookup_join(
            labelled, representatives.filter("rows > 1"), ["root"]
        )
        return joined.withColumn("leader", coalesce("leader", _document_sort_key()))

    def _frequency_sketch(self, texts: DataFrame) -> np.ndarray:
        """Count shingle occurrences in a fixed-size array of counters indexed by hash."""
        width = self.width
        num_counters = 2**self.sketch_bits

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_counters, np.int64)
            for batch in iter_batch_chunks(batches):
                shingles = np.concatenate(shingle_sets(batch["text"], width))
                np.add.at(counts, sketch_counter_index(shingles, num_counters), 1)
            segments = [
                _downcast_counts(chunk).tobytes()
                for chunk in np.split(counts, _SKETCH_SEGMENTS)
            ]
            yield pa.record_batch(
                {"segment": range(_SKETCH_SEGMENTS), "counts": segments}
            )

        def decode_counts(counts: bytes) -> np.ndarray:
            return np.frombuffer(
                counts, f"u{len(counts) * _SKETCH_SEGMENTS // num_counters}"
            )

        def sum_counts(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                decode_counts(buf)
                for batch in batches
                for buf in batch["counts"].to_pylist()
            )
            total = _downcast_counts(sum(parts, np.uint64(0)))
            yield pa.record_batch({"segment": [key[0]], "counts": [total.tobytes()]})

        schema = "segment long, counts binary"
        partials = texts.select("text").mapInArrow(count_shingles, schema)
        sketch = np.zeros(
            (_SKETCH_SEGMENTS, num_counters // _SKETCH_SEGMENTS), np.uint64
        )
        for segment, counts in (
            partials.groupBy("segment").applyInArrow(sum_counts, schema).collect()
        ):
            sketch[segment] = decode_counts(counts)
        return _downcast_counts(sketch.ravel())

    def _prefixes(self, texts: DataFrame, sketch: Broadcast) -> DataFrame:
        """Compute each row's extended rarest-first ``prefix`` and its unextended length, ``core``.

        A matching text has at least ``needed`` of these shingles in its own extended prefix.
        """
        width, ratio = self.width, self._ratio

        def extract_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_batch_chunks(batches):
                sets = shingle_sets(batch["text"], width)
                sizes = np.array([len(s) for s in sets])
                core_lengths = prefix_length(sizes, ratio)
                overlap = min_overlap(sizes, ratio)
                lengths = np.minimum(core_lengths + overlap // _EXTENSION, sizes)
                prefixes = [
                    s[ranking(s, 0, sketch.value)[:n]] for s, n in zip(sets, lengths)
                ]
                flattened = np.concatenate(prefixes).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "node": batch["node"],
                        "n_shingles": sizes,
                        "core": core_lengths,
                        # The smallest set that could match has the shortest extension.
                        "needed": min_overlap(overlap, ratio) // _EXTENSION + 1,
                        "prefix": pa.ListArray.from_arrays(
                            lengths_to_offsets(lengths), flattened
                        ),
                    }
                )

        id_type = texts.schema["doc_id"].dataType.simpleString()
        prefix_fields = (
            "node long, n_shingles long, core long, needed long, prefix array<long>"
        )
        return texts.mapInArrow(extract_prefixes, f"doc_id {id_type}, {prefix_fields}")

    def _connect(self, members: DataFrame, sketch: Broadcast) -> DataFrame:
        """Compute connected components from the similar pairs within each neighbourhood."""
        block_counts = members.groupBy("hub").agg(
            _count_blocks(lit(True), self.block_bytes).alias("blocks")
        )
        members = adaptive_lookup_join(members, materialize(block_counts), ["hub"])
        # Replicate the hub to every block to connect most of a large cluster in one pass.
        tiles = when(col("node") == col("hub"), sequence(lit(0), col("blocks") - 1))
        tile = explode(tiles.otherwise(array(_hash_block_id("blocks"))))
        block_tiles = members.select(
            "hub", tile.alias("tile"), col("node").alias("label"), "text"
        )
        components = connected_components(self._join_tiles(block_tiles, sketch))

        multi_block = with_roots(members.filter("blocks > 1"), components)
        cross_tiles = _build_cross_tiles(
            multi_block, self.block_bytes * _CROSS_BLOCK_FACTOR
        )
        new_edges = materialize(self._join_tiles(cross_tiles, sketch))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _join_tiles(self, tiles: DataFrame, sketch: Broadcast) -> DataFrame:
        width = self.width
        ratio = self._ratio
        orders = self.orders

        def join_tile(table: pa.Table) -> pa.Table:
            sets = shingle_sets(table["text"].combine_chunks(), width)
            tile = Tile(sets, ratio, orders, sketch.value)
            edges = np.fromiter(
                tile.spanning_links(table["label"].to_numpy()), (np.int64, 2)
            )
            return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

        # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
        partitioned = tiles.repartition(parallelism(tiles.sparkSession), "hub", "tile")
        return partitioned.groupBy("hub", "tile").applyInArrow(
            join_tile, "node long, root long"
        )


def _document_sort_key() -> Column:
    """Build a key that sorts rows by id, nulls last, and then by text hash."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "node")


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _filter_shared_postings(
    postings: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Keep postings whose ``shingle`` occurs in multiple rows, adding per-shingle aggregates."""
    aggregates |= {"holders": group_sum(lit(1))}
    return running_totals(postings, ["shingle"], [col("row")], aggregates).filter(
        "holders > 1"
    )


def _build_neighbourhoods(prefixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return rows of ``hub``, ``node`` and ``text`` in which any two matching texts share a hub."""
    node_counts = prefixes.groupBy("node").agg(
        F.min("row").alias("first"), count("*").alias("copies")
    )
    flagged = adaptive_lookup_join(prefixes, node_counts.filter("copies > 1"), ["node"])
    deduped = flagged.filter(isnull("first") | (col("row") == col("first")))
    postings = deduped.select(
        "row", "core", posexplode("prefix").alias("position", "shingle")
    )
    postings = postings.select(
        "shingle", "row", expr("position < core").alias("is_core")
    )
    shared = materialize(_filter_shared_postings(postings).drop("holders"))

    # The text with the highest prefix overlap is the most likely to match all the others.
    overlaps = (
        shared.groupBy("row")
        .count()
        .join(prefixes.select("row", "node", "needed"), "row")
    )
    hub_rank = struct(expr("count / needed").alias("centrality"), "node").alias(
        "standing"
    )
    candidates = overlaps.filter("count >= needed").select("row", hub_rank)
    core_postings = adaptive_lookup_join(
        shared.filter("is_core"), candidates, ["row"]
    ).dropna(subset="standing")
    hubs = _filter_shared_postings(core_postings, hub=group_max("standing"))
    members = materialize(
        hubs.select(col("hub.node").alias("hub"), "standing.node").distinct()
    )

    member_nodes = members.select("node", lit(True).alias("is_wanted")).distinct()
    member_texts = adaptive_lookup_join(
        texts.select("node", "text"), member_nodes, ["node"]
    ).filter("is_wanted")
    return materialize(
        member_texts.drop("is_wanted").dropDuplicates(["node"]).join(members, "node")
    )


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    """Build an aggregate for the number of blocks needed by the texts matching ``condition``."""
    size_bytes = when(condition, octet_length("text") + _BYTES_PER_TEXT).otherwise(0)
    return ceil(F.sum(size_bytes) / block_bytes)


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(num_blocks_col))


def _build_cross_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood except those within its largest component.

    The ``outer`` blocks, which hold the texts outside that component, are numbered first. Each
    tile pairs an outer block with itself or with a later block.
    """
    largest_components = (
        members.groupBy("hub", "root")
        .count()
        .groupBy("hub")
        .agg(F.max(struct("count", "root"))["root"].alias("largest"))
    )
    members = adaptive_lookup_join(members, materialize(largest_components), ["hub"])
    is_outer = col("root") != col("largest")
    block_counts = members.groupBy("hub").agg(
        _count_blocks(is_outer, block_bytes).alias("outer"),
        _count_blocks(~is_outer, block_bytes).alias("inner"),
    )
    members = adaptive_lookup_join(members, materialize(block_counts), ["hub"]).filter(
        col("outer") > 0
    )

    block_id = when(is_outer, _hash_block_id("outer")).otherwise(
        col("outer") + _hash_block_id("inner")
    )
    num_partners = col("outer") + when(is_outer, col("inner")).otherwise(0)
    paired = members.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile = greatest(block_id, "partner") * col("outer") + least(block_id, "partner")
    return paired.select("hub", tile.alias("tile"), col("root").alias("label"), "text")
