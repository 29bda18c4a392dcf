"""A Katz backoff language model (Katz, 1987) stored in distributed tables.

An observed n-gram's probability is its Good-Turing discounted count over its context's total. The
leftover mass goes to unseen tokens, in proportion to their probability under the next shorter
context, so every context's probabilities sum to exactly 1. At the unigram level it goes to the
unknown token. A context with no leftover mass gets a pseudocount of 1, so no text has zero
probability.

The model is not pruned. Fitting shuffles each task's distinct n-grams to their buckets. Scoring
routes each text's distinct n-grams the same way, evaluates them there and sums the partial scores.
Texts are never shuffled: only n-grams with a word missing from the broadcast vocabulary are joined
with the vocabulary table.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.errors import InputError
from riskframe.functions.columns import column
from riskframe.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    NgramBucket,
    KatzEstimator,
    NgramPartitioner,
    good_turing_discounts,
    ngrams_to_table,
    build_ngram_codes,
    find_run_starts,
    table_to_ngrams,
)
from riskframe.llm.packets import (
    PACKET_SCHEMA,
    PacketBuffer,
    Route,
    route_packets,
    rebatch_tables,
    serialize_packet,
    unpack,
    deserialize_packets,
)
from riskframe.llm.rows import unwrap_rows, wrap_rows
from riskframe.llm.texts import (
    iter_batch_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from riskframe.llm.word_counts import (
    BASE_COLUMNS,
    BROADCAST_WORDS,
    START,
    UNKNOWN,
    WordCounts,
    split_tokens,
    text_key,
)
from riskframe.operators.frames import create_small_dataframe, union_all
from riskframe.operators.joins import lookup_join, adaptive_lookup_join
from riskframe.session import parallelism
from riskframe.sources import storage
from riskframe.sources.scratch import (
    enable_shuffle_cleanup,
    materialize_with_shuffle_cleanup,
    create_scratch_folder,
    scratch_scope,
)

# Limits the per-bucket loads collected to the driver during scoring. Past it, buckets grow instead.
MAX_BUCKETS = 2**22

_NGRAMS_SCHEMA = (
    "bucket long, length int, tokens long, count_of_counts array<long>, packet binary"
)
_CONTEXT_SUMS_SCHEMA = "context array<long>, count long, freed double, covered double, first_bucket long, spread long"
_CONTEXTS_SCHEMA = (
    "bucket long, length int, context array<long>, total double, backoff double"
)
_TRACKED_COUNTS = range(MAX_DISCOUNTED_COUNT + 2)
# With many buckets, evaluate in waves so only one wave's shuffle files are on disk at a time.
_MAX_WAVES, _TASKS_PER_WAVE = 4, 32
# Adjacent texts are aggregated by the same task because consecutive ids compress well.
_TEXTS_PER_RUN = 256

# Converts n-grams, their buckets and their text ids into a table sorted by ``address``.
_ArrangeFn = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class KatzModel:
    """Unigram counts plus two tables partitioned by ``bucket`` and n-gram ``length``.

    ``ngrams`` stores each partition's counts as one packet. ``contexts`` has one row per context,
    with the ``total`` that normalizes its discounted counts and its ``backoff`` weight.
    """

    words: WordCounts
    ngrams: DataFrame
    contexts: DataFrame
    estimator: KatzEstimator
    training_texts: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: str = "text",
        order: int = 2,
        tokens_per_bucket: int = 3_000_000,
        broadcast_words: int = BROADCAST_WORDS,
    ) -> "KatzModel":
        """Fit on all tokens of all rows, including duplicates. Null texts are treated as empty.

        ``tokens_per_bucket`` and ``broadcast_words`` bound task memory and do not affect scores.
        If the input is empty, every token maps to the unknown token, which has probability 1.
        """
        if order < 2:
            raise InputError("Backing off needs n-grams of at least two tokens.")
        words = WordCounts.fit(df, text, broadcast_words)
        num_buckets = min(
            max(math.ceil(words.ids.total / tokens_per_bucket), 1), MAX_BUCKETS
        )
        partitioner = NgramPartitioner(words.ids.without_words(), order, num_buckets)
        ngrams = _count_ngrams(
            df.select(column(text).alias("text")), words, partitioner
        )
        estimator = _estimator(partitioner, ngrams)
        return cls(
            words,
            ngrams,
            _compute_backoff_weights(ngrams, estimator),
            estimator,
            df.count(),
        )

    def save(self, location: str) -> None:
        """Write the model to a new directory."""
        self.words.table.write.parquet(storage.join_path(location, "words"))
        for name, table in (("ngrams", self.ngrams), ("contexts", self.contexts)):
            sorted_df = table.repartition("bucket").sortWithinPartitions(
                "length", "bucket"
            )
            sorted_df.write.partitionBy("length").parquet(
                storage.join_path(location, name)
            )
        partitioner = self.estimator.layout
        settings = {
            "order": partitioner.order,
            "buckets": partitioner.buckets,
            "texts": self.training_texts,
        }
        spark = self.ngrams.sparkSession
        storage.write_text(
            spark, storage.join_path(location, "settings.json"), json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KatzModel":
        settings = json.loads(
            storage.read_text(spark, storage.join_path(location, "settings.json"))
        )
        words = WordCounts.from_table(
            spark.read.parquet(storage.join_path(location, "words"))
        )
        ngrams = spark.read.schema(_NGRAMS_SCHEMA).parquet(
            storage.join_path(location, "ngrams")
        )
        contexts = spark.read.schema(_CONTEXTS_SCHEMA).parquet(
            storage.join_path(location, "contexts")
        )
        partitioner = NgramPartitioner(
            words.ids.without_words(), settings["order"], settings["buckets"]
        )
        return cls(
            words, ngrams, contexts, _estimator(partitioner, ngrams), settings["texts"]
        )

    def score(
        self, df: DataFrame, text: str = "text", with_base: bool = False
    ) -> DataFrame:
        """Add or replace ``score``: the log10 probability of each text, including its end token.

        Scores are always finite, and null texts are scored as empty. Rows are otherwise unchanged.
        ``with_base`` also adds the columns from ``WordCounts.score``. Unlike chaining the two
        calls, this avoids passing the texts through a join.
        """
        keyed = wrap_rows(df, key=text_key(column(text)), text=column(text))
        address_offsets = self._first_addresses(
            df.count() / max(self.training_texts, 1)
        )
        requests, keys = self._requests(keyed.select("key", "text"), address_offsets)
        scores = self._scores_by_key(requests, keys, address_offsets)
        keyed, base_cols = (
            (self.words.score(keyed), BASE_COLUMNS) if with_base else (keyed, ())
        )
        return unwrap_rows(
            adaptive_lookup_join(keyed, scores, ["key"], stand_in=keys),
            "score",
            *base_cols,
        )

    def _scores_by_key(
        self, requests: DataFrame, keys: DataFrame, address_offsets: np.ndarray
    ) -> DataFrame:
        """Compute the ``score`` for each distinct ``key``."""
        model_df = self._tables_by_address(address_offsets)
        num_tasks = int(address_offsets[-1])
        num_waves = min(math.ceil(num_tasks / _TASKS_PER_WAVE), _MAX_WAVES)
        partial_scores = []
        for wave in range(num_waves):
            in_wave = col("address") % num_waves == wave
            responses = self._evaluate(
                requests.where(in_wave), model_df.where(in_wave), num_tasks // num_waves
            )
            sums = _group_by_address(responses).applyInArrow(
                _sum_text_scores, "number long, score double"
            )
            partial_scores.append(materialize_with_shuffle_cleanup(sums))
        by_text = union_all([keys, *partial_scores]).groupBy("number")
        scores = by_text.agg(F.max("key").alias("key"), F.sum("score").alias("score"))
        return materialize_with_shuffle_cleanup(
            scores.groupBy("key").agg(F.min("score").alias("score"))
        )

    def _first_addresses(self, scale_factor: float) -> np.ndarray:
        """Return each bucket's address offset, allocating tasks by expected over average load."""
        partitioner = self.estimator.layout
        bucket_sizes = (
            self.ngrams.where(col("length") == 2).select("bucket", "tokens").toArrow()
        )
        loads = np.zeros(partitioner.buckets)
        loads[bucket_sizes["bucket"].to_numpy()] = (
            bucket_sizes["tokens"].to_numpy() * scale_factor
        )
        avg_load = max(partitioner.ids.total / partitioner.buckets, 1)
        return lengths_to_offsets(
            np.maximum(np.round(loads / avg_load), 1).astype(np.int64)
        )

    def _requests(
        self, texts: DataFrame, address_offsets: np.ndarray
    ) -> tuple[DataFrame, ...]:
        """Return packets of each text's distinct n-grams with their counts, and the text keys.

        A text's n-grams span hundreds of buckets, so it is identified by a monotonically
        increasing id, which compresses much better than its key.
        """
        partitioner = self.estimator.layout
        route = Route.among(address_offsets[-1])
        tasks_per_bucket = np.diff(address_offsets)

        def build_requests(
            ngrams: np.ndarray, buckets: np.ndarray, text_ids: np.ndarray
        ) -> pa.Table:
            addresses = address_offsets[buckets] + text_ids % tasks_per_bucket[buckets]
            indices, counts = _count_unique_keys(
                addresses, partitioner.keys(ngrams), text_ids
            )
            return ngrams_to_table(
                ngrams[:, indices],
                count=counts,
                number=text_ids[indices],
                address=addresses[indices],
            )

        return _route_ngrams(texts, self.words, partitioner, route, build_requests)

    def _tables_by_address(self, address_offsets: np.ndarray) -> DataFrame:
        """Replicate the n-gram and context rows to every task assigned to their bucket."""
        ranges = zip(
            range(len(address_offsets)), address_offsets, address_offsets[1:] - 1
        )
        ranges = create_small_dataframe(
            self.ngrams.sparkSession, ranges, "bucket long, first long, last long"
        )
        model_df = self.contexts.unionByName(
            self.ngrams.select("bucket", "packet"), allowMissingColumns=True
        )
        return adaptive_lookup_join(model_df, ranges, ["bucket"]).select(
            explode(sequence("first", "last")).alias("address"),
            *model_df.drop("bucket").columns,
        )

    def _evaluate(
        self, requests: DataFrame, model_df: DataFrame, num_tasks: int
    ) -> DataFrame:
        """Return packets of partial text scores, hash-partitioned over ``num_tasks`` addresses."""
        estimator = self.estimator
        route = Route.among(num_tasks)

        def score_group(request_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
            if not len(request_rows):
                return pa.table({})
            ngrams = chain.from_iterable(
                deserialize_packets([p]) for p in model_rows["packet"].drop_null()
            )
            bucket = NgramBucket(
                estimator, ngrams, model_rows.filter(model_rows["packet"].is_null())
            )
            sums = pa.concat_tables(
                _compute_partial_scores(bucket, t)
                for t in deserialize_packets(request_rows["packet"])
            )
            run_hashes = hash_array(sums["number"].to_numpy() // _TEXTS_PER_RUN)
            addressed = sums.append_column(
                "address", pa.array(run_hashes % num_tasks, pa.int64())
            )
            return pa.table(route.send([addressed.sort_by("address")]))

        cogrouped = _group_by_address(requests).cogroup(_group_by_address(model_df))
        return route_packets(cogrouped.applyInArrow(score_group, PACKET_SCHEMA), route)


def _route_ngrams(
    texts: DataFrame,
    words: WordCounts,
    partitioner: NgramPartitioner,
    route: Route,
    arrange: _ArrangeFn,
) -> tuple[DataFrame, DataFrame]:
    """Return packets of all n-grams, and the id (``number``) of each text that has a ``key``.

    A single pass over the texts materializes three kinds of rows: packets, id-to-key mappings, and
    n-grams with a word missing from the broadcast vocabulary. Those n-grams have their token ids
    resolved by joins and are then converted to packets too.
    """
    token_cols = [f"token_{position}" for position in range(partitioner.order)]
    hash_cols = [f"hash_{position}" for position in range(partitioner.order)]
    long_fields = dict.fromkeys(
        ["address", "number", *token_cols, *hash_cols], pa.int64()
    )
    schema = pa.schema({**long_fields, "packet": pa.binary(), "key": pa.binary()})
    vocabulary = words.ids
    has_rare_words = words.rare is not None
    has_keys = "key" in texts.columns

    def route_batch(
        batch: pa.RecordBatch, buffer: PacketBuffer
    ) -> Iterator[pa.RecordBatch]:
        tokens = split_tokens(batch["text"])
        codes = build_ngram_codes(tokens, partitioner.order)
        ngrams, buckets = partitioner.ngrams(
            np.append(vocabulary.resolve(tokens.hashes), START), codes
        )
        text_ids = np.repeat(batch["number"].to_numpy(), np.diff(tokens.offsets))
        if has_keys:
            yield batch.select(["number", "key"])
        if has_rare_words:
            needs_lookup = (ngrams == UNKNOWN).any(axis=0)
            ids, hashes = ngrams[:, needs_lookup], tokens.hashes.take(
                codes[:, needs_lookup], mode="clip"
            )
            hashes = [
                pa.array(values, mask=mask)
                for values, mask in zip(hashes, ids != UNKNOWN)
            ]
            yield pa.record_batch(
                [text_ids[needs_lookup], *ids, *hashes],
                ["number", *token_cols, *hash_cols],
            )
            ngrams, buckets, text_ids = (
                a.compress(~needs_lookup, -1) for a in (ngrams, buckets, text_ids)
            )
        if len(text_ids):
            yield from buffer.add(arrange(ngrams, buckets, text_ids))

    def pad_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(len(batch), field.type) for field in schema}
        return pa.record_batch(nulls | dict(zip(batch.column_names, batch.columns)))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = PacketBuffer(route)
        for batch in iter_batch_chunks(batches):
            yield from map(pad_to_schema, route_batch(batch, buffer))
        yield from map(pad_to_schema, buffer.flush())

    def route_resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = PacketBuffer(route)
        for table in rebatch_tables(map(pa.table, batches)):
            ids, codes = np.unique(table_to_ngrams(table), return_inverse=True)
            ngrams, buckets = partitioner.ngrams(
                ids, codes.reshape(partitioner.order, -1)
            )
            yield from buffer.add(arrange(ngrams, buckets, table["number"].to_numpy()))
        yield from buffer.flush()

    limit_arrow_batch_size(texts.sparkSession)
    numbered = texts.withColumn("number", monotonically_increasing_id())
    staged = materialize_with_shuffle_cleanup(
        numbered.mapInArrow(route_partition, from_arrow_schema(schema))
    )
    packets = staged.select("address", "packet").dropna()
    if has_rare_words:
        resolved = unresolved = staged.select("number", *token_cols, *hash_cols).dropna(
            subset=token_cols
        )
        for token_col, hash_col in zip(token_cols, hash_cols):
            with enable_shuffle_cleanup(texts.sparkSession):
                resolved = lookup_join(
                    resolved,
                    words.rare.select("id", "hash").toDF("id", hash_col),
                    [hash_col],
                    unresolved,
                )
            resolved = resolved.withColumn(token_col, coalesce("id", token_col)).drop(
                "id", hash_col
            )
        packets = packets.unionByName(
            materialize_with_shuffle_cleanup(
                resolved.mapInArrow(route_resolved, PACKET_SCHEMA)
            )
        )
    if route.span > 1:
        packets = materialize_with_shuffle_cleanup(route_packets(packets, route))
    return packets, staged.select("number", "key").dropna()


def _group_by_address(df: DataFrame) -> GroupedData:
    """Group by ``address``, preventing coalescing since packets are costly for their size."""
    return df.repartition(parallelism(df.sparkSession), "address").groupBy("address")


def _count_unique_keys(
    addresses: np.ndarray, keys: np.ndarray, *presorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and count of each distinct combination, sorted by address and key."""
    order = np.lexsort((keys, addresses.astype(np.min_scalar_type(addresses.max()))))
    run_starts = find_run_starts(
        keys[order], *(values[order] for values in presorted_keys)
    )
    return order[run_starts], np.diff(run_starts, append=len(order))


def _count_ngrams(
    texts: DataFrame, words: WordCounts, partitioner: NgramPartitioner
) -> DataFrame:
    def count_batch(ngrams: np.ndarray, buckets: np.ndarray, _: np.ndarray) -> pa.Table:
        indices, counts = _count_unique_keys(buckets, partitioner.keys(ngrams))
        return ngrams_to_table(
            ngrams[:, indices], count=counts, address=buckets[indices]
        )

    def sum_counts(
        address: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packets = (packet for batch in batches for packet in batch["packet"])
        for length in range(partitioner.order, 1, -1):
            row = _build_ngram_batch(
                address[0],
                length,
                partitioner.tallied(deserialize_packets(packets), length),
            )
            packets = row["packet"]
            yield row

    output_dir = create_scratch_folder(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        routed, _ = _route_ngrams(
            texts, words, partitioner, Route.among(partitioner.buckets), count_batch
        )
        return materialize_with_shuffle_cleanup(
            _group_by_address(routed).applyInArrow(sum_counts, _NGRAMS_SCHEMA),
            output_dir,
        )


def _build_ngram_batch(
    bucket: pa.Scalar, length: int, ngrams: pa.Table
) -> pa.RecordBatch:
    counts = ngrams["count"].to_numpy()
    row = {
        "bucket": bucket,
        "length": pa.scalar(length, pa.int32()),
        "tokens": counts.sum(),
        "count_of_counts": [
            np.count_nonzero(counts == count) for count in _TRACKED_COUNTS
        ],
        "packet": serialize_packet(ngrams),
    }
    return pa.RecordBatch.from_pylist([row])


def _estimator(partitioner: NgramPartitioner, ngrams: DataFrame) -> KatzEstimator:
    sums = [F.sum(col("count_of_counts")[count]) for count in _TRACKED_COUNTS]
    count_of_counts = {
        length: freqs
        for length, *freqs in ngrams.groupBy("length").agg(*sums).collect()
    }
    count_of_counts[1] = [
        partitioner.ids.step_widths[partitioner.ids.step_counts == count].sum()
        for count in _TRACKED_COUNTS
    ]
    return KatzEstimator(
        partitioner,
        {
            length: good_turing_discounts(freqs)
            for length, freqs in count_of_counts.items()
        },
    )


def _compute_backoff_weights(ngrams: DataFrame, estimator: KatzEstimator) -> DataFrame:
    """Materialize each context's total and backoff weight, once per bucket that needs it."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, packet in zip(batch["length"].to_pylist(), batch["packet"]):
                yield from estimator.context_sums(length, packet)

    partitioner = estimator.layout
    has_leftover_mass = F.sum("freed") > 0
    contexts = (
        ngrams.select("length", "packet")
        .mapInArrow(sum_contexts, _CONTEXT_SUMS_SCHEMA)
        .groupBy("context", "first_bucket", "spread")
        .agg(
            (F.sum("count") + when(has_leftover_mass, 0.0).otherwise(1.0)).alias(
                "total"
            ),
            when(has_leftover_mass, F.sum("freed")).otherwise(1.0).alias("freed"),
            F.sum("covered").alias("covered"),
        )
    )
    lower_order_total = lit(estimator.unigram_masses()[1])
    if partitioner.order > 2:
        contexts = materialize_with_shuffle_cleanup(contexts)
        totals = contexts.select("context", "total").toDF("shorter", "its_total")
        with_suffix = contexts.withColumn(
            "shorter", F.slice("context", 2, partitioner.order)
        )
        contexts = lookup_join(with_suffix, totals, ["shorter"])
        lower_order_total = coalesce("its_total", lower_order_total)

    backoff = (col("freed") / col("total")) / (1 - col("covered") / lower_order_total)
    replicated = contexts.withColumn(
        "step", explode(sequence(lit(0), col("spread") - 1))
    )
    return materialize_with_shuffle_cleanup(
        replicated.select(
            ((col("first_bucket") + col("step")) % partitioner.buckets).alias("bucket"),
            (size("context") + 1).alias("length"),
            "context",
            "total",
            backoff.alias("backoff"),
        )
    )


def _compute_partial_scores(bucket: NgramBucket, requests: pa.Table) -> pa.Table:
    scores = requests["count"].to_numpy() * bucket.log_probabilities(
        table_to_ngrams(requests)
    )
    text_ids = requests["number"].combine_chunks().dictionary_encode()
    sums = np.bincount(text_ids.indices.to_numpy(), scores)
    return pa.table({"number": text_ids.dictionary, "score": sums})


def _sum_text_scores(answers: pa.Table) -> pa.Table:
    by_text = pa.concat_tables(map(unpack, answers["packet"])).group_by(
        "number", use_threads=False
    )
    return by_text.aggregate([("score", "sum")]).rename_columns({"score_sum": "score"})
