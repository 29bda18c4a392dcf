"""Token counts for a training corpus, with token IDs assigned by descending frequency.

Each text is tokenized into its words followed by an end token. Because IDs are ordered by count,
the count is a step function of the ID with fewer than sqrt(2 * total tokens) steps. Tasks can
therefore look up any unigram count by ID without holding the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    left,
    lit,
    log10,
    md5,
    unhex,
)

from riskframe.functions.columns import column, null_to_zero
from riskframe.llm.rows import unwrap_rows, wrap_rows
from riskframe.llm.texts import (
    TokenizedTexts,
    iter_batch_chunks,
    iter_text_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    null_to_empty,
    split_words,
    word_hash,
)
from riskframe.operators.joins import lookup_join, adaptive_lookup_join
from riskframe.operators.running import count_before, running_totals
from riskframe.sources.scratch import (
    enable_shuffle_cleanup,
    materialize_with_shuffle_cleanup,
)

START, UNKNOWN, FIRST_TOKEN = 0, 1, 2
BROADCAST_WORDS = 2**22
BASE_COLUMNS = ("n_tokens", "n_known", "base_score")

_END_TOKEN_HASH = word_hash(b"")
_KEY_BYTES = 12


def text_key(text: Column) -> Column:
    """Return a truncated MD5 digest of the text as a join key, treating null as empty."""
    return unhex(left(md5(null_to_empty(text)), lit(2 * _KEY_BYTES)))


@dataclass(frozen=True)
class TokenIds:
    """Executor-side vocabulary: a broadcast of the most frequent words and the count per ID."""

    common: Broadcast | None
    first_ids: np.ndarray
    step_counts: np.ndarray
    step_widths: np.ndarray

    @property
    def distinct(self) -> int:
        return int(self.step_widths.sum())

    @property
    def total(self) -> int:
        return int(self.step_counts @ self.step_widths)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count for each token ID, or 0 for ``START`` and ``UNKNOWN``."""
        step_indices = np.searchsorted(self.first_ids, ids, side="right")
        return np.concatenate([[0], self.step_counts])[step_indices]

    def without_words(self) -> "TokenIds":
        """Return a counts-only copy. Workers evict the broadcast once a task does not use it."""
        return replace(self, common=None)

    def resolve(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token IDs, using ``UNKNOWN`` for words not in the broadcast."""
        known_hashes, known_ids = self.common.value
        ids = np.full(len(hashes), UNKNOWN)
        sort_order = np.argsort(hashes)
        if len(known_hashes):
            index = np.minimum(
                np.searchsorted(known_hashes, hashes[sort_order]), len(known_hashes) - 1
            )
            is_known = known_hashes[index] == hashes[sort_order]
            ids[sort_order[is_known]] = known_ids[index[is_known]]
        return ids


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words plus an end token. Null or empty texts get only the end token."""
    hashes, codes, offsets = split_words(texts)
    token_codes = np.insert(codes, offsets[1:], len(hashes))
    return TokenizedTexts(
        np.append(hashes, _END_TOKEN_HASH),
        token_codes,
        offsets + np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class WordCounts:
    """A table of every training token's 64-bit ``hash``, ``count`` and ``id``."""

    table: DataFrame
    ids: TokenIds
    broadcast_words: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str = "text",
        broadcast_words: int = BROADCAST_WORDS,
    ) -> "WordCounts":
        """Count all tokens and broadcast only the ``broadcast_words`` most frequent ones."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_batch_chunks(batches):
                hashes, codes, _ = split_tokens(batch["text"])
                counts = np.bincount(codes, minlength=len(hashes))
                yield pa.record_batch(
                    {"hash": hashes[counts > 0], "count": counts[counts > 0]}
                )

        limit_arrow_batch_size(df.sparkSession)
        partial_df = df.select(column(text_col).alias("text")).mapInArrow(
            count_tokens, "hash long, count long"
        )
        counts_df = materialize_with_shuffle_cleanup(
            partial_df.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        frequency_order = [-F.col("count"), F.col("hash")]
        ranked_df = running_totals(
            counts_df, [], frequency_order, {"id": count_before()}
        )
        vocab_df = materialize_with_shuffle_cleanup(
            ranked_df.withColumn("id", F.col("id") + FIRST_TOKEN)
        )
        return cls.from_table(vocab_df, broadcast_words)

    @classmethod
    def from_table(
        cls, vocab_df: DataFrame, broadcast_words: int = BROADCAST_WORDS
    ) -> "WordCounts":
        broadcast_vocab = _broadcast_by_hash(
            vocab_df.filter(F.col("id") < FIRST_TOKEN + broadcast_words)
        )
        # Release the memory used to sort the vocabulary, which Arrow's pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        steps = vocab_df.groupBy("count").agg(
            F.min("id").alias("first"), count("*").alias("width")
        )
        steps = steps.select("first", "count", "width").toArrow().sort_by("first")
        token_ids = TokenIds(
            broadcast_vocab, *(col.to_numpy() for col in steps.columns)
        )
        return cls(vocab_df, token_ids, broadcast_words)

    @property
    def rare(self) -> DataFrame | None:
        """The vocabulary rows excluded from the broadcast, or None if all were broadcast."""
        if self.ids.distinct <= self.broadcast_words:
            return None
        return self.table.filter(F.col("id") >= FIRST_TOKEN + self.broadcast_words)

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``n_tokens``, ``n_known`` and ``base_score`` (log10, add-one smoothed)."""
        limit_arrow_batch_size(df.sparkSession)
        texts_df = wrap_rows(df, key=text_key(column(text_col)), text=column(text_col))
        scored_df = texts_df.withColumn(
            "sums", self._common_sums(F.col("text"))
        ).select("*", "sums.*")
        if self.rare is not None:
            sums_df = self._add_rare_words(
                scored_df.select("key", *BASE_COLUMNS, "lacking")
            )
            scored_df = adaptive_lookup_join(texts_df, sums_df, ["key"])
        return unwrap_rows(scored_df, *BASE_COLUMNS)

    def _common_sums(self, text: Column) -> Column:
        """Return ``BASE_COLUMNS`` from the broadcast words only, plus the unmatched word hashes."""
        token_ids = self.ids
        denominator = self.ids.total + self.ids.distinct + 1

        @arrow_udf(
            "n_tokens long, n_known long, base_score double, lacking array<long>"
        )
        def score_unigrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                hashes, codes, offsets = split_tokens(texts)
                counts = token_ids.counts(token_ids.resolve(hashes))
                unmatched_indices = np.flatnonzero((counts == 0)[codes])
                unmatched_offsets = np.searchsorted(unmatched_indices, offsets)
                unmatched_hashes = pa.ListArray.from_arrays(
                    unmatched_offsets, hashes[codes[unmatched_indices]]
                )
                scores = np.add.reduceat(
                    np.log10((counts + 1) / denominator)[codes], offsets[:-1]
                )
                values = [
                    np.diff(offsets),
                    np.diff(offsets - unmatched_offsets),
                    scores,
                    unmatched_hashes,
                ]
                yield pa.StructArray.from_arrays(values, [*BASE_COLUMNS, "lacking"])

        return score_unigrams.asNondeterministic()(text)

    def _add_rare_words(self, sums_df: DataFrame) -> DataFrame:
        """Deduplicate by ``key`` and update the sums with rare words from the full vocabulary."""
        sums_df = materialize_with_shuffle_cleanup(sums_df.dropDuplicates(["key"]))
        unmatched_df = sums_df.select("key", explode("lacking").alias("hash"))
        with enable_shuffle_cleanup(sums_df.sparkSession):
            joined_df = lookup_join(unmatched_df, self.rare, ["hash"])
        adjustments_df = joined_df.groupBy("key").agg(
            count("id").alias("found"), F.sum(log10(F.col("count") + 1)).alias("gain")
        )
        return materialize_with_shuffle_cleanup(
            sums_df.join(adjustments_df, "key", "left").select(
                "key",
                "n_tokens",
                (F.col("n_known") + null_to_zero("found")).alias("n_known"),
                (F.col("base_score") + null_to_zero("gain")).alias("base_score"),
            )
        )


def _broadcast_by_hash(vocab_df: DataFrame) -> Broadcast:
    """Broadcast the sorted word hashes and their IDs. The input must fit in driver memory."""
    sorted_vocab = (
        vocab_df.select("hash", F.col("id").cast("int")).toArrow().sort_by("hash")
    )
    return vocab_df.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in sorted_vocab.columns]
    )
