"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest matching context. If it never followed that context, the model encodes an escape and backs
off to the next shorter context, excluding the bytes already ruled out (method C with exclusion).
The models are static after training, and the language with the shortest code length is predicted.

A byte n-gram is packed into one integer: a leading 1, then the bytes as base-256 digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, octet_length, row_number

from riskframe.errors import InputError
from riskframe.functions.columns import UNIFORM_SCALE, column, deterministic_uniform
from riskframe.llm.texts import (
    as_bytes,
    iter_batch_chunks,
    byte_lengths,
    iter_text_chunks,
    lengths_to_offsets,
)
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.session import SEED
from riskframe.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_EMPTY_RUN = 1
_BITS_PER_RAW_BYTE = 8.0
_TIERS_PER_HALVING = 8
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, code_bits: double>"


@dataclass(frozen=True)
class ContextTree:
    """One language's PPM model: the cost in bits of each context's escape and of each n-gram.

    ``runs`` holds the n-grams, each a context followed by one byte. Both ``runs`` and
    ``contexts`` are sorted.
    """

    contexts: np.ndarray
    escape_bits: np.ndarray
    runs: np.ndarray
    run_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, longest_ngrams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build the tree from the count of each byte after its longest context."""
        ngrams, counts = _aggregate_suffix_counts(longest_ngrams, counts)
        contexts, parent, num_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parent, counts) + num_symbols
        probs = counts / totals[parent]

        # An escape excludes this context's bytes, so renormalize the shorter context without them.
        backoff_probs = np.full(len(ngrams), 1 / 256)
        has_context = contexts[parent] != _EMPTY_RUN
        backoff_probs[has_context] = probs[
            np.searchsorted(ngrams, _drop_first_byte(ngrams[has_context]))
        ]
        remaining_mass = np.maximum(
            1 - np.bincount(parent, backoff_probs), np.finfo(float).tiny
        )
        return cls(
            contexts,
            np.log2(remaining_mass) - np.log2(num_symbols / totals),
            ngrams,
            -np.log2(probs),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            index, is_seen = _find(self.runs, ngrams)
            bits[pending[is_seen]] += self.run_bits[index[is_seen]]
            pending = pending[~is_seen]
            ngrams = ngrams[~is_seen]

            index, is_escape = _find(self.contexts, ngrams >> 8)
            bits[pending[is_escape]] += self.escape_bits[index[is_escape]]
            is_unseen_byte = ngrams >> 8 == _EMPTY_RUN
            bits[pending[is_unseen_byte]] += _BITS_PER_RAW_BYTE
            pending = pending[~is_unseen_byte]
            ngrams = _drop_first_byte(ngrams[~is_unseen_byte])
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one static tree per language and contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text: str = "text",
        language: str = "lang",
        order: int = 4,
        max_training_bytes: int = 8 * 2**20,
    ) -> "LanguageIdentifier":
        """Train on the rows that have both a language label and a non-empty text.

        ``max_training_bytes`` limits the sample size, and therefore the model size. Each language
        gets an equal byte budget, filled with whole texts sampled by hash. The first sampling
        tier is always included, even if it exceeds the budget, so that no language is dropped.
        """
        if not 0 <= order <= MAX_ORDER:
            raise InputError(f"The order must lie between 0 and {MAX_ORDER}.")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_batch_chunks(batches):
                for label in batch["language"].unique():
                    texts = batch["text"].filter(pc.equal(batch["language"], label))
                    ngrams, counts = np.unique(
                        _extract_byte_ngrams(texts, order), return_counts=True
                    )
                    labels = pa.repeat(label, len(ngrams))
                    yield pa.record_batch(
                        {"language": labels, "run": ngrams, "count": counts}
                    )

        training_df = labelled_df.select(
            column(language).cast("string").alias("language"),
            column(text).alias("text"),
        ).where(col("language").isNotNull() & (octet_length("text") > 0))
        counts = (
            _sample_per_language(training_df, max_training_bytes)
            .mapInArrow(count_ngrams, "language string, run long, count long")
            .groupBy("language", "run")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas(strings_to_categorical=True)
        )
        trees = {
            label: ContextTree.from_counts(
                group["run"].to_numpy(), group["count"].to_numpy()
            )
            for label, group in counts.groupby("language", observed=True)
        }
        return cls(dict(sorted(trees.items())), order)

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Predict each text's language from all of its bytes, adding or replacing three columns.

        ``lang_pred`` is the language with the shortest code, with ties broken by name, and
        ``code_bits`` is that code's length. ``score`` is its probability relative to the other
        languages and a raw-byte baseline, so it is low for text in an unknown language.

        A text that is null or has no letters gets ``und``, a score of 0 and a null code length,
        as does every text if the model is empty. All rows are preserved, including duplicates.
        """
        labels, order = list(self.trees), self.order
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            list(map(vars, self.trees.values()))
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [ContextTree(**fields) for fields in broadcast_trees.value]
            for texts in iter_text_chunks(batches):
                yield _build_predictions(
                    texts, labels, _compute_code_lengths(texts, trees, order)
                )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        predictions = df.withColumn(
            "lang_pred", identify.asNondeterministic()(column(text))
        )
        fields = predictions.schema["lang_pred"].dataType.names
        return predictions.withColumns(
            {name: col("lang_pred")[name] for name in fields}
        )


def _sample_per_language(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each language's texts, lowest hash first, up to its share of ``max_bytes``."""
    tier = floor(
        log2(deterministic_uniform(SEED, "text") + UNIFORM_SCALE) * _TIERS_PER_HALVING
    )
    df = df.withColumn("tier", tier)
    size = F.sum(octet_length("text")).alias("size")
    tiers = materialize(df.groupBy("language", "tier").agg(size))
    budget = max_bytes / max(tiers.select("language").distinct().count(), 1)

    # Window partitions stay small: a language has at most a few hundred tiers.
    window = Window.partitionBy("language").orderBy("tier")
    is_selected = (F.sum("size").over(window) <= budget) | (
        row_number().over(window) == 1
    )
    selected_tiers = tiers.withColumn("fits", is_selected).where("fits")
    cutoffs = selected_tiers.groupBy("language").agg(F.max("tier").alias("last_tier"))
    sampled = adaptive_lookup_join(df, cutoffs, ["language"]).where(
        col("tier") <= col("last_tier")
    )
    return sampled.select("language", "text")


def _extract_byte_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return one n-gram per byte, with up to ``order`` preceding bytes from the same text."""
    data = np.frombuffer(b"".join([bytes(order), *as_bytes(texts)]), np.uint8)
    ngrams = np.full(len(data) - order, _EMPTY_RUN, np.int64)
    for start in range(order + 1):
        ngrams <<= 8
        ngrams |= data[start : start + len(ngrams)]
    lengths = byte_lengths(texts)
    starts = lengths_to_offsets(lengths)[:-1]
    for position in range(order):
        indices = starts[lengths > position] + position
        sentinel = 256 ** (position + 1)
        ngrams[indices] = sentinel + ngrams[indices] % sentinel
    return ngrams


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams without their first byte."""
    sentinels = 256 ** np.arange(MAX_ORDER + 2)
    sentinel = sentinels[np.searchsorted(sentinels, ngrams, side="right") - 2]
    return sentinel | ngrams & (sentinel - 1)


def _aggregate_suffix_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct suffixes of the n-grams and their total counts."""
    suffixes, weights = [], []
    while len(ngrams):
        suffixes.append(ngrams)
        weights.append(counts)
        has_context = ngrams >> 8 != _EMPTY_RUN
        ngrams = _drop_first_byte(ngrams[has_context])
        counts = counts[has_context]
    distinct, index = np.unique(np.concatenate(suffixes), return_inverse=True)
    return distinct, np.bincount(index, np.concatenate(weights))


def _find(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1)
    return index, sorted_keys[index] == lookup_keys


def _compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return a matrix of code lengths with one row per text and one column per tree."""
    encoded = pa.array(_extract_byte_ngrams(texts, order)).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    sort_order = np.argsort(ngrams)
    ngram_bits = np.empty(len(ngrams))
    lengths = byte_lengths(texts)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    bits = np.zeros((len(texts), len(trees)))
    for index, tree in enumerate(trees):
        ngram_bits[sort_order] = tree.code_lengths(ngrams[sort_order])
        bits[lengths > 0, index] = np.add.reduceat(ngram_bits[codes], starts)
    return bits


def _build_predictions(
    texts: pa.Array, labels: list[str], bits: np.ndarray
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(labels)
    best = bits.argmin(axis=1) if labels else np.zeros(len(texts), int)
    candidate_bits = np.column_stack([bits, byte_lengths(texts) * _BITS_PER_RAW_BYTE])
    best_bits = candidate_bits[np.arange(len(texts)), best]
    score = np.exp2(-np.logaddexp2.reduce(best_bits[:, None] - candidate_bits, axis=1))
    return pa.StructArray.from_arrays(
        [
            pa.array([*labels, UNDETERMINED]).take(
                np.where(has_prediction, best, len(labels))
            ),
            pa.array(np.where(has_prediction, score, 0.0)),
            pa.array(best_bits, mask=~has_prediction),
        ],
        ["lang_pred", "score", "code_bits"],
    )
