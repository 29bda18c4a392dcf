"""Katz backoff computations within one partition of the n-gram tables.

N-grams are the columns of a matrix of token ids, with the predicted token in the last row.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.packets import deserialize_packets
from riskframe.llm.texts import TokenizedTexts
from riskframe.llm.word_counts import FIRST_TOKEN, UNKNOWN, TokenIds

# Counts above this threshold are not discounted, as Katz recommends.
MAX_DISCOUNTED_COUNT = 5

_PIECES_PER_BUCKET = 4
# Prime multiplier that spreads the first buckets of consecutive token ids.
_STRIDE = 15_485_863


def good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return discount ratios indexed by count; the last ratio applies to all higher counts.

    ``count_of_counts[r]`` is the number of n-grams seen ``r`` times. If a ratio falls outside
    (0, 1], as it can on small corpora, the threshold is lowered or discounting is disabled.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    freqs = np.asarray(count_of_counts, float)
    for threshold in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, threshold + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            raw_ratios = (counts + 1) * freqs[counts + 1] / (counts * freqs[counts])
            correction = (threshold + 1) * freqs[threshold + 1] / freqs[1]
            ratios = (raw_ratios - correction) / (1 - correction)
        if np.all((ratios > 0) & (ratios <= 1)):
            discounts[counts] = ratios
            break
    return discounts


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns each n-gram to one of ``buckets`` partitions.

    The partition key is the last two tokens, which co-locates an n-gram with its backoff n-grams.
    N-grams after a rare word share one bucket. Those after a frequent word are spread over
    consecutive buckets in proportion to its count, and only their context totals are replicated.
    """

    ids: TokenIds
    order: int
    buckets: int

    def ngrams(
        self, ids: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams formed by the token ids at ``indices``, and their buckets."""
        grams = ids[indices]
        first_bucket, num_buckets = (array[indices[-2]] for array in self.homes(ids))
        return grams, (first_bucket + grams[-1] % num_buckets) % self.buckets

    def homes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first bucket and the number of buckets for the n-grams after each word."""
        share = np.where(
            words < FIRST_TOKEN, 1, self.ids.counts(words) / max(self.ids.total, 1)
        )
        num_buckets = np.minimum(
            np.ceil(share * self.buckets * _PIECES_PER_BUCKET), self.buckets
        )
        return words * _STRIDE % self.buckets, num_buckets.astype(np.int64)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Pack each n-gram's ids into one integer key, which acts as a hash on 64-bit overflow."""
        base = np.uint64((self.ids.distinct + FIRST_TOKEN) | 1)
        keys = grams[0].astype(np.uint64)
        for ids in grams[1:]:
            keys = keys * base + ids.astype(np.uint64)
        return keys

    def summed(self, grams: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        """Return the distinct n-grams sorted by key, then each of ``values`` summed per n-gram."""
        keys = self.keys(grams)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        return [
            grams[:, order[starts]],
            *(np.add.reduceat(col[order], starts) for col in values),
        ]

    def tallied(self, tables: Iterable[pa.Table], length: int) -> pa.Table:
        """Sum ``count`` by the last ``length`` tokens of each n-gram, with results sorted by key.

        Each table is sorted separately and merged column by column, so the result is never held
        in memory twice.
        """
        columns = [np.empty(0, np.uint64), *np.empty((1 + length, 0), np.int64)]
        for table in tables:
            grams, counts = self.summed(
                table_to_ngrams(table)[-length:], table["count"].to_numpy()
            )
            keys = self.keys(grams)
            positions = np.searchsorted(columns[0], keys)
            is_new = positions == np.searchsorted(columns[0], keys, side="right")
            columns[1][positions[~is_new]] += counts[~is_new]
            for index, values in enumerate([keys, counts, *grams]):
                columns[index] = np.insert(
                    columns[index], positions[is_new], values[is_new]
                )
        return ngrams_to_table(columns[2:], count=columns[1])


def build_ngram_codes(tokens: TokenizedTexts, order: int) -> np.ndarray:
    """Return the dictionary codes of the n-gram ending at each token.

    The code ``len(tokens.hashes)`` represents ``START``.
    """
    codes = [tokens.codes]
    for _ in range(order - 1):
        codes.insert(0, np.roll(codes[0], 1))
        codes[0][tokens.offsets[:-1]] = len(tokens.hashes)
    return np.stack(codes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changes = np.logical_or.reduce([col[1:] != col[:-1] for col in columns])
    return np.flatnonzero(np.concatenate([[True], changes]))


def ngrams_to_table(
    grams: Iterable[np.ndarray], **extra_columns: np.ndarray | pa.Array
) -> pa.Table:
    return pa.table(
        {**{f"token_{i}": ids for i, ids in enumerate(grams)}, **extra_columns}
    )


def table_to_ngrams(table: pa.Table) -> np.ndarray:
    token_cols = [name for name in table.column_names if name.startswith("token_")]
    return np.stack([table[name].to_numpy() for name in token_cols])


@dataclass(frozen=True)
class KatzEstimator:
    """State shared by all buckets: the partitioner and the discounts for each n-gram length."""

    layout: NgramPartitioner
    discounts: dict[int, np.ndarray]

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[length].take(counts, mode="clip")

    def unigram_masses(self) -> tuple[float, float]:
        """Return the count reserved for the unknown token, and the total count including it."""
        ids = self.layout.ids
        reserved = float(
            (ids.step_counts - self.discounted(1, ids.step_counts)) @ ids.step_widths
        )
        return (reserved, float(ids.total)) if reserved else (1.0, ids.total + 1.0)

    def context_sums(
        self, length: int, packet: pa.BinaryScalar
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of per-context partial sums for one bucket's n-grams of a given length.

        The sums are the raw counts (``count``), the mass removed by discounting (``freed``), and
        the discounted counts of the same tokens in the next shorter context (``covered``).
        """
        partitioner = self.layout
        if length > 2:
            suffixes = partitioner.tallied(deserialize_packets([packet]), length - 1)
            suffixes = (
                partitioner.keys(table_to_ngrams(suffixes)),
                suffixes["count"].to_numpy(),
            )
        for table in deserialize_packets([packet]):
            grams = table_to_ngrams(table)
            counts = table["count"].to_numpy()
            if length == 2:
                backoff_counts = partitioner.ids.counts(grams[1])
            else:
                backoff_counts = suffixes[1][
                    np.searchsorted(suffixes[0], partitioner.keys(grams[1:]))
                ]
            freed = counts - self.discounted(length, counts)
            covered = self.discounted(length - 1, backoff_counts)
            contexts, *sums = partitioner.summed(grams[:-1], counts, freed, covered)
            offsets = np.arange(contexts.shape[1] + 1) * len(contexts)
            context_lists = pa.ListArray.from_arrays(offsets, contexts.T.ravel())
            names = ["context", "count", "freed", "covered", "first_bucket", "spread"]
            yield pa.record_batch(
                [context_lists, *sums, *partitioner.homes(contexts[-1])], names
            )


class NgramBucket:
    """One partition of the n-gram tables, loaded into memory to score its n-grams.

    N-grams of the same length may span several tables, which must arrive in key order.
    """

    def __init__(
        self, estimator: KatzEstimator, ngrams: Iterable[pa.Table], contexts: pa.Table
    ):
        self._estimator = estimator
        key_fn = estimator.layout.keys
        chunks, self._contexts = defaultdict(list), {}
        for table in ngrams:
            grams = table_to_ngrams(table)
            chunks[len(grams)].append((key_fn(grams), table["count"].to_numpy()))
        self._counts = {
            n: tuple(map(np.concatenate, zip(*chunks.pop(n)))) for n in list(chunks)
        }
        for length in contexts["length"].unique().to_pylist():
            group = contexts.filter(pc.field("length") == length)
            keys = key_fn(
                pc.list_flatten(group["context"]).to_numpy().reshape(-1, length - 1).T
            )
            log_weights = np.log10(
                [group["total"].to_numpy(), group["backoff"].to_numpy()]
            )
            order = np.argsort(keys)
            self._contexts[length] = keys[order], log_weights[:, order]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last token, given its context."""
        estimator, length = self._estimator, len(grams)
        if length == 1:
            unknown_count, total = estimator.unigram_masses()
            discounted = estimator.discounted(1, estimator.layout.ids.counts(grams[0]))
            return np.log10(
                np.where(grams[0] == UNKNOWN, unknown_count, discounted) / total
            )
        if length not in self._contexts:
            return self.log_probabilities(grams[1:])

        log_total, log_probs = self._find(self._contexts[length], grams[:-1])
        is_seen = np.zeros(len(log_probs), bool)
        if length in self._counts:
            counts = self._find(self._counts[length], grams)
            is_seen = counts > 0
            discounted = estimator.discounted(length, counts[is_seen])
            log_probs[is_seen] = np.log10(discounted) - log_total[is_seen]
        log_probs[~is_seen] += self.log_probabilities(grams[1:, ~is_seen])
        return log_probs

    def _find(
        self, table: tuple[np.ndarray, np.ndarray], grams: np.ndarray
    ) -> np.ndarray:
        """Look up each n-gram's values by key, returning 0 for missing keys."""
        (keys, values), lookup_keys = table, self._estimator.layout.keys(grams)
        index = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        return np.where(keys[index] == lookup_keys, values[..., index], 0)
