"""Shingle sets, global orderings for prefix filtering, and the similarity join of a bounded tile."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskframe.llm.texts import lengths_to_offsets, split_words

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    hashes, codes, offsets = split_words(texts)
    word_hashes = hashes.view(np.uint64)[codes]
    lengths = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for step in range(1, width):
        partial_hashes = shingles[:-step]
        np.copyto(
            partial_hashes,
            _mix_hashes(partial_hashes) + word_hashes[step:],
            where=words_remaining[:-step] > step,
        )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def min_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap a set of this size needs to meet the Jaccard threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length within which similar sets must overlap under any global ordering."""
    return size - min_overlap(size, threshold) + 1


def sketch_counter_index(shingles: np.ndarray, num_counters: int) -> np.ndarray:
    """Return each shingle's counter index in the frequency sketch."""
    return (shingles % np.uint64(num_counters)).view(np.int64)


def ranking(shingles: np.ndarray, order: int, sketch: np.ndarray) -> np.ndarray:
    """Return indices that sort shingles by a global ordering: 0 is rarest first, others random."""
    if order == 0:
        return np.argsort(
            sketch[sketch_counter_index(shingles, len(sketch))], kind="stable"
        )
    return np.argsort(_mix_hashes(_mix_hashes(shingles + np.uint64(order))))


class Tile:
    """A small batch of non-empty shingle sets and their prefixes under several global orderings."""

    def __init__(
        self,
        sets: list[np.ndarray],
        threshold: Fraction,
        orders: int,
        sketch: np.ndarray,
    ) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        encoded_sets = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(self._sizes)[1:-1]
        )
        self._is_probed = np.zeros(len(encoded.dictionary), bool)
        self._sets = encoded_sets
        self._prefixes = [
            [
                codes[
                    ranking(shingles, order, sketch)[
                        : prefix_length(len(codes), threshold)
                    ]
                ]
                for codes, shingles in zip(encoded_sets, sets)
            ]
            for order in range(orders)
        ]

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield edges between labels that span the components of the tile's similarity graph.

        Sets with the same label are already connected. Each set is compared only with unvisited
        sets, which avoids an all-pairs comparison within a group of near duplicates.
        """
        unvisited = np.arange(len(labels))
        while len(unvisited):
            new_labels, component, probes = labels[unvisited[:1]], set(), []
            while True:
                if len(new_labels):
                    component.update(new_labels.tolist())
                    is_reached = np.isin(labels[unvisited], new_labels)
                    probes += unvisited[is_reached].tolist()
                    unvisited = unvisited[~is_reached]
                if not probes or not len(unvisited):
                    break
                new_labels = labels[self._similar(probes.pop(), unvisited)]
            min_label = min(component)
            yield from ((label, min_label) for label in component - {min_label})

    def candidates(self, probe: int, indices: np.ndarray) -> np.ndarray:
        """Return the indices that pass the size filter and every ordering's prefix filter."""
        sizes = self._sizes[indices]
        probe_size = self._sizes[probe]
        indices = indices[
            self._passes(np.minimum(sizes, probe_size), np.maximum(sizes, probe_size))
        ]
        for prefixes in self._prefixes:
            indices = indices[self._shared(prefixes, probe, indices) > 0]
        return indices

    def _similar(self, probe: int, indices: np.ndarray) -> np.ndarray:
        indices = self.candidates(probe, indices)
        overlaps = self._shared(self._sets, probe, indices)
        return indices[
            self._passes(overlaps, self._sizes[probe] + self._sizes[indices] - overlaps)
        ]

    def _passes(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )

    def _shared(
        self, sets: list[np.ndarray], probe: int, indices: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of the probe set with each set at ``indices``."""
        if not len(indices):
            return np.zeros(0, int)
        candidate_sets = [sets[i] for i in indices.tolist()]
        self._is_probed[sets[probe]] = True
        hits = self._is_probed.take(np.concatenate(candidate_sets))
        self._is_probed[sets[probe]] = False
        return np.add.reduceat(
            hits,
            lengths_to_offsets(list(map(len, candidate_sets)))[:-1],
            dtype=np.int64,
        )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
