"""Shared utilities for exact and approximate maximum inner product search (MIPS).

Both prune by Euclidean distance. Scaling the data into the unit ball and adding one coordinate
that lifts it onto the unit sphere reduces MIPS to nearest-neighbour search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

# Approximate number of queries and of data vector components per task.
QUERIES_PER_TASK = 2_048
VALUES_PER_TASK = 2**21

_RELATIVE_ERROR = 1e-12
_PENDING_PER_RESULT = 4


def is_finite(vector: Column) -> Column:
    """Return true only for a non-null vector with no null, NaN or infinite components."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def squared_norm(vector: Column) -> Column:
    values = vector.cast("array<double>")
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def hash_partition_id(num_partitions: Column | int) -> Column:
    """Hash ``id`` and ``vector`` into one of ``num_partitions`` roughly equal partitions."""
    return pmod(xxhash64("id", "vector"), lit(num_partitions))


def explode_partition_ids(num_partitions: Column | int) -> Column:
    """Replicate each row once per partition id."""
    return explode(sequence(lit(0).cast("long"), lit(num_partitions) - 1))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dimension``.

    Truncated components would only be multiplied by zero padding.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    width = max(dimension, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix[:, :dimension]


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared distances from ``left`` (rows) to ``right`` (columns), up to rounding error."""
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances


@dataclass(frozen=True)
class SphereTransform:
    """Lifts vectors onto the unit sphere, where ``radius`` is the largest data vector norm."""

    radius: float

    def lift_data(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / (self.radius or 1)
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - norms(scaled) ** 2, 0))])

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and zero-pad queries. Zero vectors stay at the origin, equidistant from all data."""
        query_norms = norms(vectors)
        return np.pad(
            vectors / np.where(query_norms > 0, query_norms, 1)[:, None],
            [(0, 0), (0, 1)],
        )

    def squared_distance(
        self, query_norms: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Convert scores to upper bounds on the squared distance from the lifted queries."""
        max_scores = query_norms * self.radius
        return np.maximum(2 - 2 * scores / np.where(max_scores > 0, max_scores, 1), 0)


class TopKMatches:
    """Tracks the top ``k`` verified matches for each query in a task.

    A matrix product prefilters the pairs. The remaining candidates are rescored component by
    component, so that identical vectors get identical scores and integer scores stay exact.
    """

    def __init__(
        self, queries: pa.Table, data: pa.Table, dimension: int, k: int
    ) -> None:
        self.queries = as_matrix(queries["vector"], dimension)
        self.data = as_matrix(data["vector"], dimension)
        self.query_norms = norms(self.queries)
        self.kth_scores = np.full(len(queries), -np.inf)
        self._query_ids = queries["id"].to_numpy()
        self._ids = data["id"].to_numpy()
        self._k = k
        self._slack = (
            _RELATIVE_ERROR * self.query_norms * norms(self.data).max(initial=0)
        )
        self._pairs = np.empty((2, 0), np.int64)
        self._scores = np.empty(0, self.data.dtype)
        self._pending: list[np.ndarray] = []

    def verify(
        self,
        active_queries: np.ndarray,
        data_slice: slice,
        mask: np.ndarray | bool = True,
    ) -> None:
        """Score ``active_queries`` against a slice of the data, keeping only pairs in ``mask``."""
        approx_scores = (
            self.queries[active_queries].astype(float)
            @ self.data[data_slice].astype(float).T
        )
        is_candidate = (
            approx_scores >= (self.kth_scores - self._slack)[active_queries, None]
        )
        query_idx, data_idx = np.divmod(
            np.flatnonzero(is_candidate & mask), approx_scores.shape[1]
        )
        pairs = np.stack([active_queries[query_idx], data_idx + data_slice.start])
        self._pending.append(pairs[:, self._query_ids[pairs[0]] != self._ids[pairs[1]]])
        max_results = self._k * len(self.queries)
        if (
            sum(batch.shape[1] for batch in self._pending)
            > _PENDING_PER_RESULT * max_results
        ):
            self.settle()

    def settle(self) -> None:
        """Merge pending candidates into the top ``k`` and update ``kth_scores``."""
        pairs = np.concatenate([self._pairs, *self._pending], axis=1)
        query_idx, data_idx = pairs[:, len(self._scores) :]
        new_scores = np.zeros(len(query_idx), self.data.dtype)
        for query_component, data_component in zip(self.queries.T, self.data.T):
            new_scores += query_component.take(query_idx) * data_component.take(
                data_idx
            )
        scores = np.concatenate([self._scores, new_scores])

        order = np.lexsort((pairs[1], self._ids[pairs[1]], -scores, pairs[0]))
        order = order[np.diff(pairs[:, order], prepend=-1).any(axis=0)]
        query_idx = pairs[0, order]
        rank = np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
        self.kth_scores[query_idx[rank == self._k - 1]] = scores[
            order[rank == self._k - 1]
        ]
        top_k_idx = order[rank < self._k]
        self._pairs, self._scores, self._pending = (
            pairs[:, top_k_idx],
            scores[top_k_idx],
            [],
        )

    def table(self) -> pa.Table:
        """Return the matches as a table of ``query_id``, ``vec_id`` and ``score``."""
        self.settle()
        query_idx, data_idx = self._pairs
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[data_idx],
                "score": self._scores,
            }
        )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge and rank per-task matches. Spark keeps ``k`` per query before and after the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
