"""Approximate nearest neighbour search using a few stable random projections (Sun et al., 2014).

Under ``m`` Gaussian projections, the ratio of a pair's projected to true squared distance is
chi-square distributed with ``m`` degrees of freedom. Each query therefore retrieves candidates
from a kd-tree over the projected points, in shells of increasing radius, and scores them exactly.
It stops once a row better than its current ``k``-th best would have been found with the requested
probability.

Rows are hash-partitioned into shards of bounded size, each with its own tree, and every block of
queries is searched against every shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, log, size

from riskframe.errors import InputError
from riskframe.functions.columns import column
from riskframe.llm.kd_tree import KdTree, kd_tree_order
from riskframe.llm.vectors import (
    QUERIES_PER_TASK,
    VALUES_PER_TASK,
    TopKMatches,
    SphereTransform,
    as_matrix,
    explode_partition_ids,
    norms,
    hash_partition_id,
    rank_matches,
    squared_norm,
)
from riskframe.session import SEED
from riskframe.sources.scratch import materialize

_INDEX_SCHEMA = (
    "shard long, id long, vector array<double>, position long, point array<double>"
)
# The squared search radius doubles each round, to at least this fraction of its stopping value.
_MIN_STEP = 1 / 32


@dataclass(frozen=True)
class ProjectionIndex:
    """A materialized table of vectors and their projections, in kd-tree order within each shard.

    Rows with a null id, or a vector that is null, zero or has a non-finite norm, are excluded
    from both data and queries. Rows are deduplicated and shorter vectors are zero-padded.
    Distinct vectors that share an id are all kept under that id. Other columns are ignored.
    """

    rows: DataFrame
    shards: int
    projection: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        projections: int = 10,
        seed: int = SEED,
        values_per_task: int = VALUES_PER_TASK,
    ) -> "ProjectionIndex":
        """Index all valid rows. No training is needed: projections are generated from the seed."""
        valid_df = _filter_valid_vectors(df, key, vector)
        num_rows, max_length = valid_df.agg(count("*"), F.max(size("vector"))).first()
        dimension = max_length or 1
        num_shards = max(math.ceil(num_rows * dimension / values_per_task), 1)
        projection = np.random.default_rng(seed).standard_normal(
            (dimension + 1, projections)
        )

        def index_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            vectors = as_matrix(shard["vector"], dimension)
            points = _fit_sphere_transform(vectors).lift_data(vectors) @ projection
            order = kd_tree_order(points)
            ordered = shard.take(order).append_column(
                "position", pa.array(np.arange(len(order)))
            )
            return ordered.append_column("point", pa.array(list(points[order])))

        sharded_df = valid_df.distinct().select(
            hash_partition_id(num_shards).alias("shard"), "id", "vector"
        )
        index_df = sharded_df.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA)
        return cls(materialize(index_df), num_shards, projection)

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        confidence: float = 0.97,
        queries_per_task: int = QUERIES_PER_TASK,
    ) -> DataFrame:
        """Find each query's approximate top ``k`` rows by inner product, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, with ties
        broken by the smaller id. If fewer than ``k`` rows qualify, all are returned; if either
        input is empty, so is the result. Each true neighbour is found with a probability of at
        least ``confidence``.
        """
        if k < 1 or not 0 < confidence < 1:
            raise InputError(
                "Ask for at least one neighbour, with a confidence between 0 and 1."
            )
        projection = self.projection
        num_shards = self.shards
        critical_value = chi_square_quantile(projection.shape[1], confidence)

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("position")
            top_k = TopKMatches(query_block, shard, len(projection) - 1, k)
            if len(query_block) and len(shard):
                tree = KdTree(as_matrix(shard["point"], projection.shape[1]))
                verify_with_early_termination(
                    top_k, tree, projection, k, critical_value
                )
            return top_k.table()

        valid_queries = _filter_valid_vectors(queries, key, vector)
        num_blocks = max(math.ceil(valid_queries.count() / queries_per_task), 1)
        replicated_queries = valid_queries.distinct().select(
            "*",
            hash_partition_id(num_blocks).alias("block"),
            explode_partition_ids(num_shards).alias("shard"),
        )
        replicated_index = self.rows.withColumn(
            "block", explode_partition_ids(num_blocks)
        )
        cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
            replicated_index.groupBy("shard", "block")
        )
        matches = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        return rank_matches(matches, k)


def verify_with_early_termination(
    top_k: TopKMatches,
    tree: KdTree,
    projection: np.ndarray,
    k: int,
    critical_value: float,
) -> None:
    """Verify candidates in shells of increasing radius until every query meets the stopping rule.

    A query stops when its squared projected search radius, divided by the squared true distance
    to its ``k``-th best match, reaches the chi-square ``critical_value``.
    """
    sphere = _fit_sphere_transform(top_k.data)
    points = sphere.lift_queries(top_k.queries) @ projection
    active = np.arange(len(points))
    inner = np.full(len(points), -np.inf)
    outer = tree.nearby_distance(points, k + 1)
    while len(active):
        for candidates in tree.shell(points, active, inner, outer):
            top_k.verify(*candidates)
        top_k.settle()
        threshold = critical_value * sphere.squared_distance(
            top_k.query_norms, top_k.kth_scores
        )
        inner = outer
        active = active[outer[active] < threshold[active]]
        outer = np.clip(2 * inner, threshold * _MIN_STEP, threshold)


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom."""

    def survival_function(value: float) -> float:
        half = value / 2
        powers = np.arange(dof % 2 / 2, dof / 2)
        terms = (
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
        return sum(terms) + dof % 2 * math.erfc(math.sqrt(half))

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if survival_function(middle) > 1 - probability
            else (low, middle)
        )
    return high


def _fit_sphere_transform(vectors: np.ndarray) -> SphereTransform:
    return SphereTransform(norms(vectors).max())


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    # This also drops zero and NaN norms: in Spark, log(0) is null and NaN sorts above infinity.
    return df.filter(isnotnull("id") & (log(squared_norm(col("vector"))) < math.inf))
