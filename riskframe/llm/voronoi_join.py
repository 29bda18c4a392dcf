"""An exact k-nearest-neighbour join over Voronoi cells (Lu et al., 2012).

Queries and data are assigned to the cell of their nearest pivot. Compact per-cell statistics bound
the distance to the neighbours of a cell's queries. Nearby query cells are grouped, each data row is
replicated only to the groups whose bounds it satisfies, and each group is searched locally, again
using the bounds to prune cells.

To handle skew, a group with too many queries or too much data for one task is hash-partitioned on
both sides, so a cell may hold any share of the rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from riskframe.errors import InputError
from riskframe.functions.columns import column
from riskframe.llm.vectors import (
    QUERIES_PER_TASK,
    VALUES_PER_TASK,
    TopKMatches,
    SphereTransform,
    as_matrix,
    explode_partition_ids,
    hash_partition_id,
    rank_matches,
    squared_distances,
    squared_norm,
)
from riskframe.operators.frames import create_small_dataframe
from riskframe.sources.scratch import materialize

# Caps the collected cell statistics and the broadcast routes (at most one per pair of cells).
MAX_PIVOTS = 1_024

# Margin on every bound, well above the rounding error of distances on the unit sphere.
_TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 256
_TASK_KEYS = ("group", "block", "shard")


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds each query's exact top ``k`` matches by inner product.

    The other fields affect performance but never the result: the number of pivots (data rows
    sampled by hash), and the number of queries and of data vector components per task.
    """

    k: int
    pivots: int = 256
    queries_per_task: int = QUERIES_PER_TASK
    values_per_task: int = VALUES_PER_TASK

    def __post_init__(self) -> None:
        if self.k < 1 or not 1 <= self.pivots <= MAX_PIVOTS:
            raise InputError(
                f"Ask for at least one neighbour, and 1 to {MAX_PIVOTS:,} pivots."
            )

    def search(
        self,
        queries: DataFrame,
        data: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score``; ties go to the lower id.

        Each query is matched against all rows with a different id, and returns all of them if there
        are fewer than ``k``. Scores are integers if both sides are integral, and doubles otherwise.

        Rows are dropped if they have a null id or vector, a null or non-finite component, or a
        squared norm that overflows the score type. Zero vectors are kept, duplicate rows are
        removed, and shorter vectors are zero-padded. Distinct vectors that share an id are all
        included under that id. Other columns are ignored. If either side is empty, so is the result.
        """
        element_types = [
            df.schema[vector_col].dataType.elementType for df in (queries, data)
        ]
        score_type = (
            "long"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "double"
        )
        queries, data = (
            _filter_valid_vectors(df, id_col, vector_col, score_type)
            for df in (queries, data)
        )
        cells, k = self._draw_cells(data), self.k

        def search_task(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            return _search_top_k(cells, query_table, data_table, k)

        task_queries, task_data = self._deal(
            cells,
            _assign_cells(queries, cells, cells.sphere.lift_queries),
            _assign_cells(data, cells, cells.sphere.lift_data),
        )
        tasks = task_queries.groupBy(*_TASK_KEYS).cogroup(
            task_data.groupBy(*_TASK_KEYS)
        )
        matches = tasks.applyInArrow(
            search_task, f"query_id long, vec_id long, score {score_type}"
        )
        return rank_matches(matches, k)

    def _draw_cells(self, data: DataFrame) -> "_Cells":
        agg_exprs = F.max(size("vector")), F.max(squared_norm(col("vector")))
        max_dimension, max_squared_norm = data.agg(*agg_exprs).first()
        sphere = SphereTransform(math.sqrt(max_squared_norm or 0))
        dimension = max_dimension or 1
        sample = (
            data.orderBy(xxhash64("vector", "id"))
            .limit(self.pivots)
            .toArrow()["vector"]
        )
        pivots = (
            as_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension))
        )
        return _Cells(sphere, np.unique(sphere.lift_data(pivots), axis=0))

    def _deal(
        self, cells: "_Cells", queries: DataFrame, data: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate query and data rows to every task that needs them."""
        spark = data.sparkSession
        query_stats = _summarize_cells(queries)
        data_stats = _summarize_cells(data)
        pivot_distances = cells.distances(cells.pivots)[query_stats["cell"]]
        radius = query_stats["radius"].to_numpy()
        search_radius = radius + self._neighbour_distance(pivot_distances, data)
        # A neighbour of a cell's queries is at least this far from the pivot of its own cell.
        lower_bounds = pivot_distances - (radius + search_radius)[:, None] - _TOLERANCE
        groups = _group_cells(
            pivot_distances[:, query_stats["cell"]],
            query_stats["rows"],
            self.queries_per_task,
        )

        query_routes, data_routes = [], []
        for group_id, members in enumerate(groups):
            candidate_cells = data_stats.assign(
                least=lower_bounds[members].min(axis=0)[data_stats["cell"]]
            )
            candidate_cells = candidate_cells[
                candidate_cells["radius"] >= candidate_cells["least"]
            ]
            num_blocks = math.ceil(
                query_stats["rows"][members].sum() / self.queries_per_task
            )
            num_values = candidate_cells["rows"].sum() * cells.dimension
            num_shards = max(math.ceil(num_values / self.values_per_task), 1)
            partitioning = (group_id, num_blocks, num_shards)
            query_routes += [
                (cell, *partitioning) for cell in query_stats["cell"][members]
            ]
            data_routes += [
                (row.cell, *partitioning, row.least)
                for row in candidate_cells.itertuples()
            ]

        schema = "cell long, group long, blocks long, shards long"
        query_routes = broadcast(create_small_dataframe(spark, query_routes, schema))
        data_routes = broadcast(
            create_small_dataframe(spark, data_routes, f"{schema}, least double")
        )
        num_blocks = col("blocks")
        num_shards = col("shards")
        task_queries = queries.join(query_routes, "cell").select(
            "id",
            "vector",
            "group",
            hash_partition_id(num_blocks).alias("block"),
            explode_partition_ids(num_shards).alias("shard"),
        )
        routed = data.join(data_routes, "cell").where("distance >= least")
        task_data = routed.select(
            *data.columns,
            "group",
            explode_partition_ids(num_blocks).alias("block"),
            hash_partition_id(num_shards).alias("shard"),
        )
        return task_queries, task_data

    def _neighbour_distance(
        self, pivot_distances: np.ndarray, data: DataFrame
    ) -> np.ndarray:
        """Return a radius around each query cell's pivot that contains ``k + 1`` distinct ids."""
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        nearest = data.select("id", "cell", "distance", rank.alias("place"))
        nearest = nearest.where(col("place") <= self.k + 1).toArrow().to_pandas()
        nearest = nearest.drop_duplicates("id")
        if len(nearest) <= self.k:
            return np.full(len(pivot_distances), np.inf)
        upper_bounds = (
            pivot_distances[:, nearest["cell"]] + nearest["distance"].to_numpy()
        )
        return np.partition(upper_bounds, self.k, axis=1)[:, self.k]


@dataclass(frozen=True)
class _Cells:
    """Voronoi cells defined by pivots lifted onto the unit sphere."""

    sphere: SphereTransform
    pivots: np.ndarray

    @property
    def dimension(self) -> int:
        return self.pivots.shape[1] - 1

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_distances(points, self.pivots), 0))


def _assign_cells(
    df: DataFrame, cells: _Cells, lift: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Store the distinct rows with their ``cell`` and the ``distance`` to its pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = cells.distances(
                lift(as_matrix(batch["vector"], cells.dimension))
            )
            assigned = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield assigned.append_column("distance", pa.array(distances.min(axis=1)))

    schema = f"{df.schema.toNullable().toDDL()}, cell long, distance double"
    return materialize(df.distinct().mapInArrow(assign_batches, schema))


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    max_squared_norm = (
        2.0**63 * (1 - _TOLERANCE) if element_type == "long" else math.inf
    )
    return df.where(isnotnull("id") & (squared_norm(col("vector")) < max_squared_norm))


def _summarize_cells(df: DataFrame) -> pd.DataFrame:
    """Collect each non-empty cell's row count and radius (maximum distance to its pivot)."""
    cell_stats = df.groupBy("cell").agg(
        count("*").alias("rows"), F.max("distance").alias("radius")
    )
    return cell_stats.toArrow().sort_by("cell").to_pandas()


def _group_cells(
    pivot_distances: np.ndarray, cell_sizes: pd.Series, group_size: int
) -> list[list[int]]:
    """Seed groups far apart, then greedily add the nearest unassigned cell to the smallest group."""
    groups = []
    is_unassigned = np.ones(len(cell_sizes), bool)
    seed_distances = pivot_distances.sum(axis=1)
    for _ in range(min(math.ceil(cell_sizes.sum() / group_size), len(cell_sizes))):
        seed_cell = int(np.where(is_unassigned, seed_distances, -1).argmax())
        groups.append([seed_cell])
        is_unassigned[seed_cell], seed_distances = False, np.minimum(
            seed_distances, pivot_distances[seed_cell]
        )
    loads = [cell_sizes[members[0]] for members in groups]
    while is_unassigned.any():
        smallest_group = int(np.argmin(loads))
        cell = int(
            np.where(
                is_unassigned,
                pivot_distances[groups[smallest_group]].sum(axis=0),
                np.inf,
            ).argmin()
        )
        groups[smallest_group].append(cell)
        loads[smallest_group] += cell_sizes[cell]
        is_unassigned[cell] = False
    return groups


def _search_top_k(cells: _Cells, queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Find one task's top ``k`` matches, scanning near cells first so distant ones can be pruned."""
    data = data.sort_by([("cell", "ascending"), ("distance", "ascending")])
    top_k = TopKMatches(queries, data, cells.dimension, k)
    query_distances = cells.distances(cells.sphere.lift_queries(top_k.queries))
    query_cells = query_distances.argmin(axis=1)
    dist_to_nearest = query_distances.min(axis=1)
    pivot_distances = cells.distances(cells.pivots)
    data_distances = data["distance"].to_numpy()
    cell_offsets = np.searchsorted(
        data["cell"].to_numpy(), np.arange(len(cells.pivots) + 1)
    )
    for cell in np.argsort(query_distances.sum(axis=0)):
        dist_to_pivot = query_distances[:, cell]
        dist_to_boundary = (dist_to_pivot**2 - dist_to_nearest**2) / (
            2 * pivot_distances[query_cells, cell] + _TOLERANCE
        )
        for start in range(
            cell_offsets[cell], cell_offsets[cell + 1], _ROWS_PER_PRODUCT
        ):
            data_slice = slice(
                start, min(start + _ROWS_PER_PRODUCT, cell_offsets[cell + 1])
            )
            dist_to_slice = np.abs(
                dist_to_pivot
                - np.clip(
                    dist_to_pivot,
                    data_distances[start],
                    data_distances[data_slice.stop - 1],
                )
            )
            search_radius = np.sqrt(
                cells.sphere.squared_distance(top_k.query_norms, top_k.kth_scores)
            )
            top_k.verify(
                np.flatnonzero(
                    np.maximum(dist_to_boundary, dist_to_slice)
                    <= search_radius + _TOLERANCE
                ),
                data_slice,
            )
    return top_k.table()
