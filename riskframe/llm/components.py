"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and even long chains converge in few iterations. A node's neighbours
are only aggregated to their minimum, so no adjacency list has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from riskframe.operators.joins import lookup_join, adaptive_lookup_join
from riskframe.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edge_list.columns
    edges = _stored(
        edge_list.select(greatest(src_col, dst_col), least(src_col, dst_col))
    )
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_stored(_large_star(edges))))
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. An isolated node is its own root."""
    joined = adaptive_lookup_join(df, components, ["node"])
    return joined.withColumn("root", coalesce("root", "node"))


def _stored(edges: DataFrame) -> DataFrame:
    """Materialize distinct edges from ``node`` to a smaller ``root``, dropping self-loops."""
    return materialize(edges.toDF("node", "root").filter("node != root").distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, _find_min_neighbours(edges), ["node"]).select(
        new_src, "least"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
