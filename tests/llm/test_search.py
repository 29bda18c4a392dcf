import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskframe.errors import InputError
from riskframe.llm import queries
from riskframe.llm.kd_tree import KdTree, kd_tree_order
from riskframe.llm.projection_search import (
    ProjectionIndex,
    chi_square_quantile,
    verify_with_early_termination,
)
from riskframe.llm.vectors import TopKMatches, SphereTransform, norms
from riskframe.llm.voronoi_join import VoronoiJoin
from tests.llm.corpora import save, read_parquet_rows, table
from tests.support import as_tuples, assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    (1_000, None),
    (2_000, [1.0, None]),
    (3_000, [float("nan"), 1.0]),
    (4_000, [float("inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_knn(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    matches = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query]).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        matches += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return [
        tuple(value.item() for value in map(np.asarray, match)) for match in matches
    ]


def make_clustered_vectors(
    count: int, dimension: int, seed: int, noise: float = 0.05
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((12, dimension))[rng.integers(12, size=count)]
    vectors += noise * rng.standard_normal(vectors.shape)
    return vectors / norms(vectors)[:, None]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert len(actual) == len(expected)
    retrieved, relevant = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(expected)


def test_chi_square_quantiles_match_reference_values():
    for degrees, probability, expected in [
        (1, 0.95, 3.841),
        (7, 0.99, 18.475),
        (10, 0.05, 3.940),
    ]:
        assert chi_square_quantile(degrees, probability) == pytest.approx(
            expected, abs=1e-3
        )


def test_shell_query_returns_exactly_the_points_within_distance_bounds():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((5_000, 3))
    query_points = rng.standard_normal((20, 3))
    points = points[kd_tree_order(points)]
    inner = np.full(20, 0.05)
    outer = np.full(20, 0.2)
    actual = np.zeros((20, 5_000), bool)
    for query_idx, rows, mask in KdTree(points).shell(
        query_points, np.arange(20), inner, outer
    ):
        actual[query_idx, rows] = mask
    distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    assert actual.any() and np.array_equal(
        actual, (distances >= 0.05) & (distances <= 0.2)
    )


def test_early_termination_skips_most_rows_of_clustered_data(monkeypatch):
    vectors = make_clustered_vectors(6_000, 32, 2)
    projection = np.random.default_rng(3).normal(size=(33, 10))
    points = SphereTransform(1.0).lift_data(vectors) @ projection
    order = kd_tree_order(points)
    data = pa.table({"id": order, "vector": list(vectors[order])})
    top_k = TopKMatches(data[::100], data, 32, 10)
    verified_counts = []
    original_verify = top_k.verify

    def verify_spy(query_idx, rows, mask):
        verified_counts.append(mask.sum())
        original_verify(query_idx, rows, mask)

    monkeypatch.setattr(top_k, "verify", verify_spy)
    critical_value = chi_square_quantile(10, 0.97)
    verify_with_early_termination(
        top_k, KdTree(points[order]), projection, 10, critical_value
    )
    assert len(top_k.table()) == 600 and sum(verified_counts) < 0.1 * 60 * 6_000


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3_000, 24)) * rng.lognormal(0, 0.5, (3_000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = table(spark, rows, EMBEDDING_SCHEMA)
    index = ProjectionIndex.build(df, values_per_task=24_000)
    actual = as_tuples(
        index.search(df.filter("vec_id % 20 = 0"), 20, queries_per_task=60)
    )
    assert index.shards == 3 and index.rows.count() == 3_000
    assert recall(actual, brute_force_knn(rows, 20, 20)) >= 0.95
    assert sorted(actual) == sorted(
        actual, key=lambda match: (match[0], -match[3], match[2])
    )


def test_approximate_search_job_meets_recall_target(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(folder, "embeddings")
    ]
    actual = as_tuples(queries.nearest_embeddings(spark, folder))
    assert recall(actual, brute_force_knn(rows, 20, 20)) >= 0.95


def test_search_jobs_handle_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, 0.5]),
        (0, [1.0, 0.5]),
        (3, [2.0]),
        (2, [1.0, 2.0]),
        (1, [-0.001, 0.0]),
    ]
    rows += [(100, [0.0, 0.0]), (7, []), *INVALID_EMBEDDINGS]
    colliding_cols = {
        name: lit("x") for name in ("id", "vector", "cell", "shard", "score")
    }
    folder = save(
        table(spark, rows, EMBEDDING_SCHEMA).withColumns(colliding_cols),
        tmp_path,
        "embeddings",
    )
    nearest = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -0.001)]
    assert_same_rows(queries.nearest_embeddings(spark, folder), nearest)
    top = [
        (0, 1, 2, 131_072),
        (0, 2, 3, 131_072),
        (0, 3, 7, 0),
        (0, 4, 100, 0),
        (0, 5, 1, -256),
    ]
    top += [(100, rank, vec_id, 0) for rank, vec_id in enumerate([0, 1, 2, 3, 7], 1)]
    assert_same_rows(queries.top_quantized_matches(spark, folder), top)


@pytest.mark.parametrize("kind", ["ties", "clusters", "huge"])
def test_voronoi_join_matches_brute_force(spark, kind):
    rng = np.random.default_rng(5)
    vectors = {
        "ties": rng.integers(-2, 3, (900, 3)),
        "clusters": make_clustered_vectors(900, 4, 6, noise=0.3),
        "huge": 10**9 + rng.integers(0, 4, (900, 4)),
    }[kind]
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    schema = (
        EMBEDDING_SCHEMA if kind == "clusters" else "vec_id long, embedding array<long>"
    )
    df = table(spark, rows, schema)
    join = VoronoiJoin(k=7, pivots=60, queries_per_task=20, values_per_task=1_000)
    actual = join.search(df.filter("vec_id % 4 = 0"), df)
    assert sorted(as_tuples(actual)) == brute_force_knn(rows, 4, 7)


def test_voronoi_join_limits_replication_of_clustered_data(spark, monkeypatch):
    rows = list(enumerate(make_clustered_vectors(2_400, 32, 7).tolist()))
    df = table(spark, rows, EMBEDDING_SCHEMA)
    assign_groups = VoronoiJoin._deal
    captured = []
    monkeypatch.setattr(
        VoronoiJoin,
        "_deal",
        lambda *args: captured.extend(assign_groups(*args)) or captured,
    )
    actual = VoronoiJoin(k=5, queries_per_task=20).search(
        df.filter("vec_id % 10 = 0"), df
    )
    assert sorted(as_tuples(actual)) == brute_force_knn(rows, 10, 5)
    replicas = captured[1].select("group", "id").distinct()
    assert replicas.select(
        "group"
    ).distinct().count() == 12 and replicas.count() < 3 * len(rows)


def test_exact_search_job_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small}/embeddings.parquet'"
        )
        expected = connection.sql(queries.TOP_QUANTIZED_MATCHES_SQL).fetchall()
    assert expected
    assert_same_rows(queries.top_quantized_matches(spark, small), expected)


def test_voronoi_join_rejects_zero_k():
    with pytest.raises(InputError):
        VoronoiJoin(k=0)
