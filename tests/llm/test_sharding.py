import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from riskframe.errors import InputError
from riskframe.llm import queries
from riskframe.llm.sharding import assign_shards, sample_allocation_matrix, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, executed_plan, make_documents_df, save
from tests.support import assert_same_rows


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


def test_allocation_matrix_follows_hypergeometric_distribution():
    rng, draws = np.random.default_rng(1), 6_000
    counts = Counter(
        tuple(sample_allocation_matrix([3, 4], [2, 2, 3], rng)[0]) for _ in range(draws)
    )
    assert len(counts) == 8
    for allocation, count in counts.items():
        expected = math.prod(map(math.comb, (2, 2, 3), allocation)) / math.comb(7, 3)
        assert count / draws == pytest.approx(expected, abs=0.02)


def test_trillion_row_allocation_matrix_has_exact_marginals_and_expected_stddev():
    matrix = np.array(
        sample_allocation_matrix(
            [10**10] * 100, [10**11] * 10, np.random.default_rng(2)
        )
    )
    assert set(matrix.sum(axis=1)) == {10**10} and set(matrix.sum(axis=0)) == {10**11}
    assert matrix.std() == pytest.approx(math.sqrt(10**10 * 0.1 * 0.9 * 0.99), rel=0.1)


def test_shard_assignment_is_balanced_uniform_and_independent_of_partitioning(spark):
    sharded = assign_shards(spark.range(20_003, numPartitions=2), 7).toArrow()
    assert_same_rows(
        sharded.select(["shard", "slot"]), expected_shard_positions(20_003, 7)
    )
    assert_same_rows(assign_shards(spark.range(20_003, numPartitions=5), 7), sharded)
    ids, shards, slots = (values.to_numpy() for values in sharded.columns)
    bin_counts = np.bincount((ids * 5 // 20_003 * 7 + shards) * 4 + slots * 4 // 2_858)
    assert ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 200
    reseeded = (
        assign_shards(spark.range(20_003), 7, seed=1).orderBy("id").toArrow()["shard"]
    )
    assert np.mean(reseeded.to_numpy()[ids] == shards) == pytest.approx(1 / 7, abs=0.02)


@pytest.mark.parametrize("is_large", [False, True])
def test_duplicate_rows_are_sharded_independently(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    df = spark.range(1_200).select(when(col("id") >= 400, col("id")).alias("value"))
    sharded = assign_shards(df, 4).collect()
    assert_same_rows([row[1:] for row in sharded], expected_shard_positions(1_200, 4))
    duplicates = Counter(
        (row.shard, row.slot // 150) for row in sharded if row.value is None
    )
    assert len(duplicates) == 8 and all(
        30 <= count <= 70 for count in duplicates.values()
    )


def test_assign_shards_handles_small_or_empty_input_and_column_collisions(spark):
    colliding_cols = {name: lit(name) for name in ("Shard", "row", "rank", "a.b")}
    df = spark.range(3).withColumns({**colliding_cols, "tags": create_map("id", "id")})
    sharded = assign_shards(df, 5)
    assert sharded.columns == ["id", "row", "rank", "a.b", "tags", "shard", "slot"]
    assert_same_rows(
        sharded.select("rank", "shard", "slot"), [("rank", n, 0) for n in range(3)]
    )
    assert assign_shards(df.limit(0), 5).collect() == []
    with pytest.raises(InputError):
        assign_shards(df, 0)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 2)
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(50))


def test_shard_documents_computes_edge_case_sizes_and_checksums_without_udfs(
    spark, tmp_path
):
    result = queries.shard_documents(
        spark, save(make_documents_df(spark, EDGE_CASE_TEXTS), tmp_path, "documents")
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", executed_plan(result)
    )
    data = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (n, len(raw) + 8, zlib.crc32(raw), "rows", 0, None)
        for n, raw in enumerate(data)
    ]
    assert_same_rows(result.drop("shard"), expected)
