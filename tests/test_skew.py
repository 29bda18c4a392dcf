"""Tests that joins and running totals match native Spark and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from riskframe.errors import InputError
from riskframe.functions.columns import nulls_last
from riskframe.operators import running
from riskframe.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    prefilter_by_batch_keys,
    equi_join,
)
from riskframe.operators.labels import count_labelled_pairs, join_coverage
from riskframe.session import temporary_settings
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def all_tasks(spark):
    """Prevent adaptive query execution from coalescing the small partitions in these tests."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_keyed_df(spark, num_rows, key_expr, id_col):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_expr} as key", f"id as {id_col}"
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keep_unmatched", [True, False])
def test_equi_join_matches_native_join_with_skew_on_either_or_both_sides(
    spark, keep_unmatched
):
    left = make_keyed_df(spark, 200, "array(1, 2, null, id, id)[id % 5]", "a")
    right = make_keyed_df(spark, 90, "array(2, 3, null, id)[id % 4]", "b")
    expected = left.join(right, "key", "left" if keep_unmatched else "inner")
    assert_same_rows(equi_join(left, right, "key", "key", keep_unmatched), expected)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_join_key_is_distributed_across_tasks(spark, all_tasks, hot_side):
    left = make_keyed_df(spark, 4_000, "7" if hot_side == "left" else "id", "a")
    right = make_keyed_df(spark, 4_000, "7" if hot_side == "right" else "id", "b")
    joined = equi_join(left, right, "key", "key")
    assert largest_task_share(joined.where("b is not null")) < 0.5


def test_duplicate_rows_in_single_file_are_distributed_across_tasks(
    spark, all_tasks, tmp_path
):
    make_keyed_df(spark, 4_000, "7L", "a").drop("a").coalesce(1).write.parquet(
        f"{tmp_path}/copies"
    )
    duplicates = spark.read.parquet(f"{tmp_path}/copies")
    right = make_keyed_df(spark, 9, "id", "b")
    assert largest_task_share(equi_join(duplicates, right, "key", "key")) < 0.4


def test_lookup_semi_and_anti_joins_match_int_and_bigint_keys(spark):
    df = make_keyed_df(spark, 120, "int(if(id % 3 = 0, 5, nullif(id, 1)))", "a")
    lookup_df = make_keyed_df(spark, 40, "id", "b")
    keys_df = lookup_df.union(lookup_df).select("key")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )
    assert_same_rows(semi_join(df, keys_df), df.join(keys_df, "key", "semi"))
    assert_same_rows(anti_join(df, keys_df), df.join(keys_df, "key", "anti"))


def test_many_to_many_pairs_are_counted_without_materializing_join(spark):
    size = 300_000
    transactions = spark.range(size).selectExpr(
        "id as transaction_id", "7L as canonical_order_id"
    )
    orders = spark.range(size).selectExpr("7L as order_id", "id % 2 as merchant_id")
    disputes = spark.range(10).selectExpr("id as transaction_id")
    counts = count_labelled_pairs(transactions, orders, disputes, ["merchant_id"])
    assert_same_rows(
        counts, [(merchant, size**2 // 2, 5 * size) for merchant in (0, 1)]
    )
    assert join_coverage(transactions, orders, disputes).first().joined_rows == size**2


def test_equi_join_rejects_conflicting_column_names(spark):
    with pytest.raises(InputError, match="Amount"):
        equi_join(
            make_keyed_df(spark, 1, "id", "amount"),
            make_keyed_df(spark, 1, "id", "Amount"),
            "key",
            "key",
        )


@pytest.mark.parametrize(("limit", "kept"), [("-1", [3, 4, 5, 6]), ("1000", [3, 6])])
def test_prefilter_retains_all_rows_matching_batch_keys(spark, limit, kept):
    df = make_keyed_df(spark, 5_000, "id", "a")
    batch = make_keyed_df(spark, 3, "nullif(id * 3, 0)", "b")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = prefilter_by_batch_keys(df, "key", batch, "key")
        assert sorted(row.key for row in filtered_df.collect()) == kept
        assert prefilter_by_batch_keys(df, "key", batch.limit(0), "key").isEmpty()


@pytest.mark.parametrize("groups", [["team"], []])
def test_running_totals_match_native_window_functions(spark, groups):
    rng = random.Random(3)
    df = spark.createDataFrame(
        [
            (
                rng.choice(["big", "big", None, str(index % 40)]),
                rng.choice([None, 0.5, rng.random()]),
                index,
                rng.choice([None, -2, 1, 9]),
            )
            for index in range(500)
        ],
        "team string, time double, id int, value int",
    )
    totals = {
        "count": running.count_before(),
        "sum": running.sum_before("value"),
        "max": running.max_before("id"),
        "next": running.min_after("id"),
        "all": running.group_sum("value"),
    }
    second_step = {"top": running.group_max("sum")}
    actual = running.running_totals(
        df, groups, nulls_last("time", "id"), totals, second_step
    )

    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy(asc_nulls_last("time"), "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        count("*").over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)).alias("sum"),
        F.max("id").over(preceding_window),
        F.min("id").over(ordered_window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum("value").over(group_window),
    )
    assert_same_rows(
        actual, expected.withColumn("top", F.max("sum").over(group_window))
    )


@pytest.mark.parametrize("order", ["a", "key"], ids=["distinct rows", "copies"])
def test_skewed_group_gets_consecutive_row_numbers_across_tasks(
    spark, all_tasks, order
):
    df = make_keyed_df(spark, 4_000, "7", "a")
    numbered_df = running.running_totals(
        df, ["key"], [col(order)], {"n": running.count_before()}
    )
    numbered_pdf = numbered_df.select(
        "n", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(numbered_pdf.n) == list(range(4_000))
    assert numbered_pdf.task.value_counts(normalize=True).max() < 0.4
