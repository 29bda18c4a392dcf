import math

import pytest

from riskframe.operators import splits
from riskframe.plans import features
from riskframe.sources.workspace import Workspace
from tests.support import assert_same_rows, run_reference_sql


def matches_test_share(is_test):
    return abs(is_test.mean() - 0.2) <= 2 / math.sqrt(len(is_test))


def assert_matches_joined_rows(result, folder):
    columns = [name for name in result.columns if name != "split"]
    joined = run_reference_sql("build_joined_dataset", folder)
    assert_same_rows(result.select(columns), joined.select(columns))


def test_stratified_split_randomly_holds_out_exactly_20_percent_per_class(spark, small):
    result = features.stratified_split(spark, small)
    assert_matches_joined_rows(result, small)
    pdf = result.toPandas()
    is_test = pdf.split == "test"
    for _, class_is_test in is_test.groupby(pdf.is_disputed):
        assert class_is_test.sum() == round(len(class_is_test) / 5)
    for group_key in (
        pdf.payment_type,
        pdf.transaction_id > pdf.transaction_id.median(),
    ):
        assert all(matches_test_share(group) for _, group in is_test.groupby(group_key))


def test_stratified_split_divides_duplicates_and_is_partition_independent(
    spark, as_if_large
):
    df = spark.range(3_000).selectExpr(
        "if(id < 1000, null, id) as transaction_id",
        "id % 2 as detail",
        "if(id > 2990, null, int(id > 2700)) as is_disputed",
    )
    result = splits.stratified_split(df)
    assert_same_rows(result, splits.stratified_split(df.repartition(5, "detail")))
    pdf = result.toPandas()
    assert pdf.split.value_counts().to_dict() == {
        "train": 2_393,
        "test": 598,
        "unlabelled": 9,
    }
    assert matches_test_share(pdf.split[pdf.transaction_id.isna()] == "test")
    reseeded = splits.stratified_split(df, seed=1).drop(splits.DRAW)
    assert reseeded.exceptAll(result.drop(splits.DRAW)).count() > 300


def test_model_split_is_exact_and_separates_duplicate_ids_only_at_threshold(spark):
    df = spark.range(3_003).selectExpr(
        "id div 3 as transaction_id", "id", "0 as is_disputed"
    )
    pdf = splits.model_split(df).toPandas()
    assert (pdf.split == "test").sum() == 601
    assert (pdf.groupby("transaction_id").split.nunique() > 1).sum() == 1
    assert pdf[splits.DRAW].is_unique


def test_model_split_keeps_heavily_duplicated_ids_in_same_split(spark):
    df = spark.range(200 * 64).selectExpr(
        "id div 64 as transaction_id", "id", "0 as is_disputed"
    )
    splits_by_id = splits.model_split(df).toPandas().groupby("transaction_id").split
    assert (splits_by_id.nunique() == 1).all() and (
        splits_by_id.first() == "test"
    ).sum() == 40


def test_stratified_sample_caps_size_and_preserves_minority_class(spark):
    df = spark.range(1_000).selectExpr(
        "id as transaction_id", "int(id < 60) as is_disputed"
    )
    sample, class_counts = splits.stratified_sample(splits.stratified_split(df), 200)
    assert (
        class_counts
        == dict(sample.groupBy("is_disputed").count().collect())
        == {0: 140, 1: 60}
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_grouped_split_assigns_each_order_to_one_split(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = features.order_grouped_split(spark, folder)
    assert_matches_joined_rows(result, folder)
    per_order = result.toPandas().groupby("canonical_order_id")
    assert (per_order.split.nunique() == 1).all()
    is_test = per_order.split.first() == "test"
    for group_key in (
        per_order.is_disputed.max(),
        is_test.index > is_test.index[len(is_test) // 2],
    ):
        assert all(matches_test_share(group) for _, group in is_test.groupby(group_key))


def test_class_weights_balance_training_classes(spark, odd, tmp_path):
    features.class_weights(spark, odd, str(tmp_path))
    pdf = Workspace(spark, str(tmp_path)).load("weighted_training_rows").toPandas()
    totals = pdf.groupby("is_disputed").class_weight.sum()
    assert list(totals) == pytest.approx([len(pdf) / 2] * 2)
