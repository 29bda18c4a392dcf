from datetime import datetime

import pytest

from riskframe.errors import FitError
from riskframe.operators.features import AmountBuckets, FeatureEncoding, feature_columns
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.scaling import Scaler
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans import features
from riskframe.sources.schemas import (
    CATEGORICAL_FEATURES,
    JOINED,
    MODEL_NUMERIC_FEATURES,
)
from riskframe.sources.workspace import Workspace
from tests.support import assert_same_rows, run_reference_sql


def make_amounts_df(spark, values):
    return create_small_dataframe(spark, zip(values), "payment_value double")


def test_buckets_are_right_closed_and_impute_nulls_with_median(spark):
    df = make_amounts_df(spark, [0.0, 10.0, 20.0, None, 40.0, 50.0, 60.0])
    buckets = AmountBuckets.fit(df)
    assert buckets == AmountBuckets(low_edge=20.0, high_edge=40.0, fill_value=30.0)
    names = [name for (name,) in df.select(buckets.bucket()).collect()]
    assert names == ["low", "low", "low", "medium", "medium", "high", "high"]


@pytest.mark.parametrize(
    "values",
    [[5.0] * 4, [1.0, 1.0, 1.0, 2.0, 3.0], [1.0, 9.0, None, None, None], [None], []],
)
def test_duplicate_bucket_edges_raise_fit_error(spark, values):
    with pytest.raises(FitError, match="payment_value"):
        AmountBuckets.fit(make_amounts_df(spark, values))


def test_skips_features_with_missing_source_columns(spark):
    df = create_small_dataframe(
        spark,
        [(datetime(2024, 1, 1, 13), "web")],
        "order_purchase_timestamp timestamp_ntz, order_channel string",
    )
    assert FeatureEncoding.fit(df).apply(df).drop(*df.columns).first().asDict() == {
        "purchase_hour": 13,
        "purchase_dow": 0,
        "order_channel_web": True,
        "order_channel_nan": False,
    }


def test_values_differing_only_in_case_get_distinct_one_hot_columns():
    vocabulary = Vocabulary({"kind": ["CARD", "Card", "card", "card__2"]})
    assert len({name.lower() for name in vocabulary.columns}) == 5
    assert [flag.column for flag in vocabulary.flags if flag.value == "card"] == [
        "kind_card"
    ]
    assert vocabulary.names[0] == "kind_CARD" != vocabulary.columns[0]


def test_one_hot_and_index_encodings_round_trip_large_vocabulary(spark):
    df = spark.range(101).selectExpr(
        "id", "string(nullif(id, 100)) as kind", "'one' as few"
    )
    vocabulary = Vocabulary.fit(df.where("id != 7"), ["few", "kind"])
    indexed_df = vocabulary.collapse(vocabulary.encode(df))
    assert_same_rows(indexed_df.where("id != 7"), vocabulary.index(df).where("id != 7"))
    expected = [
        (row_id, None if row_id in (7, 100) else str(row_id)) for row_id in range(101)
    ]
    assert_same_rows(indexed_df.select("id", vocabulary.value("kind")), expected)


def test_saved_vocabulary_sets_no_flag_for_unseen_values(spark, tiny, tmp_path):
    features.category_vocabulary(spark, tiny, str(tmp_path))
    vocabulary = Vocabulary.from_table(
        Workspace(spark, str(tmp_path)).load("vocabulary")
    )
    values = dict.fromkeys(vocabulary.levels, "unseen")
    values.update(order_channel="web", payment_type=None)
    df = create_small_dataframe(
        spark, [values.values()], ", ".join(f"{name} string" for name in values)
    )
    flags = vocabulary.encode(df).first().asDict()
    assert {name for name in flags if flags[name]} == {
        "order_channel_web",
        "payment_type_nan",
    }


def test_feature_table_one_hot_encodes_categories_and_keeps_other_columns(
    spark, odd, tmp_path
):
    features.build_feature_table(spark, odd, str(tmp_path))
    saved = Workspace(spark, str(tmp_path)).saved("features")
    vocabulary = features.saved_encoding(saved).vocabulary
    features_pdf = saved.read().toPandas()
    for category in vocabulary.levels:
        one_hot_columns = [
            flag.column for flag in vocabulary.flags if flag.category == category
        ]
        assert (features_pdf[one_hot_columns].sum(axis=1) == 1).all()
    assert set(JOINED.columns) - set(features_pdf) == set(CATEGORICAL_FEATURES)
    assert set(feature_columns(saved.read())) == {
        *MODEL_NUMERIC_FEATURES,
        *vocabulary.columns,
    }


def test_model_matrix_contains_imputed_numeric_and_one_hot_features(spark, tiny):
    matrix = features.build_model_matrix(spark, tiny)
    imputed = run_reference_sql("impute_model_features", tiny).drop_columns(
        "filled_count"
    )
    assert_same_rows(matrix.select(imputed.column_names), imputed)
    flag_counts = matrix.drop(*imputed.column_names).toPandas().sum()
    vocabulary = run_reference_sql("category_vocabulary", tiny)
    assert sorted(flag_counts) == sorted(vocabulary["row_count"].to_pylist())


def test_scaler_uses_population_stddev_and_only_centers_constant_columns(spark):
    schema = "varying double, constant double, empty double"
    train_df = create_small_dataframe(
        spark, [(1.0, 0.1, None), (3.0, 0.1, None)] * 3, schema
    )
    test_df = create_small_dataframe(spark, [(4.0, 2.1, 5.0)], schema)
    assert_same_rows(
        Scaler.fit(train_df, train_df.columns).apply(test_df), [(2.0, 2.0, None)]
    )
