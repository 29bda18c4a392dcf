"""Jobs that prepare model input: features, imputation, scaling, splits and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from riskframe.functions.columns import indicator, timestamp_ntz_literal, quoted
from riskframe.operators import splits
from riskframe.operators.features import (
    AMOUNT,
    AMOUNT_BUCKET,
    BUCKET_NAMES,
    AmountBuckets,
    FeatureEncoding,
    nullify_nan_categories,
    feature_columns,
    with_derived_features,
)
from riskframe.operators.frames import create_small_dataframe, table_size, union_all
from riskframe.operators.multiplicity import joined_row_weight
from riskframe.operators.scaling import Scaler, exact_medians, fill_missing, fill_values
from riskframe.operators.splits import (
    SPLIT,
    SPLIT_IDS,
    TEST,
    TRAIN,
    is_test,
    is_training,
)
from riskframe.operators.vocabulary import count_values, vocabulary_table
from riskframe.plans.datasets import joined_rows, load_weighted_tables, joined_stage
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    CATEGORICAL_FEATURES,
    DERIVED_NUMERIC_FEATURES,
    LABEL,
    MODEL_NUMERIC_FEATURES,
    PURCHASED_AT,
    RAW_NUMERIC_FEATURES,
    ROW_IDS,
)
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import present_columns
from riskframe.sources.versions import Version
from riskframe.sources.workspace import Output, Workspace

FEATURES = "features"
TRAIN_BEFORE = "2025-07-01"


def feature_stage(joined: Version, workspace: Workspace, reuse: bool = True) -> Version:
    """Build or reuse the feature table. The returned version's details hold the fitted encoding."""
    if not (reuse and workspace.is_finished(FEATURES, [joined.location])):
        df = joined.read()
        encoding = FeatureEncoding.fit(df)
        features = workspace.save(
            FEATURES, encoding.apply(df), encoding=encoding.to_json()
        )
        workspace.finish(
            FEATURES, {"size": table_size(features)}, [joined.location], [FEATURES]
        )
    return workspace.saved(FEATURES)


def saved_encoding(features: Version) -> FeatureEncoding:
    return FeatureEncoding.from_json(features.details["encoding"])


def build_feature_table(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Derive features from the joined table, one-hot encode categories, and save ``features``.

    The saved table has a boolean column per category value and keeps all other joined columns.
    Returns a compact view that lists each row's active one-hot columns in ``active_flags``.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    version = feature_stage(joined_stage(inputs, workspace), workspace, reuse=False)
    encoding = saved_encoding(version)
    df = encoding.vocabulary.collapse(version.read())
    df = df.withColumn("active_flags", encoding.active_flags())
    if encoding.buckets:
        df = df.withColumn(AMOUNT_BUCKET, encoding.vocabulary.value(AMOUNT_BUCKET))
    columns = (
        *ROW_IDS,
        LABEL,
        AMOUNT,
        AMOUNT_BUCKET,
        *DERIVED_NUMERIC_FEATURES,
        "active_flags",
    )
    return df.select(present_columns(df, columns))


def build_model_matrix(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the model matrix: IDs, label, imputed numeric features and one-hot columns."""
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    version = feature_stage(joined_stage(inputs, workspace), workspace)
    df = version.read()
    one_hot = set(saved_encoding(version).vocabulary.columns)
    columns = feature_columns(df)
    imputed = fill_missing(
        df, fill_values(df, [name for name in columns if name not in one_hot])
    )
    return imputed.select(*present_columns(df, ROW_IDS), LABEL, *map(quoted, columns))


def category_vocabulary(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Save the one-hot columns and counts of the seven categorical features as ``vocabulary``.

    ``Vocabulary.from_table`` loads the saved table as an encoder for new data.
    """
    payments, orders = load_weighted_tables(
        Inputs.of(spark, source), [*CATEGORICAL_FEATURES, AMOUNT]
    )
    columns = (*CATEGORICAL_FEATURES, AMOUNT_BUCKET)
    weight = joined_row_weight()
    payments = payments.withColumn(
        AMOUNT_BUCKET, AmountBuckets.fit(payments, weight).bucket()
    )
    value_counts = union_all(
        count_values(nullify_nan_categories(df), present_columns(df, columns), weight)
        for df in (payments, orders)
    )
    table = vocabulary_table(
        value_counts, CATEGORICAL_FEATURES, {AMOUNT_BUCKET: BUCKET_NAMES}
    )
    return Workspace.of(spark, output).save("vocabulary", table)


def impute_model_features(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Impute the model's ten numeric features with exact medians, saved as ``medians``."""
    joined = joined_rows(
        Inputs.of(spark, source), [*ROW_IDS, LABEL, *RAW_NUMERIC_FEATURES, PURCHASED_AT]
    )
    df = materialize(with_derived_features(joined).drop(PURCHASED_AT))
    medians = exact_medians(df, MODEL_NUMERIC_FEATURES)
    table = create_small_dataframe(
        spark, medians.items(), "feature string, median double"
    )
    Workspace.of(spark, output).save("medians", table)
    null_flags = (
        indicator(isnull(name))
        for name, median in medians.items()
        if median is not None
    )
    return fill_missing(df.withColumn("filled_count", sum(null_flags, lit(0))), medians)


def scale_features(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Standardize the six raw numeric features, fitting on purchases before ``train_before``.

    The medians, means and standard deviations are saved as ``scales``.
    """
    joined = joined_rows(
        Inputs.of(spark, source), [*ROW_IDS, *RAW_NUMERIC_FEATURES, PURCHASED_AT]
    )
    split = when(
        col(PURCHASED_AT) < timestamp_ntz_literal(train_before), TRAIN
    ).otherwise(TEST)
    df = materialize(joined.select(*ROW_IDS, split.alias(SPLIT), *RAW_NUMERIC_FEATURES))
    medians = exact_medians(df, RAW_NUMERIC_FEATURES)
    imputed = fill_missing(df, medians)
    scaler = Scaler.fit(imputed.filter(is_training()), RAW_NUMERIC_FEATURES)
    rows = [
        (name, medians[name], scaler.means[name], scaler.scale(name))
        for name in RAW_NUMERIC_FEATURES
    ]
    table = create_small_dataframe(
        spark, rows, "feature string, median double, mean double, scale double"
    )
    Workspace.of(spark, output).save("scales", table)
    return scaler.apply(imputed)


def stratified_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the joined rows to a reproducible 80/20 train/test split, stratified by label."""
    columns = [*ROW_IDS, "canonical_order_id", "payment_type", LABEL]
    df = materialize(joined_rows(Inputs.of(spark, source), columns))
    return splits.stratified_split(df).drop("canonical_order_id", splits.DRAW)


def order_grouped_split(spark: SparkSession, source: Source) -> DataFrame:
    """Hold out about 20% of orders, keeping all payments of an order in the same split."""
    return splits.grouped_split(
        joined_rows(Inputs.of(spark, source), [*SPLIT_IDS, LABEL])
    )


def class_weights(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Compute balanced class weights for the training set.

    The training rows are saved with their weight as ``weighted_training_rows``.
    """
    df = stratified_split(spark, source)
    class_counts = df.groupBy(LABEL).agg(
        count("*").alias("class_rows"),
        count_if(is_test()).alias("test_rows"),
        count_if(is_training()).alias("train_rows"),
    )
    rows = class_counts.collect()
    weight = splits.balanced_class_weight({row[LABEL]: row.train_rows for row in rows})
    weighted = df.filter(is_training()).select(
        *ROW_IDS, LABEL, weight.alias("class_weight")
    )
    Workspace.of(spark, output).save("weighted_training_rows", weighted)
    return create_small_dataframe(spark, rows, class_counts.schema).withColumn(
        "class_weight", weight
    )
