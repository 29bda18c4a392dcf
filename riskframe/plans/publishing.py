"""Job that publishes the stage tables for consumers outside Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from riskframe.functions.columns import null_to_zero
from riskframe.incremental.orders import with_updates
from riskframe.operators.features import AMOUNT, FeatureEncoding
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.history import customer_history, merchant_history
from riskframe.operators.labels import join_and_label
from riskframe.session import run_concurrently, temporary_settings, get_unset_defaults
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.publishing import Publisher
from riskframe.sources.schemas import DECISION_TRAIL, ORDER_UPDATES, SCORE
from riskframe.sources.scratch import enable_shuffle_cleanup, materialize, scratch_scope
from riskframe.sources.workspace import Output, Workspace

PUBLISHED = "published"

# The CSV output needs most of the disk space, so compress the scratch tables.
_SCRATCH_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Each output's ID column and the column summed as a control total for reconciliation.
_CHECKED_COLUMNS = {
    "joined": ("order_id", AMOUNT),
    "features": ("order_id", AMOUNT),
    "customer_history": ("order_id", "customer_previous_total_spend"),
    "merchant_history": ("order_id", "merchant_previous_dispute_rate"),
    "audit_trail": ("case_id", SCORE),
}


def publish_stage_outputs(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the joined, feature, history and audit tables as CSV in ``published/<name>``.

    If the source has order updates, the tables are then republished with the updates applied.
    Returns each output's path relative to the output directory, with statistics from its files.
    """
    inputs = Inputs.of(spark, source)
    publisher = Publisher(spark, Workspace.of(spark, output).location(PUBLISHED))
    transactions, orders, disputes = inputs.raw_tables(strict=True)
    audit_trail = inputs.read(DECISION_TRAIL)

    def publish_tables(orders: DataFrame) -> list[DataFrame]:
        joined = materialize(join_and_label(transactions, orders, disputes))
        tables = run_concurrently(
            spark,
            lambda: joined,
            lambda: FeatureEncoding.fit(joined).apply(joined),
            lambda: customer_history(orders, transactions),
            lambda: merchant_history(orders, disputes),
            lambda: audit_trail,
        )
        named_tables = zip(_CHECKED_COLUMNS, tables)
        return run_concurrently(
            spark, *(partial(publisher.publish, *args) for args in named_tables)
        )

    def compute_stats(name: str, df: DataFrame) -> tuple:
        key, value = _CHECKED_COLUMNS[name]
        counts = count("*"), count_distinct(key), count_if(isnull(key))
        return (
            name,
            f"{PUBLISHED}/{name}",
            *df.agg(*counts, null_to_zero(F.sum(value))).first(),
        )

    with enable_shuffle_cleanup(spark), temporary_settings(
        spark, get_unset_defaults(spark, _SCRATCH_COMPRESSION_SETTINGS)
    ):
        with scratch_scope(spark):
            published = publish_tables(orders)
        if inputs.find(ORDER_UPDATES):
            with scratch_scope(spark):
                updated_orders = with_updates(orders, inputs.read(ORDER_UPDATES))
                published = publish_tables(materialize(updated_orders))
    stats_tasks = (
        partial(compute_stats, name, df)
        for name, df in zip(_CHECKED_COLUMNS, published)
    )
    return create_small_dataframe(
        spark,
        run_concurrently(spark, *stats_tasks),
        "output_name string, path string, row_count bigint, distinct_ids bigint, null_ids bigint, "
        "value_sum double",
    )
