"""Jobs that join payments, orders and disputes and label the payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from riskframe.operators import labels
from riskframe.operators.frames import table_size, union_all
from riskframe.operators.multiplicity import weight_by_join_multiplicity
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    DELIVERED_AT,
    JOINED,
    LABEL,
    PURCHASED_AT,
    RAW_TABLES,
)
from riskframe.sources.tables import conform_to_schema, present_columns, read_files
from riskframe.sources.versions import Version
from riskframe.sources.workspace import Output, Workspace


def joined_rows(inputs: Inputs, columns: Sequence[str]) -> DataFrame:
    """Return selected columns of the joined table without saving it."""
    return labels.join_and_label(*inputs.raw_tables(), columns)


def load_weighted_tables(
    inputs: Inputs, columns: Sequence[str], *histories: DataFrame
) -> list[DataFrame]:
    """Load selected columns and apply ``weight_by_join_multiplicity``, for univariate analysis."""
    transactions, orders, disputes = inputs.raw_tables()
    txn_cols = [
        "transaction_id",
        "canonical_order_id",
        *present_columns(transactions, columns),
    ]
    order_cols = ["order_id", *present_columns(orders, columns)]
    return weight_by_join_multiplicity(
        transactions.select(txn_cols), orders.select(order_cols), disputes, *histories
    )


def save_joined(
    tables: Sequence[DataFrame], workspace: Workspace, made_from: Sequence[str] = ()
) -> DataFrame:
    """Save the join of transactions, orders and disputes, with table sizes and match counts."""
    joined_df = workspace.save(JOINED.name, labels.join_and_label(*tables))
    sizes = union_all(
        table_size(df).select(lit(spec.name).alias("table_name"), "*")
        for spec, df in zip((*RAW_TABLES, JOINED), (*tables, joined_df))
    )
    matches = joined_df.agg(
        count("*").alias("joined_rows"),
        count_if(col(LABEL) == 1).alias("disputed_rows"),
        count_if(isnull("order_id")).alias("rows_without_order"),
    )
    workspace.finish(
        JOINED.name, {"sizes": sizes, "matches": matches}, made_from, [JOINED.name]
    )
    return joined_df


def joined_stage(inputs: Inputs, workspace: Workspace, reuse: bool = True) -> Version:
    """Return the saved joined table version. With ``reuse``, build it only if missing or stale."""
    if not (reuse and workspace.is_current(JOINED.name, inputs, RAW_TABLES)):
        save_joined(inputs.raw_tables(), workspace, inputs.signatures(*RAW_TABLES))
    return workspace.saved(JOINED.name)


def build_joined_dataset(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Left join each payment to its orders and disputes, label it, and save the ``joined`` table.

    Nothing is deduplicated and no payment is dropped: duplicate join keys fan out, and a payment
    without a matching order or dispute has nulls in those columns.
    """
    return joined_stage(
        Inputs.of(spark, source), Workspace.of(spark, output), reuse=False
    ).read()


def export_joined_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the joined rows to ``joined_csv`` as CSV with a header, for tools outside Spark.

    Returns the export read back like any other CSV input. The round trip is lossy: empty strings
    and strings that match a missing-value marker become null.
    """
    inputs = Inputs.of(spark, source)
    joined_df = labels.join_and_label(*inputs.raw_tables())
    saved = Workspace.of(spark, output).versions("joined_csv").write(joined_df, "csv")
    return conform_to_schema(
        read_files(spark, saved.location, JOINED.types), inputs.declared(JOINED)
    )


def label_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's merchant, channel and disputed flag, without fan-out on disputes."""
    return labels.label_transactions(*Inputs.of(spark, source).raw_tables())


def disputed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order rows referenced by at least one dispute."""
    inputs = Inputs.of(spark, source)
    id_cols = ("order_id", "customer_id", "merchant_id")
    detail_cols = ("order_status", "order_channel", PURCHASED_AT, DELIVERED_AT)
    return labels.disputed_orders(
        inputs.orders().select(*id_cols, *detail_cols), inputs.disputes()
    )


def order_values(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the payments for each order row, and flag canceled and delayed orders."""
    inputs = Inputs.of(spark, source)
    orders = labels.with_order_values(inputs.orders(), inputs.transactions())
    return orders.select(
        "order_id", "customer_id", "order_value", "is_canceled", "is_delayed"
    )
