"""Helpers for small DataFrames that hold fitted parameters and report rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def count_rows(
    df: DataFrame, count_col: str, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count rows, overall or per group, into a column named ``count_col``."""
    return df.groupBy(*group_cols).agg(count("*").alias(count_col))


def table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return count_rows(df, "row_count").withColumn("column_count", lit(len(df.columns)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def concat_summary_columns(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    union_df = union_all(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def map_indexes_to_names(
    summaries: DataFrame, names: Sequence[str], name_column: str
) -> DataFrame:
    """Replace each summary's ``index`` with its name. Names without a summary get null values."""
    schema = f"index int, {name_column} string"
    union_df = union_all(
        [
            create_small_dataframe(summaries.sparkSession, enumerate(names), schema),
            summaries,
        ]
    )
    merged_df = union_df.groupBy("index").agg(
        *(F.max(n).alias(n) for n in union_df.columns[1:])
    )
    return merged_df.drop("index")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], first: int = 1
) -> DataFrame:
    """Add a ``position`` row number to a small DataFrame, sorted ascending by ``order_by``."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    sorted_rows = sort_array(
        collect_list(struct(*sort_keys, struct("*").alias("line")))
    )
    numbered_df = df.agg(sorted_rows.alias("lines")).select(posexplode("lines"))
    return numbered_df.select((col("pos") + first).alias("position"), "col.line.*")


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, first: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by ``order_by``, with their ``position``."""
    return add_row_numbers(df.orderBy(*order_by).limit(limit), order_by, first)
