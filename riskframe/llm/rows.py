"""Pass input rows through an operator regardless of their column names or types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from riskframe.functions.columns import column
from riskframe.operators.repeats import with_duplicate_index

ROW, ROW_KEY = "row", "row_key"


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a ``ROW`` struct to avoid name collisions, and add ``extra_cols``."""
    return df.select(
        struct("*").alias(ROW), *(col.alias(name) for name, col in extra_cols.items())
    )


def wrap_rows_with_key(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Apply ``wrap_rows`` and add a 64-bit ``ROW_KEY`` that differs even between duplicate rows.

    Keys depend only on row values, so they are stable across reruns, task retries and partitionings.
    """
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        value = column(name) if is_hashable else column(name).cast("string")
        hash_inputs += [value, value.isNull()]
    hashed = wrap_rows(df, content=xxhash64(*hash_inputs), **extra_cols)
    indexed = with_duplicate_index(hashed, "copy", F.col("content"))
    return indexed.withColumn(ROW_KEY, xxhash64("content", "copy")).drop(
        "content", "copy"
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any with the same name."""
    input_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW)[name].alias(name) for name in input_cols), *result_cols
    )
