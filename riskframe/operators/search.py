"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, max_length: int, value: Column
) -> DataFrame:
    """Add the number of elements below ``value`` in an ascending array; 0 if either is null.

    Each search step is a separate projection. Spark generates code for those, whereas it would
    interpret a loop written with a higher-order function. Filtering on the new column would make
    the optimizer inline all steps into one another, so use it only as a grouping or join key.
    """
    count_below = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        stride = 2**bit
        should_advance = value > get(sorted_array, count_below + (stride - 1))
        df = df.withColumn(
            output_col, count_below + when(should_advance, stride).otherwise(0)
        )
    return df
