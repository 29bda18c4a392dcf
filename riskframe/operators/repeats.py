"""Index duplicate rows without shuffling the unique ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from riskframe.operators.running import count_before, running_totals, window_totals
from riskframe.operators.skew import get_hot_key_threshold, is_small
from riskframe.sources.scratch import materialize

_KEY = "_copy_key"


def with_duplicate_index(
    df: DataFrame, output_col: str, key: Column, order: Column | None = None
) -> DataFrame:
    """Add a 0-based row number within each key, sorted by ``order`` if given.

    The key must not be null. Duplicates are detected from the key alone, and if few keys are
    duplicated, only their rows are shuffled. ``df`` is scanned several times.
    """

    def add_index(subset_df: DataFrame) -> DataFrame:
        sort_keys = [col(_KEY) if order is None else order]
        add_totals = (
            running_totals
            if max_count >= get_hot_key_threshold(df.sparkSession)
            else window_totals
        )
        return add_totals(
            subset_df, [_KEY], sort_keys, {output_col: count_before()}
        ).drop(_KEY)

    keyed_df = df.withColumn(_KEY, key)
    first_index = lit(0).cast("long")
    duplicate_keys = materialize(keyed_df.groupBy(_KEY).count().filter("count > 1"))
    if (max_count := duplicate_keys.agg(F.max("count")).first()[0]) is None:
        return df.withColumn(output_col, first_index)
    if not is_small(duplicate_keys):
        return add_index(keyed_df)
    unique_df, duplicates_df = (
        keyed_df.join(broadcast(duplicate_keys), _KEY, how) for how in ("anti", "semi")
    )
    return (
        unique_df.drop(_KEY)
        .withColumn(output_col, first_index)
        .unionByName(add_index(duplicates_df))
    )
