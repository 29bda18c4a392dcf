"""DataFrame size estimation, hot key detection and salting helpers for handling data skew.

The estimates only affect how work is distributed. Results never depend on them.
"""

import math
from collections.abc import Collection, Hashable
from contextlib import AbstractContextManager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64
from pyspark.sql.types import IntegralType

from riskframe.functions.columns import column
from riskframe.session import SEED, parallelism, temporary_settings

HOT_ROWS_SETTING = "spark.riskframe.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000
SMALL_BYTES_SETTING = "spark.riskframe.smallTableBytes"
DEFAULT_SMALL_BYTES = 10 * 2**20
SMALL_TASK_SETTING = "spark.riskframe.smallTaskBytes"
DEFAULT_SMALL_TASK_BYTES = 8 * 2**20

# A key outside the top 4,000 accounts for under 0.025% of the rows, so it needs no salting.
MAX_HOT_KEYS = 4_000
MAX_SALT_BUCKETS = 32_768
_SAMPLES_PER_HOT_KEY = 40
_SALT_BUCKETS_PER_TASK = 4
_MAX_HASH_COLUMNS = 3


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within Spark's automatic broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame fits on each executor, even if auto-broadcast is disabled."""
    threshold = rows.sparkSession.conf.get(
        SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)
    )
    return estimated_bytes(rows) <= int(threshold)


def use_small_tasks(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that configures more, smaller partitions for these stored tables.

    Spark sizes tasks by compressed bytes, which underestimates memory use when rows fan out.
    """
    spark = tables[0].sparkSession
    task_bytes = int(spark.conf.get(SMALL_TASK_SETTING, str(DEFAULT_SMALL_TASK_BYTES)))
    num_tasks = min(
        math.ceil(sum(map(estimated_bytes, tables)) / task_bytes), MAX_SALT_BUCKETS
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(task_bytes, max_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.shuffle.partitions": max(num_tasks, parallelism(spark)),
    }
    return temporary_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def find_hot_keys(rows: DataFrame, key: Column) -> dict[Hashable, int]:
    """Return the hot values of ``key``, including null, with row counts estimated by sampling."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    rate = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        rows.select(key.alias("key"))
        .sample(fraction=rate, seed=SEED)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") >= threshold * rate).orderBy(desc("count"))
    return {
        value: round(count / rate)
        for value, count in hot_keys.limit(MAX_HOT_KEYS).collect()
    }


def salt_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of salt buckets for ``row_count`` hot rows, targeting several per task."""
    num_tasks = min(row_count / get_hot_key_threshold(spark), parallelism(spark))
    return min(max(math.ceil(num_tasks * _SALT_BUCKETS_PER_TASK), 2), MAX_SALT_BUCKETS)


def salt_hash(rows: DataFrame) -> Column:
    """Build a salt hash that spreads even duplicate rows and is stable across task retries.

    Hashes the partition ID, a few integer columns and, when available, the Parquet row index.
    """
    int_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    hash_inputs = [spark_partition_id(), *map(column, int_cols[:_MAX_HASH_COLUMNS])]
    # File metadata is unavailable once DataFrames are aggregated or combined.
    with suppress(AnalysisException):
        file_metadata = rows.metadataColumn("_metadata")
        if "row_index" in rows.select(file_metadata).schema[0].dataType.names:
            hash_inputs.append(file_metadata["row_index"])
    return xxhash64(*hash_inputs)


def isin_null_safe(key: Column, values: Collection[Hashable]) -> Column:
    """Build a null-safe ``isin`` condition, where None in ``values`` matches a null key."""
    in_values = key.isin([value for value in values if value is not None])
    return when(key.isNull(), None in values).otherwise(in_values)
