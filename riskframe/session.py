"""SparkSession defaults and helpers for temporary config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SEED = 42

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site per column operation makes wide projections several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job reuses a few hundred generated classes across passes. By default, Spark caches only
    # 100 and recompiles each one per codegen stage id and per session class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
# The JVM does not JIT-compile methods above this size, which wide feature rows easily exceed.
_CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **_CODEGEN_LIMIT_SETTINGS,
}


def build_session(
    app_name: str = "riskframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit`` options override the SQL defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of ``defaultParallelism``."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 1
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the codegen method size limit if unset, e.g. in a caller's own session."""
    return temporary_settings(spark, get_unset_defaults(spark, _CODEGEN_LIMIT_SETTINGS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
