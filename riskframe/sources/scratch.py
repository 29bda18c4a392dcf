"""Scratch storage for intermediate results that must survive executor loss.

Each result is written to a unique, randomly named folder under the shared
``spark.checkpoint.dir``. This module only ever deletes the folders it creates.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import OutputError
from riskframe.session import temporary_settings
from riskframe.sources import storage

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise OutputError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    location = storage.join_path(
        _get_scratch_root(spark), f"riskframe-{uuid.uuid4().hex}"
    )
    file_system, path = storage.hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's scratch folders on exit to limit disk usage in long runs."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for location in tracked_folders:
            file_system, path = storage.hadoop_path(spark, location)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Later passes benefit from column pruning, and the planner uses the table's actual size
    when deciding whether to broadcast it. For the result to outlive a scope, pass a ``folder``
    created with ``create_scratch_folder`` before entering that scope.
    """
    spark = rows.sparkSession
    location = storage.join_path(folder or create_scratch_folder(spark), "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action within a ``with`` block.

    Otherwise, the files stay on disk until the JVM garbage-collects the plan.
    """
    return temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def materialize_with_shuffle_cleanup(
    rows: DataFrame, folder: str | None = None
) -> DataFrame:
    """Run ``materialize`` with shuffle file cleanup enabled."""
    with enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, folder)
