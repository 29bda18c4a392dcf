"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from riskframe.errors import OutputError


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_path(location: str, *names: str) -> str:
    """Append path segments to a base location."""
    return "/".join([str(location).rstrip("/"), *names])


def new_staging_path(location: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so Spark readers ignore it."""
    return join_path(location.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the names of a directory's direct children, or nothing if it does not exist."""
    file_system, path = hadoop_path(spark, location)
    if file_system.exists(path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def matching_names(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted names of a directory's direct children that match a glob pattern."""
    file_system, path = hadoop_path(spark, join_path(location, pattern))
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or ()
    )


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Recursively find the first data file at a location, skipping hidden files and directories."""
    if is_file(spark, location):
        return location
    for name in list_names(spark, location):
        if not name.startswith(("_", ".")):
            if data_file := first_data_file(spark, join_path(location, name)):
                return data_file
    return None


def location_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when a location's files are added, removed or rewritten."""
    file_system, path = hadoop_path(spark, location)
    parts = [location]
    for status in file_system.globStatus(path) or ():
        summary = file_system.getContentSummary(status.getPath())
        parts += [
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]
    return " ".join(map(str, parts))


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under a location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def remove_owned_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. The caller must have created it during the current run."""
    file_system, path = hadoop_path(spark, location)
    file_system.delete(path, True)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename the staging path ``draft`` to its final location, which must not already exist."""
    file_system, target = hadoop_path(spark, location)
    if file_system.exists(target) or not file_system.rename(
        hadoop_path(spark, draft)[1], target
    ):
        raise OutputError(
            f"Could not publish {location}. Is another job writing there?"
        )


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically write a new text file."""
    staging_path = new_staging_path(location)
    file_system, path = hadoop_path(spark, staging_path)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, location)
