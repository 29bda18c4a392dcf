"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to the next numbered directory under the output location and is committed by its
``_finished.json`` marker. Readers use the highest committed version. An interrupted job therefore
leaves the previous version intact, and a job never deletes data written by another run.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.sources import storage
from riskframe.sources.tables import READ_OPTIONS, write_files

_PREFIX = "version-"
_COMMIT_MARKER = "_finished.json"


@dataclass(frozen=True)
class Version:
    """A committed version directory and its commit metadata."""

    spark: SparkSession
    location: str
    details: dict[str, Any]

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Read the table that ``VersionStore.write`` saved in this version."""
        file_format = self.details["format"]
        schema = StructType.fromJson(self.details["schema"])
        options = READ_OPTIONS.get(file_format, {})
        return self.spark.read.load(self.location, file_format, schema, **options)


class VersionStore:
    """Numbered version directories under a location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._written: list[str] = []

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            version_dir = storage.join_path(self.location, name)
            marker = storage.join_path(version_dir, _COMMIT_MARKER)
            if storage.exists(self.spark, marker):
                yield Version(
                    self.spark,
                    version_dir,
                    json.loads(storage.read_text(self.spark, marker)),
                )

    def latest(self) -> Version | None:
        return next(self.finished(), None)

    @contextmanager
    def add(self, **details: Any) -> Iterator[str]:
        """Yield the path of a new version and commit it if the ``with`` block succeeds."""
        numbers = [int(name.removeprefix(_PREFIX)) for name in self._names()]
        version_dir = storage.join_path(
            self.location, f"{_PREFIX}{max(numbers, default=0) + 1:08d}"
        )
        yield version_dir
        storage.write_text(
            self.spark,
            storage.join_path(version_dir, _COMMIT_MARKER),
            json.dumps(details),
        )
        self._written.append(version_dir)

    def write(
        self, df: DataFrame, file_format: str = "parquet", **details: Any
    ) -> Version:
        """Write a DataFrame as a new version."""
        details = {**details, "format": file_format, "schema": df.schema.jsonValue()}
        with self.add(**details) as version_dir:
            write_files(df, version_dir, file_format)
        return Version(self.spark, version_dir, details)

    def discard_superseded(self, in_use: Collection[str] = ()) -> None:
        """Delete versions written by this instance, except the latest two and those ``in_use``."""
        for version_dir in self._written[:-2]:
            if version_dir.rpartition("/")[2] not in in_use:
                storage.remove_owned_folder(self.spark, version_dir)
                self._written.remove(version_dir)

    def _names(self) -> list[str]:
        return storage.matching_names(self.spark, self.location, _PREFIX + "[0-9]" * 8)
