"""The shared directory where jobs save and look up tables, models and reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import InputError
from riskframe.session import run_concurrently
from riskframe.sources import scratch, storage
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import TableSpec
from riskframe.sources.versions import Version, VersionStore

logger = logging.getLogger(__name__)

_MAX_LOGGED_LINES = 25

# A report DataFrame, or a callable that runs the required Spark actions and returns one.
Report = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Workspace:
    """Named outputs under one directory. Saving to an existing name replaces it atomically."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    @classmethod
    def of(cls, spark: SparkSession, output: "Output") -> "Workspace":
        """Resolve a job's ``output`` argument to a workspace. None creates a temporary one."""
        if isinstance(output, Workspace):
            return output
        return cls(
            spark, str(output) if output else scratch.create_scratch_folder(spark)
        )

    def location(self, *names: str) -> str:
        return storage.join_path(self.folder, *names)

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.location(name))

    def saved(self, name: str) -> Version:
        """Return the latest committed version of an output."""
        if version := self.versions(name).latest():
            return version
        raise InputError(f"{self.folder} holds no finished output {name}.")

    def save(self, name: str, df: DataFrame, **details: Any) -> DataFrame:
        """Write a new version of a table and return a DataFrame backed by the saved files."""
        version = self.versions(name).write(df, self.file_format, **details)
        logger.info("Saved %s to %s", name, version.location)
        return version.read()

    def load(self, name: str) -> DataFrame:
        return self.saved(name).read()

    def finish(
        self,
        job: str,
        reports: Mapping[str, Report],
        input_signatures: Sequence[str] = (),
        outputs: Sequence[str] = (),
    ) -> None:
        """Save a job's reports as its final step and record its input and output lineage."""
        output_locations = {name: self.saved(name).location for name in outputs}
        run_store = self.versions(f"reports/{job}")
        with run_store.add(
            made_from=list(input_signatures), outputs=output_locations
        ) as run_dir:
            run_concurrently(
                self.spark,
                *(
                    partial(self._save_report, run_dir, *item)
                    for item in reports.items()
                ),
            )

    def is_finished(self, job: str, input_signatures: Sequence[str]) -> bool:
        """Return whether the job completed on these inputs and its outputs are still current."""
        last_run = self.versions(f"reports/{job}").latest()
        if last_run is None or last_run.details["made_from"] != list(input_signatures):
            return False
        latest_versions = {
            name: self.versions(name).latest() for name in last_run.details["outputs"]
        }
        return all(
            version and version.location == last_run.details["outputs"][name]
            for name, version in latest_versions.items()
        )

    def is_current(self, job: str, inputs: Inputs, tables: Sequence[TableSpec]) -> bool:
        """Check ``is_finished`` for the input tables. With no source, any completed run counts."""
        if inputs.folder is None and not inputs.locations:
            return self.versions(f"reports/{job}").latest() is not None
        return self.is_finished(job, inputs.signatures(*tables))

    def report(self, job: str, name: str) -> DataFrame:
        """Read a report from the job's latest completed run."""
        return self.spark.read.parquet(
            storage.join_path(self.saved(f"reports/{job}").location, name)
        )

    def _save_report(self, run_dir: str, name: str, report: Report) -> None:
        location = storage.join_path(run_dir, name)
        (report() if callable(report) else report).write.parquet(location)
        if logger.isEnabledFor(logging.INFO):
            report_df = self.spark.read.parquet(location)
            preview = report_df.limit(_MAX_LOGGED_LINES).toPandas()
            count_summary = f"{len(preview)} of {report_df.count()} line(s)"
            logger.info(
                "Report %s, %s\n%s",
                location,
                count_summary,
                preview.to_string(index=False),
            )


# A job's output target: a directory, a workspace, or None to persist nothing.
Output = str | Workspace | None
