"""Helpers to build input tables and to compare results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.operators.skew import HOT_ROWS_SETTING, SMALL_BYTES_SETTING
from riskframe.sources import storage
from riskframe.sources.keyed_table import BLOCK_BYTES_SETTING
from riskframe.sources.schemas import TableSpec
from riskframe.sources.tables import conform_to_schema
from riskframe.statements import get_statement

# Force large-table code paths on small inputs: disable broadcasts and treat many keys as hot.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_BYTES_SETTING: "0",
    HOT_ROWS_SETTING: "8",
    BLOCK_BYTES_SETTING: "3000",
}


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(arrow_table(spec, rows), spec.schema), spec
    )


def append_table_file(folder: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to the table's directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def split_table(table: pa.Table, num_parts: int) -> list[pa.Table]:
    """Split the rows round-robin into `num_parts` tables."""
    return [
        table.take(np.arange(start, len(table), num_parts))
        for start in range(num_parts)
    ]


def write_table(
    folder: Path, spec: TableSpec, rows: Iterable[Mapping], files: int = 1
) -> None:
    for part in split_table(arrow_table(spec, rows), files):
        append_table_file(folder, spec.name, part)


def read_arrow_table(folder: str | Path, spec: TableSpec) -> pa.Table:
    return pq.read_table(Path(folder) / f"{spec.name}.parquet")


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(get_statement(name)))


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(values.to_pylist() for values in rows.columns))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    def round_if_float(value: object) -> object:
        return (
            float(f"{round(value, 6) + 0.0:.7g}") if isinstance(value, float) else value
        )

    return tuple(
        (value is None, 0 if value is None else round_if_float(value)) for value in row
    )


def assert_same_rows(actual: object, expected: object, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and right is not None:
                is_equal = math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = left == right
            assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, folder: str | Path
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(name, folder)
    assert actual.column_names == expected.column_names
    # Sums that differ only by rounding error may rank differently in Spark and DuckDB.
    assert_same_rows(actual, expected, 1e-3 if name == "feature_signal_auc" else 1e-9)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


@contextmanager
def stopped_before_finishing(pattern: str) -> Iterator[None]:
    """Inject and expect a failure after a matching output is written but before it is committed."""
    original_publish = storage.publish

    def publish_or_fail(
        spark: SparkSession, staging_path: str, target_path: str
    ) -> None:
        if re.search(pattern, target_path):
            raise RuntimeError("stopped on purpose")
        original_publish(spark, staging_path, target_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def list_files_recursive(folder: str | Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}
