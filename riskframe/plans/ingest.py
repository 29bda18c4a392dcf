"""Jobs that ingest CSV exports into typed tables and quarantine invalid files and records.

The source is a directory containing either raw exports such as ``drop_7/orders.csv``, or their
records as the ``export_records`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.errors import InputError
from riskframe.operators import exports
from riskframe.operators.csv_records import assemble_records, read_lines
from riskframe.plans.datasets import save_joined
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    DISPUTES,
    EXPORT_RECORDS,
    ORDERS,
    RAW_TABLES,
    RECORD_KEY,
    TRANSACTIONS,
    TableSpec,
)
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Output, Workspace


def _records(inputs: Inputs) -> DataFrame:
    if inputs.has_raw_drops():
        return materialize(
            assemble_records(read_lines(inputs.spark.read, inputs.folder))
        )
    return inputs.read(EXPORT_RECORDS)


def _parse(inputs: Inputs, specs: Sequence[TableSpec]) -> DataFrame:
    return materialize(
        exports.parse_records(_records(inputs), list(map(inputs.declared, specs)))
    )


def _ingest(inputs: Inputs, workspace: Workspace, spec: TableSpec) -> DataFrame:
    """Ingest one table, overwriting it and its quarantine table so reruns are idempotent."""
    parsed = _parse(inputs, [spec])
    name = spec.export_name
    run_concurrently(
        inputs.spark,
        partial(workspace.save, name, exports.get_accepted_rows(parsed, spec)),
        partial(
            workspace.save,
            f"quarantine/{name}_records",
            exports.get_quarantined_rows(parsed),
        ),
    )
    return parsed.select(*RECORD_KEY, "outcome", *spec.columns)


def ingest_transaction_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest transaction CSVs into ``transactions``, rejecting files without the join key."""
    return _ingest(Inputs.of(spark, source), Workspace.of(spark, output), TRANSACTIONS)


def ingest_order_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest order CSVs into ``orders``, treating unparseable timestamps as null."""
    return _ingest(Inputs.of(spark, source), Workspace.of(spark, output), ORDERS)


def ingest_dispute_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest dispute CSVs into ``disputes``, preserving multi-line claim text."""
    return _ingest(Inputs.of(spark, source), Workspace.of(spark, output), DISPUTES)


def join_csv_exports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build ``joined`` from the CSV exports of all three tables, parsing each record once.

    Each row keeps the source file and position of its transaction record.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    with scratch_scope(spark):
        parsed = _parse(inputs, RAW_TABLES)
        transactions, *other_tables = (
            exports.get_accepted_rows(parsed, spec) for spec in RAW_TABLES
        )
        tables = [transactions, *(df.drop(*RECORD_KEY) for df in other_tables)]
        joined, _ = run_concurrently(
            spark,
            partial(save_joined, tables, workspace),
            partial(
                workspace.save,
                "quarantine/records",
                exports.get_quarantined_rows(parsed),
            ),
        )
    return joined


def validate_csv_exports(
    spark: SparkSession, source: Source, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Validate each file and save its status and errors to ``csv_validation``.

    With ``strict``, any failures raise an ``InputError`` after saving, listing every failed file.
    """
    inputs = Inputs.of(spark, source)
    results = exports.validate_files(
        _records(inputs), list(map(inputs.declared, RAW_TABLES))
    )
    report = Workspace.of(spark, output).save("csv_validation", results)
    failed = report.filter(~col("passes")).select("file_name")
    if strict and (
        file_names := sorted(row.file_name for row in failed.toLocalIterator())
    ):
        raise InputError(
            f"{len(file_names)} file(s) do not pass: {', '.join(file_names)}"
        )
    return report


def infer_csv_schemas(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift across files."""
    return exports.infer_column_types(_records(Inputs.of(spark, source)))
