"""Continuously ingest CSV drops as new files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from riskframe.operators import exports
from riskframe.operators.csv_records import assemble_records, read_lines
from riskframe.operators.frames import union_all
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Source
from riskframe.sources.schemas import EXPORT_RECORDS, RAW_TABLES
from riskframe.sources.scratch import materialize
from riskframe.sources.workspace import Output
from riskframe.streaming.runner import Feed, StreamJob


def stream_csv_drops(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Append valid records from incoming CSV files to typed tables and quarantine invalid ones.

    Each file must arrive atomically. Returns record and file counts per table and outcome.
    The job's output directory can be used as the source of any other job.
    """
    job = StreamJob.of(
        "csv_drops", spark, source, output, files_per_batch, poll_seconds
    )
    specs = [job.inputs.declared(spec) for spec in RAW_TABLES]
    table_logs = {spec.export_name: job.log(spec.export_name) for spec in specs}
    quarantine_log = job.log("quarantine")

    def ingest_batch(records: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(exports.parse_records(records, specs))
        outputs = [
            (table_logs[spec.export_name], exports.get_accepted_rows(parsed_df, spec))
            for spec in specs
        ]
        outputs.append((quarantine_log, exports.get_quarantined_rows(parsed_df)))
        run_concurrently(
            spark, *(partial(log.append, df, batch_id) for log, df in outputs)
        )

    if job.inputs.has_raw_drops():
        lines = read_lines(job.reader(), job.inputs.folder)
        job.run(
            ingest_batch,
            Feed(lines, lambda batch_df: materialize(assemble_records(batch_df))),
        )
    else:
        job.run(ingest_batch, job.arrivals(EXPORT_RECORDS))

    accepted_dfs = (
        log.read().withColumn("source", lit(name)) for name, log in table_logs.items()
    )
    outcome = coalesce("reason", lit(exports.OK)).alias("outcome")
    return (
        union_all([*accepted_dfs, quarantine_log.read()])
        .groupBy("source", outcome)
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
