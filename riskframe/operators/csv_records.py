"""Parse raw CSV files of any size into numbered records or named columns.

Spark reads a multiline CSV file in a single task. This module instead reads files as text lines,
in parallel across input splits, and uses running aggregates to find the lines inside quoted fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from riskframe.errors import InputError
from riskframe.functions.columns import indicator, null_to_zero, string_array_literal
from riskframe.functions.csv_fields import (
    is_partial_record,
    is_complete_record,
    split_fields,
    unquote,
)
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.running import (
    count_before,
    max_before,
    min_after,
    running_totals,
    sum_before,
)
from riskframe.sources.scratch import materialize

_LINE_END_PATTERN = r"\r\z"


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read matching files as lines, with their file path and input split offset."""
    lines = reader.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Build ``file_name``, ``record_no`` and ``record_text`` from unshuffled ``read_lines`` output.

    ``record_no`` is the zero-based number of the record's first line. Lines are concatenated only
    if their quoted field is properly closed, so a truncated record is never merged with subsequent
    records. Blank lines between records are skipped.
    """
    return _concat_record_lines(_materialize_with_line_order(lines))


def read_columns(lines: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Parse unshuffled ``read_lines`` output into materialized string columns, one per header name.

    Fields are resolved against each file's own header, so column order may vary between files.
    Columns missing from a file or a truncated record are null. Raises ``InputError`` if a header
    lacks any of ``required_cols``. Only files containing multiline fields are shuffled.
    """
    lines = _materialize_with_line_order(lines)
    line_position = struct("split_start", "arrival")
    text = regexp_replace("line", _LINE_END_PATTERN, "")
    is_multiline = col("line").contains('"') & is_partial_record(text)
    file_stats = lines.groupBy("file_name").agg(
        F.min(line_position).alias("first"), bool_or(is_multiline).alias("spans_lines")
    )
    file_stats = materialize(file_stats)
    lines = adaptive_lookup_join(lines, file_stats, ["file_name"])
    records = lines.filter(~col("spans_lines") & (text != "")).select(
        "file_name",
        (line_position == col("first")).alias("is_header"),
        text.alias("record_text"),
    )
    if not file_stats.filter("spans_lines").isEmpty():
        multiline_records = _concat_record_lines(
            lines.filter("spans_lines").drop("first", "spans_lines")
        )
        is_header = (col("record_no") == 0).alias("is_header")
        records = records.union(
            materialize(multiline_records.select("file_name", is_header, "record_text"))
        )

    # Treat malformed quoting as plain text. The ingest jobs quarantine such records instead.
    fields = coalesce(split_fields(col("record_text")), split("record_text", ","))
    parsed_df = records.select("file_name", "is_header", fields.alias("fields"))
    headers = parsed_df.filter("is_header").select(
        "file_name", transform("fields", unquote)
    )
    headers = materialize(headers.toDF("file_name", "names"))
    names = _collect_column_names(headers, required_cols)
    field_indices = transform(
        string_array_literal(names), lambda name: array_position("names", name) - 1
    )
    index_lookup = headers.select(
        "file_name", field_indices.cast("array<int>").alias("places")
    )
    data_rows = adaptive_lookup_join(
        parsed_df.filter(~col("is_header")), index_lookup, ["file_name"]
    )
    columns = (
        unquote(get("fields", col("places")[i])).alias(name)
        for i, name in enumerate(names)
    )
    return materialize(data_rows.select(*columns)) if names else data_rows.select()


def _collect_column_names(
    headers: DataFrame, required_cols: Sequence[str]
) -> list[str]:
    """Check required columns and return distinct header names in first-seen order by file name."""
    distinct_headers = (
        headers.groupBy("names").agg(F.min("file_name").alias("example")).collect()
    )
    for names, example_file in distinct_headers:
        if missing_cols := [name for name in required_cols if name not in names]:
            raise InputError(
                f"{example_file} lacks the required column(s) {', '.join(missing_cols)}."
            )
    sorted_headers = sorted(distinct_headers, key=lambda header: header.example)
    return list(
        dict.fromkeys(
            name for header in sorted_headers for name in header.names if name
        )
    )


def _materialize_with_line_order(lines: DataFrame) -> DataFrame:
    return materialize(lines.withColumn("arrival", monotonically_increasing_id()))


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    text = regexp_replace("line", _LINE_END_PATTERN, "")
    quote_prefixed_text = concat(lit('"'), text)
    flagged_lines = lines.withColumns(
        {
            "opens": is_partial_record(text),
            "stays": is_partial_record(quote_prefixed_text),
            "closes": is_complete_record(quote_prefixed_text),
        }
    )
    # Each line preserves the in-quotes state, toggles it, or resets it to ``opens``.
    # The state can therefore be derived from the last reset and the number of toggles since.
    opens_quote = col("opens")
    stays_quoted = col("stays")
    closes_quote = col("closes")
    toggles_state = opens_quote & closes_quote
    resets_state = ~stays_quoted & ~(opens_quote & closes_quote)
    parity = (indicator(opens_quote) + col("flips_before")).alias("parity")
    numbered_lines = running_totals(
        flagged_lines,
        ["file_name"],
        [col("split_start"), col("arrival")],
        {
            "line_no": count_before(),
            "flips_before": sum_before(indicator(toggles_state)),
        },
        {
            "setter": max_before(when(resets_state, struct("line_no", parity))),
            "opener": max_before(when(~stays_quoted, col("line_no"))),
            "ending": min_after(when(~stays_quoted, struct("line_no", "closes"))),
        },
    )
    in_quotes = (null_to_zero("setter.parity") + col("flips_before")) % 2 == 1
    is_continuation = in_quotes & (closes_quote | (stays_quoted & col("ending.closes")))
    record_no = when(is_continuation, col("opener")).otherwise(col("line_no"))

    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    record_text = regexp_replace(array_join(sorted_lines, "\n"), _LINE_END_PATTERN, "")
    records = numbered_lines.groupBy("file_name", record_no.alias("record_no"))
    return records.agg(record_text.alias("record_text")).filter(
        col("record_text") != ""
    )
