"""Validate and parse CSV export records using the header of each file.

Input DataFrames have the columns ``file_name``, ``record_no`` and ``record_text``. Record 0 is
the header. A file belongs to a table if its name ends in ``/<export name>.csv``.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from riskframe.functions.columns import null_to_zero
from riskframe.functions.csv_fields import (
    matches_type_pattern,
    missing_to_null,
    parse_timestamp,
    split_fields,
    unquote,
)
from riskframe.operators.joins import (
    adaptive_lookup_join,
    materialize_if_estimated_large,
)
from riskframe.sources.schemas import (
    BIGINT,
    DOUBLE,
    RECORD_KEY,
    STRING,
    TIMESTAMP,
    TableSpec,
)

OK = "ok"
REJECTED_FILE = "rejected_file"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _is_table_file(spec: TableSpec) -> Column:
    return col("file_name").endswith(f"/{spec.export_name}.csv")


def _literal_by_table(
    specs: Sequence[TableSpec], get_value: Callable[[TableSpec], object]
) -> Column:
    """Return ``get_value(spec)`` as a literal for the table that each row's file belongs to."""
    return coalesce(
        *(when(_is_table_file(spec), lit(get_value(spec))) for spec in specs)
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Parse each file's header into a ``names`` array, or null if its quoting is malformed."""
    column_names = transform(split_fields(col("record_text")), unquote)
    return records.filter(col("record_no") == 0).select(
        "file_name", column_names.alias("names")
    )


def _fields_split_once() -> Column:
    """Split a record into fields, using ``explode`` so the optimizer cannot repeat the split."""
    return explode(array(split_fields(col("record_text"))))


def _has_required_columns(specs: Sequence[TableSpec]) -> Column:
    required_cols = _literal_by_table(specs, lambda spec: list(spec.required))
    return array_size(array_except(required_cols, "names")).eqNullSafe(0)


def _validate_records(
    records: DataFrame, headers: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add ``outcome``, plus the typed table columns and ``has_bad_time`` for 'ok' records."""
    types = {name: dtype for spec in specs for name, dtype in spec.types.items()}
    table_cols = _literal_by_table(
        specs, lambda spec: [n if n in spec.types else None for n in types]
    )
    positions = transform(
        table_cols, lambda name: array_position("names", name).cast("int") - 1
    )
    file_layouts = headers.filter(_has_required_columns(specs)).select(
        "file_name", array_size("names").alias("field_count"), positions.alias("places")
    )
    unquoted_fields = transform(
        "places", lambda position: unquote(get("fields", position))
    )
    split_df = (
        adaptive_lookup_join(records, file_layouts, ["file_name"])
        .withColumn("fields", _fields_split_once())
        .withColumn("texts", transform(unquoted_fields, missing_to_null))
    )

    raw_values = {
        name: expr(f"get(texts, {index})") for index, name in enumerate(types)
    }
    numeric_cols = [name for name, dtype in types.items() if dtype in (BIGINT, DOUBLE)]
    timestamp_cols = [name for name, dtype in types.items() if dtype == TIMESTAMP]
    outcome = (
        when(isnull("field_count"), REJECTED_FILE)
        .when(~array_size("fields").eqNullSafe(col("field_count")), MALFORMED)
        .when(
            _any_of(
                ~matches_type_pattern(raw_values[name], types[name])
                for name in numeric_cols
            ),
            BAD_NUMBER,
        )
        .otherwise(OK)
    )
    typed_values = {
        name: (
            parse_timestamp(text)
            if name in timestamp_cols
            else text.try_cast(types[name])
        )
        for name, text in raw_values.items()
    }
    has_bad_time = _any_of(
        isnull(name) & raw_values[name].isNotNull() for name in timestamp_cols
    )
    return (
        split_df.withColumn("outcome", outcome)
        .withColumn("texts", when(col("outcome") == OK, col("texts")))
        .withColumns(typed_values)
        .select(*records.columns, "outcome", has_bad_time.alias("has_bad_time"), *types)
    )


def parse_records(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse the given tables' data records, adding ``source``, ``outcome`` and typed columns.

    The outcome is the first match among 'rejected_file' (no header with the required columns),
    'malformed' (invalid quoting or a wrong field count), 'bad_number' and 'ok'. Typed columns are
    populated only for 'ok' records, and ``record_text`` is retained only for the others. An
    unparseable timestamp becomes null and the record remains 'ok'.
    """
    records = records.filter(_any_of(map(_is_table_file, specs)))
    validated_df = _validate_records(
        records.filter(col("record_no") > 0), _parse_headers(records), specs
    )
    return validated_df.drop("has_bad_time").withColumns(
        {
            "source": _literal_by_table(specs, lambda spec: spec.export_name),
            "record_text": when(col("outcome") != OK, col("record_text")),
        }
    )


def get_accepted_rows(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's 'ok' records with their source record key and the table's columns."""
    is_accepted = (col("source") == spec.export_name) & (col("outcome") == OK)
    return parsed_df.filter(is_accepted).select(*RECORD_KEY, *spec.columns)


def get_quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return all records that failed validation, with their raw text and the ``reason``."""
    invalid_df = parsed_df.filter(col("outcome") != OK)
    return invalid_df.select(
        "source", *RECORD_KEY, "record_text", col("outcome").alias("reason")
    )


def validate_files(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Report each file's outcome counts, missing and unknown columns, and whether it ``passes``."""
    records = records.filter(_any_of(map(_is_table_file, specs)))
    headers = materialize_if_estimated_large(_parse_headers(records))
    is_data = col("record_no") > 0
    outcome = col("outcome")
    conditions = {
        "ok_records": outcome == OK,
        "malformed_records": outcome == MALFORMED,
        "bad_number_records": outcome == BAD_NUMBER,
        "bad_time_records": (outcome == OK) & col("has_bad_time"),
    }
    counts = [
        count_if(is_data & condition).alias(name)
        for name, condition in conditions.items()
    ]
    validated_df = _validate_records(records, headers, specs)
    file_stats = validated_df.groupBy("file_name").agg(
        count_if(is_data).alias("records"), *counts
    )

    expected_cols = _literal_by_table(specs, lambda spec: spec.columns)
    header_cols = coalesce("names", array().cast("array<string>"))
    is_accepted = _has_required_columns(specs)
    all_records_valid = (col("ok_records") == col("records")) & (
        col("bad_time_records") == 0
    )
    return file_stats.join(headers, "file_name", "left").select(
        "file_name",
        "records",
        (~is_accepted).alias("rejected"),
        *conditions,
        sort_array(array_except(expected_cols, header_cols)).alias("absent_columns"),
        sort_array(array_except(header_cols, expected_cols)).alias("unknown_columns"),
        (is_accepted & all_records_valid).alias("passes"),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file.

    Integer columns with missing values are inferred as double, matching readers that have no
    nullable integer type.
    """
    data_records = records.filter(col("record_no") > 0)
    split_df = data_records.select("file_name", _fields_split_once().alias("fields"))
    field_count_df = split_df.withColumn("field_count", array_size("fields"))
    fields_df = field_count_df.select(
        "*", posexplode("fields").alias("position", "text")
    ).drop("fields")
    for normalize in (unquote, missing_to_null):
        fields_df = fields_df.withColumn("text", normalize(col("text")))

    # Group by field count so the header join can exclude malformed records after aggregation.
    group_cols = ["file_name", "field_count", "position"]
    text = col("text")
    type_rank = (
        when(matches_type_pattern(text, BIGINT), 0)
        .when(matches_type_pattern(text, DOUBLE), 1)
        .otherwise(2)
    )
    column_stats = fields_df.groupBy(group_cols).agg(
        count(text).alias("filled_values"),
        count_if(text.isNull()).alias("missing_values"),
        F.max(when(text.isNull(), 1).otherwise(type_rank)).alias("width"),
    )
    header_fields = _parse_headers(records).select(
        "file_name",
        array_size("names").alias("field_count"),
        posexplode("names").alias("position", "column_name"),
    )
    types_by_rank = lit([dtype.simpleString() for dtype in (BIGINT, DOUBLE, STRING)])
    return header_fields.join(column_stats, group_cols, "left").select(
        "file_name",
        "position",
        "column_name",
        get(types_by_rank, coalesce("width", lit(2))).alias("inferred_type"),
        null_to_zero("filled_values").alias("filled_values"),
        null_to_zero("missing_values").alias("missing_values"),
    )
