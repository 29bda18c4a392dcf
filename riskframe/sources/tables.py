"""Read and write Parquet, ORC and CSV (with headers), and cast columns to their declared types."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    every,
    format_string,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, FloatType, IntegralType

from riskframe.errors import InputError
from riskframe.functions.columns import column, nan_to_null, quoted
from riskframe.functions.csv_fields import matches_type_pattern, missing_to_null
from riskframe.operators.csv_records import read_columns, read_lines
from riskframe.sources import storage
from riskframe.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    ENTITY_IDS,
    STRING,
    TIMESTAMP,
    TableSpec,
)

FORMATS = ("parquet", "orc", "csv")

_CSV_DIALECT = {"header": "true", "escape": '"'}
# Options for reading files written by this library, where each file is a single task's output.
READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
}


def detect_format(spark: SparkSession, location: str) -> str:
    """Detect the format from the extension of the path or its first file. Defaults to Parquet."""

    def format_from_path(path: str | None) -> str | None:
        suffixes = (path or "").rstrip("/").rpartition("/")[2].lower().split(".")[1:]
        return next(
            (suffix for suffix in reversed(suffixes) if suffix in FORMATS), None
        )

    return (
        format_from_path(location)
        or format_from_path(storage.first_data_file(spark, location))
        or "parquet"
    )


def read_files(
    spark: SparkSession, location: str, declared_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a file or directory without applying a declared schema.

    CSV is parsed once, with one task per split, using each file's own header. Missing-value tokens
    become null. ``declared_columns`` remain strings for ``conform_to_schema`` to cast, and the type
    of every other column is inferred from all of its values.
    """
    file_format = detect_format(spark, location)
    if file_format != "csv":
        return spark.read.load(location, file_format)
    raw_df = read_columns(read_lines(spark.read, location, "*"))
    undeclared_columns = [
        name for name in raw_df.columns if name not in declared_columns
    ]
    return _infer_types(nullify_missing_tokens(raw_df), undeclared_columns)


def write_files(df: DataFrame, location: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a directory that must not already exist."""
    df.write.save(location, file_format, **_WRITE_OPTIONS.get(file_format, {}))


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}."
        )


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given columns that exist in the DataFrame, preserving their order."""
    return [name for name in columns if name in df.columns]


def conform_to_schema(
    df: DataFrame, spec: TableSpec, strict_timestamps: Sequence[str] = ()
) -> DataFrame:
    """Validate required columns, cast declared columns to their types and replace NaN with null.

    Undeclared columns pass through. Unparseable numbers raise an error. Unparseable timestamps
    become null, except in the ``strict_timestamps`` columns, where they also raise an error.
    """
    require_columns(df, [*spec.required, *strict_timestamps], spec.name)
    for name in strict_timestamps:
        _require_valid_timestamps(df, name, spec.name)
    conversions = {}
    for field in df.schema:
        name, source_type = field.name, field.dataType
        target_type = spec.types.get(name, source_type)
        if target_type != source_type:
            conversions[name] = _cast_column(name, source_type, target_type)
        if target_type in (DOUBLE, FloatType()):
            conversions[name] = nan_to_null(conversions.get(name, column(name)))
    return df.withColumns(conversions) if conversions else df


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in a DataFrame of string columns."""
    return df.withColumns({name: missing_to_null(column(name)) for name in df.columns})


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = column(name)
    if target_type == TIMESTAMP:
        return value.try_cast(target_type)
    if source_type == STRING and isinstance(target_type, IntegralType):
        # Tools without a nullable integer type write integers as "3.0".
        converted = regexp_replace(value, r"\.0*\z", "").try_cast(target_type)
    else:
        value = nan_to_null(value) if source_type == DOUBLE else value
        converted = value.try_cast(target_type)
    hint = ". Use --text-ids if ids are not numbers." if name in ENTITY_IDS else ""
    error_message = format_string(
        f"{name} is not a {target_type.simpleString()}: %s{hint}", value
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(error_message)))


def _infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the narrowest of boolean, bigint and double that fits all values."""
    if not columns:
        return df
    text = col("text")
    type_checks = {
        BOOLEAN: text.rlike(r"(?i)\A(true|false)\z"),
        BIGINT: matches_type_pattern(text, BIGINT),
        DOUBLE: matches_type_pattern(text, DOUBLE),
    }
    unpivoted_df = df.unpivot([], [quoted(name) for name in columns], "name", "text")
    check_results = (
        unpivoted_df.groupBy("name")
        .agg(array(*map(every, type_checks.values())))
        .collect()
    )
    casts = {
        name: column(name).cast(list(type_checks)[type_matches.index(True)])
        for name, type_matches in check_results
        if any(type_matches)
    }
    return df.withColumns(casts)


def _require_valid_timestamps(df: DataFrame, name: str, table_name: str) -> None:
    if df.schema[name].dataType != STRING:
        return
    text = missing_to_null(col(name))
    invalid_df = df.select(name).filter(
        text.isNotNull() & text.try_cast(TIMESTAMP).isNull()
    )
    if invalid_row := invalid_df.first():
        raise InputError(
            f"{table_name}.{name} holds the unreadable time {invalid_row[0]!r}."
        )
