"""Column expressions for parsing RFC 4180 records into typed fields.

Spark's CSV reader silently repairs malformed quoting and applies one header to every file. Use
these expressions instead for exports that need record-level validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

# Tokens treated as null when they match the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validation regex for each supported data type.
_TYPE_PATTERNS = {
    LongType(): r"-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"
_PARTIAL_RECORD_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'


def is_complete_record(text: Column) -> Column:
    """Check whether the text is a single record with valid quoting."""
    return text.rlike(_COMPLETE_RECORD_PATTERN)


def is_partial_record(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(_PARTIAL_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    has_special_chars = (
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~has_special_chars, split(record, ",")).when(
        is_complete_record(record), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(text: Column) -> Column:
    """Replace values listed in ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def matches_type_pattern(text: Column, data_type: DataType) -> Column:
    """Check whether the entire text matches the pattern for ``data_type``; null for null input."""
    return text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, returning null if the format, date or time is invalid."""
    return when(
        matches_type_pattern(text, TimestampNTZType()),
        text.try_cast(TimestampNTZType()),
    )
