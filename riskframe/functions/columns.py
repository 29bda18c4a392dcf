"""Column helpers for null handling, ratios, time differences, sorting and row hashing."""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    nanvl,
    shiftrightunsigned,
    split,
    try_divide,
    when,
    xxhash64,
)

SECONDS_PER_DAY = 86_400
UNIFORM_SCALE = 2.0**-53


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.expr(quoted(name))


def sql_string_literal(value: str | None) -> str:
    """Format a string or None as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return "NULL" if value is None else f"string(X'{value.encode().hex()}')"


def to_double_array(col_names: Iterable[str]) -> Column:
    """Combine numeric or boolean columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in col_names)})"
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant double array from one string literal to keep planning cheap at any size."""
    csv_values = ",".join(repr(float(value)) for value in values)
    return split(lit(csv_values), ",").cast("array<double>")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array that is as cheap to plan as ``double_array_literal``."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def timestamp_ntz_literal(timestamp: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so ``NaN > 0`` would be true."""
    return nanvl(value, lit(None))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient of non-negative values, exact even beyond double precision."""
    return call_function("div", numerator, lit(denominator))


def days_between(start: Column, end: Column) -> Column:
    """Return signed fractional days from ``start`` to ``end``, regardless of session time zone."""
    seconds = (end - start).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def nulls_last(*col_names: str) -> list[Column]:
    """Return plain column expressions that sort the given columns ascending with nulls last."""
    return [key for name in col_names for key in (isnull(name), col(name))]


def content_hash(
    col_names: Sequence[str], seed: int = 0, rounded: Collection[str] = ()
) -> Column:
    """Compute a deterministic 64-bit row hash over the given columns.

    Columns also listed in ``rounded`` are cast to float first (about seven significant digits).
    """
    exprs = (
        f"float({quoted(name)})" if name in rounded else quoted(name)
        for name in col_names
    )
    # Spark's hash skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_args = (f"{expr}, isnull({expr})" for expr in exprs)
    return F.expr(f"xxhash64({seed}, {', '.join(hash_args)})")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key values."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) * UNIFORM_SCALE
