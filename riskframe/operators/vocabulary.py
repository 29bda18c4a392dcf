"""One-hot encoding with one flag per category value, plus a missing-value flag per category.

There are two representations. Models use the sparse one, an array of active flag indices whose
length is independent of the vocabulary size. Saved tables have one boolean column per flag.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    nullifzero,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import (
    column,
    nulls_last,
    null_to_zero,
    quoted,
    sql_string_literal,
    string_array_literal,
)
from riskframe.operators.frames import create_small_dataframe, union_all
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.operators.running import count_before, running_totals
from riskframe.sources.scratch import materialize

# Suffix of the flag name for missing values.
MISSING_LEVEL = "nan"

# Sparse representation: the index of each category's active flag, or null if none is set.
SLOTS = "flag_slots"

# Categories above this cardinality use a lookup join instead of an array search.
_SEARCHED_VALUES = 64

Levels = Mapping[str, Sequence[str]]


class OneHotFeature(NamedTuple):
    """A category value with its feature name (used in models and reports) and column name."""

    category: str
    value: str | None
    name: str
    column: str


def flag_name(category: Column, value: Column) -> Column:
    """Build the name ``<category>_<value>``, or ``<category>_nan`` for a missing value."""
    return concat(category, lit("_"), coalesce(value, lit(MISSING_LEVEL)))


def count_values(
    df: DataFrame, categories: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute the weighted ``row_count`` for each ``category`` and ``category_value``."""
    category_cols = [quoted(name) for name in categories]
    weighted_df = df.select(lit(weight).alias("_weight"), *category_cols)
    long_df = weighted_df.unpivot(
        "_weight", category_cols, "category", "category_value"
    )
    return long_df.groupBy("category", "category_value").agg(
        F.sum("_weight").alias("row_count")
    )


def vocabulary_table(
    counts: DataFrame, categories: Sequence[str], preset: Levels
) -> DataFrame:
    """Return one row per flag with its position within its category and its row count.

    ``counts`` is the output of ``count_values``. The values of ``categories`` are sorted; those in
    ``preset`` keep their order.
    """
    defaults = [(name, None, 0, None) for name in (*categories, *preset)]
    defaults += [
        (name, value, 0, i) for name in preset for i, value in enumerate(preset[name])
    ]
    schema = "category string, category_value string, row_count bigint, rank int"
    flags = materialize(
        union_all(
            [counts, create_small_dataframe(counts.sparkSession, defaults, schema)]
        )
        .groupBy("category", "category_value")
        .agg(F.sum("row_count").alias("row_count"), F.max("rank").alias("rank"))
    )
    sort_keys = nulls_last("rank", "category_value")
    return running_totals(
        flags, ["category"], sort_keys, {"position": count_before()}
    ).select(
        "category",
        col("position").cast("int"),
        "category_value",
        flag_name(col("category"), col("category_value")).alias("flag_name"),
        "row_count",
    )


@dataclass(frozen=True)
class Vocabulary:
    """The values to one-hot encode for each category. Out-of-vocabulary values set no flag.

    Each entry corresponds to one model coefficient or one encoded table column.
    """

    levels: Levels

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary of all distinct values, unnormalized and sorted by code point."""
        levels: dict[str, list[str]] = {name: [] for name in categories}
        if categories:
            counts = count_values(df, categories).dropna()
            for category, value, _ in sorted(counts.collect()):
                levels[category].append(value)
        return cls(levels)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        """Load a vocabulary from a saved ``vocabulary_table``."""
        entries = table.select("category", "position", "category_value")
        levels: dict[str, list[str]] = {}
        for category, _, value in sorted(entries.collect()):
            levels.setdefault(category, []).extend([] if value is None else [value])
        return cls(levels)

    @cached_property
    def flags(self) -> list[OneHotFeature]:
        """All one-hot flags, grouped by category.

        Spark column names are case-insensitive. When flags differ only in case, the one closest to
        lowercase uses its name as is, and the other columns get suffixes ``__2``, ``__3``, etc.
        """
        names = {
            (category, value): f"{category}_{MISSING_LEVEL if value is None else value}"
            for category, values in self.levels.items()
            for value in (*values, None)
        }
        seen: Counter[str] = Counter()
        columns = {}
        for key, name in sorted(names.items(), key=lambda item: item[1], reverse=True):
            columns[key] = name
            while occurrences := seen[columns[key].casefold()]:
                seen[columns[key].casefold()] += 1
                columns[key] += f"__{occurrences + 1}"
            seen[columns[key].casefold()] = 1
        # The string 'nan' collides with the missing-value flag, so both use their column names.
        name_counts = Counter(names.values())
        return [
            OneHotFeature(
                *key, name if name_counts[name] == 1 else columns[key], columns[key]
            )
            for key, name in names.items()
        ]

    @property
    def columns(self) -> list[str]:
        return [flag.column for flag in self.flags]

    @property
    def names(self) -> list[str]:
        return [flag.name for flag in self.flags]

    def index(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with the ``SLOTS`` index array."""
        slots, temp_cols = [], []
        for category, values in self.levels.items():
            if len(values) <= _SEARCHED_VALUES:
                idx = (
                    nullifzero(
                        array_position(string_array_literal(values), column(category))
                    )
                    - 1
                )
            else:
                temp_cols.append(f"_position_in_{category}")
                schema = f"{quoted(temp_cols[-1])} int, {quoted(category)} string"
                lookup_df = create_small_dataframe(
                    df.sparkSession, enumerate(values), schema
                )
                df = adaptive_lookup_join(df, lookup_df, [category])
                idx = column(temp_cols[-1])
            position = when(column(category).isNull(), len(values)).otherwise(idx)
            slots.append(position + self._ranges[category].start)
        indexed_df = df.withColumn(SLOTS, array(*slots).cast("array<int>"))
        return indexed_df.drop(*self.levels, *temp_cols)

    def expand(self, df: DataFrame) -> DataFrame:
        """Replace ``SLOTS`` with one boolean column per flag, preserving column order."""
        self._reject_clashes(df.columns)
        flag_exprs = [
            f"{SLOTS}[{category_idx}] <=> {slot} AS {quoted(self.flags[slot].column)}"
            for category_idx, slot_range in enumerate(self._ranges.values())
            for slot in slot_range
        ]
        cols = list(map(quoted, df.columns))
        slots_idx = df.columns.index(SLOTS)
        return df.selectExpr(*cols[:slots_idx], *flag_exprs, *cols[slots_idx + 1 :])

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its one-hot flag columns."""
        other_cols = [name for name in df.columns if name not in self.levels]
        self._reject_clashes(other_cols)
        flag_exprs = (
            f"{quoted(flag.category)} <=> {sql_string_literal(flag.value)} AS {quoted(flag.column)}"
            for flag in self.flags
        )
        return df.selectExpr(*map(quoted, other_cols), *flag_exprs)

    def slots_of(self, df: DataFrame) -> Column:
        """Build the ``SLOTS`` array from the flag columns, treating absent columns as false."""
        existing_cols, slots = set(df.columns), []
        for slot_range in self._ranges.values():
            names = (self.flags[slot].column for slot in slot_range)
            flags = ", ".join(
                quoted(name) if name in existing_cols else "false" for name in names
            )
            slots.append(
                f"nullifzero(array_position(array({flags}), true)) + {slot_range.start - 1}"
            )
        return expr(f"array({', '.join(slots)})").cast("array<int>")

    def collapse(self, df: DataFrame) -> DataFrame:
        """Replace the flag columns with the ``SLOTS`` index array."""
        flag_cols = set(self.columns)
        other_cols = [quoted(name) for name in df.columns if name not in flag_cols]
        return df.select(*other_cols, self.slots_of(df).alias(SLOTS))

    def position(self, category: str) -> Column:
        """Return the active flag's zero-based position within a category, read from ``SLOTS``."""
        return (
            col(SLOTS)[list(self.levels).index(category)] - self._ranges[category].start
        )

    def value(self, category: str) -> Column:
        """Decode a category's value from ``SLOTS``."""
        return get(string_array_literal(self.levels[category]), self.position(category))

    def indicators(self, category: str) -> Column:
        """Build a category's dense one-hot array from ``SLOTS``."""
        position = self.position(category)
        size = len(self.levels[category])
        is_set = position.isNotNull().cast("double")
        return array_insert(
            array_repeat(lit(0.0), size), null_to_zero(position) + 1, is_set
        )

    def count_flags(self, df: DataFrame) -> dict[str, int]:
        """Count the rows whose ``SLOTS`` contain each flag, keyed by flag name."""
        if not self.levels:
            return {}
        counts = dict(
            df.select(explode(SLOTS).alias("slot")).groupBy("slot").count().collect()
        )
        return {name: counts.get(slot, 0) for slot, name in enumerate(self.names)}

    def _reject_clashes(self, other_cols: Sequence[str]) -> None:
        existing_cols = {name.lower() for name in other_cols}
        if collisions := [
            name for name in self.columns if name.lower() in existing_cols
        ]:
            raise InputError(
                f"The column(s) {', '.join(collisions)} have the name of a flag."
            )

    @cached_property
    def _ranges(self) -> dict[str, range]:
        ranges, start = {}, 0
        for category, values in self.levels.items():
            ranges[category] = range(start, start := start + len(values) + 1)
        return ranges


EMPTY_VOCABULARY = Vocabulary({})
