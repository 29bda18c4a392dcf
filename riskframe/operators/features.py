"""Payment-level features: amount bucket, ratio, delay and calendar features, and one-hot flags."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    hour,
    lit,
    nullif,
    try_divide,
    weekday,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from riskframe.errors import FitError
from riskframe.operators.labels import is_delayed
from riskframe.operators.quantiles import (
    MEDIAN,
    OrderStatistics,
    Quantile,
    neighbouring_ranks,
)
from riskframe.operators.vocabulary import MISSING_LEVEL, Vocabulary, flag_name
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    CATEGORICAL_FEATURES,
    DISPUTE_FIELDS,
    ENTITY_IDS,
    LABEL,
    PROVENANCE,
    PURCHASED_AT,
    RAW_NUMERIC_FEATURES,
)
from riskframe.sources.tables import present_columns

AMOUNT = "payment_value"
AMOUNT_BUCKET = "amount_bucket"
BUCKET_NAMES = ("low", "medium", "high")

# Columns of the joined table that the features are derived from.
FEATURE_INPUTS = (*RAW_NUMERIC_FEATURES, *CATEGORICAL_FEATURES, PURCHASED_AT)

# Row identifiers, and post-dispute columns that would leak the label.
NON_FEATURE_COLUMNS = frozenset(
    (*ENTITY_IDS, *PROVENANCE, "update_id", LABEL, *DISPUTE_FIELDS)
)


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add each of the four derived features whose input columns exist. Monday is weekday 0."""
    features = {}
    if {"payment_total", AMOUNT} <= set(df.columns):
        features["total_to_value_ratio"] = try_divide("payment_total", AMOUNT)
    if "delivery_delay_days" in df.columns:
        features["is_delayed"] = is_delayed()
    if PURCHASED_AT in df.columns:
        features["purchase_hour"] = hour(PURCHASED_AT)
        features["purchase_dow"] = weekday(PURCHASED_AT)
    return df.withColumns(features)


def nullify_nan_categories(df: DataFrame) -> DataFrame:
    """Replace the category string 'nan' with null to avoid duplicate one-hot column names."""
    categorical_cols = present_columns(df, CATEGORICAL_FEATURES)
    return df.withColumns(
        {name: nullif(name, lit(MISSING_LEVEL)) for name in categorical_cols}
    )


def feature_columns(
    df: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the names of the numeric and boolean columns usable as model features."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in excluded
    ]


@dataclass(frozen=True)
class AmountBuckets:
    """Upper bounds of the low and medium buckets, and the fill value for missing amounts."""

    low_edge: float
    high_edge: float
    fill_value: float

    @classmethod
    def fit(cls, df: DataFrame, row_weight: Column | int = 1) -> "AmountBuckets":
        """Fit bucket edges to the exact amount tertiles, imputing missing amounts with the median.

        Each row is counted ``row_weight`` times.
        """
        amount_stats, (total_count,) = run_concurrently(
            df.sparkSession,
            lambda: OrderStatistics(df, [AMOUNT], row_weight),
            df.agg(F.sum(lit(row_weight))).first,
        )
        if not (non_null_count := amount_stats.counts[AMOUNT]):
            raise FitError(f"{AMOUNT} has no value to make amount buckets from.")
        *median_ranks, median_fraction = neighbouring_ranks(non_null_count, MEDIAN)
        edge_positions = [
            neighbouring_ranks(total_count, Fraction(i, 3)) for i in range(4)
        ]

        # Imputed amounts occupy the middle ranks and shift the ranks of the upper half, so the
        # edges and the median can be computed in the same passes over the data.
        imputed_ranks = range(
            median_ranks[1], median_ranks[1] + total_count - non_null_count
        )
        source_ranks = {
            rank: rank if rank < imputed_ranks.start else rank - len(imputed_ranks)
            for position in edge_positions
            for rank in position[:2]
            if rank not in imputed_ranks
        }
        amounts = amount_stats.at_ranks(
            (AMOUNT, rank) for rank in (*median_ranks, *source_ranks.values())
        )
        median = Quantile(
            *(amounts[AMOUNT, rank] for rank in median_ranks), median_fraction
        ).value
        values_by_rank = {
            rank: amounts[AMOUNT, source_rank]
            for rank, source_rank in source_ranks.items()
        }
        edges = [
            Quantile(
                values_by_rank.get(lower, median),
                values_by_rank.get(upper, median),
                fraction,
            )
            for lower, upper, fraction in edge_positions
        ]
        if len({edge.value for edge in edges}) < len(edges):
            raise FitError(
                f"The minimum, tertiles and maximum of {AMOUNT} must all differ to make three "
                f"buckets, but they are {[edge.value for edge in edges]}."
            )
        return cls(edges[1].as_maximum, edges[2].as_maximum, median)

    def bucket(self) -> Column:
        """Return each row's bucket name. Upper bounds are inclusive."""
        amount = coalesce(AMOUNT, lit(self.fill_value))
        low, medium, high = BUCKET_NAMES
        bucket_expr = when(amount <= self.low_edge, low).when(
            amount <= self.high_edge, medium
        )
        return bucket_expr.otherwise(high)


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted state for transforming joined rows into features."""

    buckets: AmountBuckets | None
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, joined_df: DataFrame) -> "FeatureEncoding":
        """Fit on a materialized DataFrame, skipping any feature whose input column is missing."""
        categorical_cols = present_columns(joined_df, CATEGORICAL_FEATURES)
        buckets, vocabulary = run_concurrently(
            joined_df.sparkSession,
            lambda: (
                AmountBuckets.fit(joined_df) if AMOUNT in joined_df.columns else None
            ),
            lambda: Vocabulary.fit(nullify_nan_categories(joined_df), categorical_cols),
        )
        bucket_levels = {AMOUNT_BUCKET: list(BUCKET_NAMES)} if buckets else {}
        return cls(buckets, Vocabulary({**vocabulary.levels, **bucket_levels}))

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "FeatureEncoding":
        buckets = data["buckets"] and AmountBuckets(**data["buckets"])
        return cls(buckets, Vocabulary(**data["vocabulary"]))

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    def derive(self, joined_df: DataFrame) -> DataFrame:
        """Add the derived features and the amount bucket, keeping all existing columns."""
        df = with_derived_features(nullify_nan_categories(joined_df))
        return (
            df.withColumn(AMOUNT_BUCKET, self.buckets.bucket()) if self.buckets else df
        )

    def index(self, joined_df: DataFrame) -> DataFrame:
        """Run ``derive``, then index the categorical columns for model input."""
        return self.vocabulary.index(self.derive(joined_df))

    def apply(self, joined_df: DataFrame) -> DataFrame:
        """Run ``derive``, then replace the categorical columns with boolean one-hot columns."""
        return self.vocabulary.encode(self.derive(joined_df))

    def active_flags(self) -> Column:
        """Return the names of an indexed row's active one-hot flags, one per categorical column."""
        levels = self.vocabulary.levels
        get_value = self.vocabulary.value
        return array(*(flag_name(lit(name), get_value(name)) for name in levels))
