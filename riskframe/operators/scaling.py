"""Median imputation and standardisation of numeric columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from riskframe.functions.columns import column
from riskframe.operators.profiles import compute_moments
from riskframe.operators.quantiles import MEDIAN, exact_quantiles


def exact_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Return each column's interpolated median, or None if it has no non-null values."""
    quantiles = exact_quantiles(df, names, [MEDIAN])
    return {
        name: quantiles[name][0].value if name in quantiles else None for name in names
    }


def fill_values(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return each column's imputation value: its median, or 0 if it has no non-null values."""
    return {name: median or 0.0 for name, median in exact_medians(df, names).items()}


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to double and fill their nulls with the given values."""
    return df.withColumns(
        {
            name: coalesce(column(name).cast("double"), lit(value))
            for name, value in values.items()
        }
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler storing each column's mean and, unless constant, its population stddev."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaler":
        means, stddevs = {}, {}
        for name, moments in compute_moments(df, names).items():
            # The computed mean and stddev of a constant column can have floating-point error.
            if moments.minimum == moments.maximum:
                means[name] = moments.minimum
            else:
                means[name], stddevs[name] = moments.mean, moments.population_deviation
        return cls(means, stddevs)

    def with_flags(self, flag_rates: Mapping[str, float]) -> "Scaler":
        """Return a scaler with binary features added, given the fraction of ones in each."""
        stddevs = {
            name: math.sqrt(p * (1 - p)) for name, p in flag_rates.items() if 0 < p < 1
        }
        return Scaler({**self.means, **flag_rates}, {**self.deviations, **stddevs})

    def scale(self, name: str) -> float:
        """Return a column's divisor: its standard deviation, or 1 if it is constant."""
        return self.deviations.get(name, 1.0)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score, or null if it had no values at fit time."""
        return df.withColumns(
            {
                name: (column(name).cast("double") - lit(mean)) / self.scale(name)
                for name, mean in self.means.items()
            }
        )
