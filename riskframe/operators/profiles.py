"""Summary statistics for numeric columns: counts, moments, min/max and exact quartiles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    posexplode,
    stddev_pop,
    stddev_samp,
)

from riskframe.functions.columns import to_double_array
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.quantiles import QUARTILES, exact_quantiles
from riskframe.session import run_concurrently


class Moments(NamedTuple):
    """Summary statistics for one column. Undefined statistics are None."""

    value_count: int = 0
    null_count: int = 0
    mean: float | None = None
    sample_deviation: float | None = None
    population_deviation: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def compute_moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Summarise numeric columns in one pass."""
    if not names:
        return {}
    value = col("value")
    agg_funcs = (avg, stddev_samp, stddev_pop, F.min, F.max)
    stats_df = (
        df.select(posexplode(to_double_array(names)).alias("index", "value"))
        .groupBy("index")
        .agg(
            count(value), count_if(value.isNull()), *(func(value) for func in agg_funcs)
        )
    )
    moments_by_col = {
        names[index]: Moments(*stats) for index, *stats in stats_df.collect()
    }
    return {name: moments_by_col.get(name, Moments()) for name in names}


def profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column with its counts, mean, sample stddev, min/max and exact quartiles.

    ``df`` is scanned several times, so materialize it if it is expensive to compute.
    """
    moments_by_col, quartiles = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(df, names),
        lambda: exact_quantiles(df, names, QUARTILES),
    )
    records = []
    for name, moments in moments_by_col.items():
        quartile_values = (
            [q.value for q in quartiles[name]] if name in quartiles else [None] * 3
        )
        base_stats = (
            moments.value_count,
            moments.null_count,
            moments.mean,
            moments.sample_deviation,
        )
        records.append(
            (name, *base_stats, moments.minimum, *quartile_values, moments.maximum)
        )
    return create_small_dataframe(
        df.sparkSession,
        records,
        "feature string, value_count bigint, null_count bigint, mean double, std double, "
        "minimum double, p25 double, p50 double, p75 double, maximum double",
    )
