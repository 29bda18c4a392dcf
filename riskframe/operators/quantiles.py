"""Exact quantiles of whole columns, without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task. Instead, this module builds
a histogram with bins about 2% wide, then repeatedly splits only the bins that contain a target
rank, until the rank falls on a bin's minimum or maximum. Each pass handles all columns and ranks
at once, and only bin counts leave the executors. A million values take two passes and a
trillion take three or four.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    lit,
    log2,
    posexplode,
    rint,
    signum,
)

from riskframe.functions.columns import to_double_array, double_array_literal
from riskframe.operators.running import sum_before, window_totals

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))

_BINS_PER_DOUBLING = 32
_BINS_PER_SPLIT = 16_384
_SINGLE_VALUE_BIN_SCALE = 2.0**60
_BELOW_LOWEST_EXPONENT = -1_100


@dataclass(frozen=True)
class Quantile:
    """A linear interpolation by ``weight`` between two adjacent sorted values."""

    lower: float
    upper: float
    weight: Fraction

    @property
    def value(self) -> float:
        if self.lower == self.upper:
            return self.lower
        if math.isinf(self.lower) or math.isinf(self.upper):
            return self.lower + self.upper
        return float(
            Fraction(self.lower) * (1 - self.weight)
            + Fraction(self.upper) * self.weight
        )

    @property
    def as_minimum(self) -> float:
        """The bound for ``x >= quantile`` filters; rounding never wrongly includes ``lower``."""
        return max(self.value, math.nextafter(self.lower, self.upper))

    @property
    def as_maximum(self) -> float:
        """The bound for ``x <= quantile`` filters; rounding never wrongly includes ``upper``."""
        return min(self.value, math.nextafter(self.upper, self.lower))


def neighbouring_ranks(count: int, probability: Fraction) -> tuple[int, int, Fraction]:
    """Return the 0-based ranks around ``(count - 1) * probability`` and its fractional part."""
    position = (count - 1) * probability
    return math.floor(position), math.ceil(position), position % 1


class _Bin(NamedTuple):
    """A histogram bin of ``size`` consecutive sorted values, from ``low`` to ``high``."""

    name: str
    first_rank: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return 0 <= rank - self.first_rank < self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin, or None if the bounds do not determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


class OrderStatistics:
    """Exact order statistics of numeric columns, ignoring nulls.

    ``weight`` is a frequency weight and must be a positive integer. ``df`` is scanned several
    times, so materialize it if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, names: Sequence[str], weight: Column | int = 1):
        self._rows = df
        self._weight = lit(weight).alias("weight")
        self._bins = []
        self.counts = dict.fromkeys(names, 0)
        value = col("value")
        magnitude = rint(
            (log2(F.abs(value)) - _BELOW_LOWEST_EXPONENT) * _BINS_PER_DOUBLING
        )
        bin_id = coalesce(signum(value) * magnitude, lit(0.0))
        # The range of a double bounds the number of bins. Typical columns use a few hundred.
        histogram = (
            self._count_bins(names, value.isNotNull(), bin_id).collect()
            if names
            else []
        )
        for index, _, size, low, high in sorted(histogram):
            name = names[index]
            self._bins.append(_Bin(name, self.counts[name], size, low, high))
            self.counts[name] += size

    def at_ranks(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each (column, rank), using 0-based ranks in ascending order."""
        values, bins = dict.fromkeys(targets), self._bins
        while bins:
            unresolved = defaultdict(list)
            for name, rank in [key for key, value in values.items() if value is None]:
                target_bin = next(b for b in bins if b.name == name and b.holds(rank))
                values[name, rank] = target_bin.value_at(rank)
                if values[name, rank] is None:
                    unresolved[target_bin].append(rank)
            bins = self._split(unresolved) if unresolved else []
        return values

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[str, list[Quantile]]:
        """Return linearly interpolated quantiles for every column with a non-null value."""
        positions = {
            name: [
                neighbouring_ranks(count, probability) for probability in probabilities
            ]
            for name, count in self.counts.items()
            if count
        }
        values = self.at_ranks(
            (name, rank)
            for name in positions
            for pos in positions[name]
            for rank in pos[:2]
        )
        return {
            name: [
                Quantile(values[name, lower], values[name, upper], weight)
                for lower, upper, weight in positions[name]
            ]
            for name in positions
        }

    def _split(self, ranks_by_bin: Mapping[_Bin, Sequence[int]]) -> list[_Bin]:
        """Split each bin and return the sub-bins that contain one of its target ranks."""
        parent_bins = list(ranks_by_bin)

        def lookup_by_parent(values: Iterable[float]) -> Column:
            return get(double_array_literal(values), "index")

        value = col("value")
        low = lookup_by_parent(b.low for b in parent_bins)
        high = lookup_by_parent(b.high for b in parent_bins)
        scale = lookup_by_parent(
            _BINS_PER_SPLIT if b.size > _BINS_PER_SPLIT else _SINGLE_VALUE_BIN_SCALE
            for b in parent_bins
        )
        bin_id = rint((value - low) / (high - low) * scale)
        names = [b.name for b in parent_bins]
        sub_bins_df = self._count_bins(names, value.between(low, high), bin_id)
        cumulative_df = window_totals(
            sub_bins_df, ["index"], [col("bin")], {"before": sum_before("size")}
        )

        offsets = [
            [rank - b.first_rank for rank in ranks_by_bin[b]] for b in parent_bins
        ]
        first = col("before")
        last = col("before") + col("size") - 1
        has_target_rank = exists(
            get(lit(offsets), "index"), lambda x: x.between(first, last)
        )
        return [
            _Bin(
                parent_bins[index].name,
                parent_bins[index].first_rank + offset,
                size,
                bin_min,
                bin_max,
            )
            for index, _, size, bin_min, bin_max, offset in cumulative_df.filter(
                has_target_rank
            ).collect()
        ]

    def _count_bins(
        self, names: Sequence[str], condition: Column, bin_id: Column
    ) -> DataFrame:
        """Compute the size, minimum and maximum per column ``index`` and ``bin``."""
        exploded = posexplode(to_double_array(names)).alias("index", "value")
        values_df = self._rows.select(exploded, self._weight)
        grouped = values_df.filter(condition).groupBy("index", bin_id.alias("bin"))
        return grouped.agg(
            F.sum("weight").alias("size"), F.min("value"), F.max("value")
        )


def exact_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[Quantile]]:
    """Return interpolated quantiles per column, omitting columns with no non-null values."""
    return OrderStatistics(df, names).quantiles(probabilities)
