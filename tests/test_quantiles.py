import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.profiles import profile
from riskframe.operators.quantiles import OrderStatistics, Quantile, exact_quantiles
from tests.support import assert_same_rows


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(allow_nan=False), min_size=1, max_size=30))
def test_order_statistics_match_sorted_non_null_values(spark, values):
    expected = sorted(value for value in values if value is not None)
    statistics = OrderStatistics(
        create_small_dataframe(spark, zip(values), "x double"), ["x"]
    )
    actual = statistics.at_ranks(("x", rank) for rank in range(len(expected)))
    assert list(actual.values()) == expected


def test_quantiles_are_exact_for_heavy_tailed_tied_and_clustered_values(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "long.tail": rng.lognormal(0, 8, 30_000) * rng.choice([-1, 1], 30_000),
            "ties": rng.integers(0, 3, 30_000),
            "crowded": 1 + rng.random(30_000) ** 12 * 1e-3,
            "neighbours": 1 + rng.integers(0, 9, 30_000) * np.finfo(float).eps,
        }
    )
    probabilities = [
        Fraction(0),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(9, 10),
        Fraction(1),
    ]
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), probabilities)
    for column in pdf:
        expected = np.quantile(pdf[column], [float(p) for p in probabilities])
        assert [quantile.value for quantile in actual[column]] == pytest.approx(
            expected, rel=1e-13
        )


def test_quantile_separates_adjacent_doubles():
    lower, upper = 0.5, math.nextafter(0.5, 1)
    assert Quantile(lower, upper, Fraction(1, 10)).as_minimum == upper
    assert Quantile(lower, upper, Fraction(9, 10)).as_maximum == lower


def test_profile_interpolates_and_leaves_undefined_statistics_null(spark):
    rows = [(1, 7.0, None), (2, None, None), (3, None, None), (4, None, None)]
    df = create_small_dataframe(spark, rows, "full int, single double, empty double")
    assert_same_rows(
        profile(df, df.columns),
        [
            ("full", 4, 0, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("single", 1, 3, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("empty", 0, 4, *[None] * 7),
        ],
    )
