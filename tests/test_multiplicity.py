"""Test that weighted rows match duplicated rows, including joins too large to materialise."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.operators import ranking
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.multiplicity import DISPUTED_ROWS, UNDISPUTED_ROWS
from riskframe.operators.quantiles import QUARTILES, OrderStatistics
from riskframe.operators.sketches import RANK_ERROR, sketch_quantiles
from riskframe.operators.skew import SMALL_TASK_SETTING
from riskframe.plans.datasets import joined_rows, load_weighted_tables
from riskframe.plans.estimates import approx_feature_quantiles
from riskframe.plans.features import category_vocabulary
from riskframe.plans.history import feature_signal_auc
from riskframe.session import temporary_settings
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import DISPUTES, LABEL, ORDERS, TRANSACTIONS
from tests.support import assert_same_rows, list_files_recursive, write_table

REPEATS = 30_000


def test_weighted_tables_match_joined_table_distribution(spark, odd, as_if_large):
    inputs = Inputs(spark, odd)
    columns = ["payment_type", "order_channel"]
    joined_df = joined_rows(inputs, [*columns, LABEL])
    for column, weighted_df in zip(
        columns, load_weighted_tables(inputs, columns), strict=True
    ):
        assert_same_rows(
            weighted_df.groupBy(column).sum(DISPUTED_ROWS, UNDISPUTED_ROWS),
            joined_df.groupBy(column).agg(F.sum(LABEL), F.sum(1 - col(LABEL))),
        )


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark):
    rng = np.random.default_rng(1)
    probabilities = np.array(QUARTILES, float)
    values = rng.normal(size=3_000)
    weights = rng.integers(1, 300, 3_000)
    df = create_small_dataframe(
        spark, zip(values.tolist(), weights.tolist()), "x double, times long"
    )
    repeated = np.repeat(values, weights)

    exact = OrderStatistics(df, ["x"], df.times).quantiles(QUARTILES)["x"]
    assert [quantile.value for quantile in exact] == pytest.approx(
        np.quantile(repeated, probabilities)
    )
    count, approx_quantiles = sketch_quantiles(
        df, [], "x", probabilities, df.times
    ).first()
    assert count == len(repeated)
    assert all(
        np.quantile(repeated, probabilities - 2 * RANK_ERROR) <= approx_quantiles
    )
    assert all(
        np.quantile(repeated, probabilities + 2 * RANK_ERROR) >= approx_quantiles
    )


@pytest.fixture(scope="module")
def one_order(tmp_path_factory) -> str:
    """Write payments and orders that share one order ID. The largest payment has two disputes."""
    input_dir = tmp_path_factory.mktemp("one_order")
    indices = range(REPEATS)
    payments = (
        {"transaction_id": n, "canonical_order_id": 1, "payment_value": n}
        for n in indices
    )
    write_table(input_dir, TRANSACTIONS, payments)
    write_table(
        input_dir, ORDERS, ({"order_id": 1, "payment_total": n} for n in indices)
    )
    write_table(
        input_dir,
        DISPUTES,
        [{"transaction_id": REPEATS - 1, "canonical_order_id": 1}] * 2,
    )
    return str(input_dir)


def test_counts_categories_without_materialising_join(spark, one_order):
    counts = dict(
        category_vocabulary(spark, one_order).select("flag_name", "row_count").collect()
    )
    assert (
        counts["payment_type_nan"]
        == counts["order_status_nan"]
        == (REPEATS + 1) * REPEATS
    )
    assert counts["amount_bucket_high"] == REPEATS // 3 * REPEATS


def test_estimates_quantiles_without_materialising_join(spark, one_order):
    medians_df = approx_feature_quantiles(spark, one_order).filter(
        "quantile_name = 'p50'"
    )
    actual = {
        row.feature: (row.value_count, row.estimate) for row in medians_df.collect()
    }
    expected = ((REPEATS + 1) * REPEATS, pytest.approx(REPEATS / 2, rel=0.002))
    assert actual["payment_value"] == expected and actual["payment_total"] == expected
    assert actual["payment_count"] == (0, None)


def test_computes_feature_auc_without_materialising_join(spark, one_order):
    actual = {
        row.feature: row[1:] for row in feature_signal_auc(spark, one_order).collect()
    }
    class_counts = (2 * REPEATS**3, (REPEATS - 1) * REPEATS**3)
    assert actual["payment_value"] == (*class_counts, pytest.approx(1.0))
    assert actual["payment_total"] == (*class_counts, pytest.approx(0.5))


def test_feature_auc_task_count_scales_with_input_size(spark, tmp_path):
    join_keys = [{"transaction_id": n, "canonical_order_id": n} for n in range(3_000)]
    write_table(tmp_path, ORDERS, [{"order_id": n} for n in range(3_000)])
    write_table(
        tmp_path,
        TRANSACTIONS,
        [{**keys, "payment_value": n} for n, keys in enumerate(join_keys)],
    )
    write_table(tmp_path, DISPUTES, join_keys[2_000:])
    input_bytes = sum(path.stat().st_size for path in list_files_recursive(tmp_path))
    settings = {
        SMALL_TASK_SETTING: str(input_bytes // 40),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        temporary_settings(spark, settings),
        patch.object(
            ranking, "running_totals", wraps=ranking.running_totals
        ) as running_totals_spy,
    ):
        auc_df = feature_signal_auc(spark, str(tmp_path))
    actual = {row.feature: row[1:] for row in auc_df.collect()}
    assert actual["payment_value"] == (1_000, 2_000, 1.0)
    # Each value-counting task writes one file.
    assert len(running_totals_spy.call_args.args[0].inputFiles()) >= 35
