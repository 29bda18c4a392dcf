"""Tests for materialization and wide-row codegen settings in the point-in-time comparison."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from riskframe.models.comparison import Comparison
from riskframe.plans import experiments
from riskframe.session import temporary_settings
from riskframe.sources.schemas import CUSTOMER_FEATURES
from tests.support import run_reference_sql

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


class ModelStageReached(Exception):
    """Raised to abort the job just before model training."""


def capture_comparison_inputs(spark, source):
    """Return the comparison's input row count and the active `hugeMethodLimit` setting."""

    def capture_and_abort(df, _):
        raise ModelStageReached(df.count(), spark.conf.get(METHOD_LIMIT, None))

    with patch.object(Comparison, "prepare", capture_and_abort), pytest.raises(
        ModelStageReached
    ) as exc_info:
        experiments.compare_point_in_time_models(spark, source)
    return exc_info.value.args


def test_orders_are_not_materialized_between_history_steps(spark, odd):
    original_write = DataFrameWriter.parquet
    written_columns = set()

    def write_spy(writer, path):
        original_write(writer, path)
        written_columns.update(spark.read.parquet(path).columns)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        row_count, _ = capture_comparison_inputs(spark, odd)
    assert row_count == run_reference_sql("build_joined_dataset", odd).num_rows
    assert written_columns.isdisjoint(CUSTOMER_FEATURES)


def test_huge_method_limit_is_temporarily_lowered_unless_already_set(spark, odd):
    with temporary_settings(spark, {METHOD_LIMIT: "20000"}):
        assert capture_comparison_inputs(spark, odd)[1] == "20000"
        spark.conf.unset(METHOD_LIMIT)
        assert capture_comparison_inputs(spark, odd)[1] == "8000"
        assert spark.conf.get(METHOD_LIMIT, None) is None
