"""Tests for review cases, score calibration, out-of-time validation and output publishing."""

import csv
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from riskframe.errors import FitError
from riskframe.operators.calibration import calibrate, fit_calibration
from riskframe.plans import audit_trail, evaluation, monitoring, publishing, scoring
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import (
    DECISION_TRAIL,
    DISPUTES,
    OPENED_AT,
    ORDERS,
    PURCHASED_AT,
    TRANSACTIONS,
)
from riskframe.streaming.monitors import stream_review_monitor
from tests.support import (
    assert_same_rows,
    append_table_file,
    run_reference_sql,
    read_arrow_table,
)


@pytest.fixture(scope="module")
def reviewed(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reviewed")
    cases = scoring.review_payment_cases(spark, odd, str(folder))
    return cases, Inputs(
        spark, locations={DECISION_TRAIL.name: f"{folder}/review_cases"}
    )


def test_every_scored_payment_has_case_with_label_and_factors(odd, reviewed):
    cases = reviewed[0]
    scored = run_reference_sql("score_transactions", odd).drop_columns("predicted")
    assert_same_rows(cases.select(scored.column_names), scored)
    rows = cases.collect()
    disputed_ids = set(
        read_arrow_table(odd, DISPUTES)["transaction_id"].drop_null().to_pylist()
    )
    assert len({row.case_id for row in rows} - {None}) == len(rows)
    assert all(
        row.actual_disputed == (row.transaction_id in disputed_ids) for row in rows
    )
    factors = [
        (
            row.transaction_id,
            row.order_id,
            row.risk_score,
            n,
            name,
            row[f"contribution_{n}"],
        )
        for row in rows
        for n in (1, 2, 3)
        if row.decision == "escalate" and (name := row[f"factor_{n}"])
    ]
    expected = run_reference_sql("case_contributing_factors", odd).drop_columns(
        "feature_value"
    )
    assert_same_rows(factors, expected)


def test_case_ids_do_not_depend_on_partitioning(spark, odd, reviewed, as_if_large):
    assert_same_rows(scoring.review_payment_cases(spark, odd), reviewed[0])


def test_saved_cases_support_lookups_reports_and_monitoring(spark, reviewed):
    cases_pdf = reviewed[0].toPandas()
    inputs = reviewed[1]
    txn_id = int(cases_pdf.transaction_id.mode()[0])
    lookup_pdf = audit_trail.look_up_case(
        spark, inputs, transaction_id=str(txn_id)
    ).toPandas()
    assert set(lookup_pdf.case_id) == set(
        cases_pdf.case_id[cases_pdf.transaction_id == txn_id]
    )
    assert {"factor_1", "payment_value", "amount_bucket_low"} <= set(lookup_pdf.field)
    assert audit_trail.look_up_case(spark, inputs, transaction_id="unknown").isEmpty()
    escalated_count = (cases_pdf.decision == "escalate").sum()
    assert (
        audit_trail.report_business_metrics(spark, inputs).first().reviewed
        == escalated_count
    )
    metrics = stream_review_monitor(spark, inputs)
    assert metrics.where("decision = 'escalate'").first().cases == escalated_count


def test_calibration_matches_isotonic_regression_with_small_slices(spark):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 700, 1_500) / 700
    labels = (rng.random(1_500) < scores**2).astype(int)
    pdf = pd.DataFrame({"model": "A", "risk_score": scores, "actual_disputed": labels})
    cases = spark.createDataFrame(
        pd.concat([pdf, pdf.assign(model="B", risk_score=0.5)])
    )
    calibration = fit_calibration(cases, ["model"], scores_per_slice=2)
    actual = calibrate(cases, calibration, ["model"]).drop("actual_disputed").distinct()

    # Max-min formula for isotonic regression: the fit at score i is the maximum over start <= i
    # of the minimum over end >= i of the mean label in [start, end].
    per_score = pdf.groupby("risk_score").actual_disputed.agg(["sum", "size"])
    cum_sum, cum_count = (np.r_[0, per_score[name].cumsum()] for name in per_score)
    expected = [("B", 0.5, labels.mean())]
    for i, score in enumerate(per_score.index, start=1):
        means = (cum_sum[i:] - cum_sum[:i, None]) / (
            cum_count[i:] - cum_count[:i, None]
        )
        expected.append(("A", score, means.min(axis=1).max()))
    assert_same_rows(actual, expected)


def test_calibrated_probability_matches_observed_dispute_rate(spark, tiny):
    pdf = (
        evaluation.calibrate_risk_scores(spark, tiny)
        .toPandas()
        .sort_values("risk_score")
    )
    rates = pdf.groupby(
        ["model_name", "dispute_probability"]
    ).actual_disputed.transform("mean")
    assert list(rates) == pytest.approx(list(pdf.dispute_probability))
    assert pdf.groupby("model_name").dispute_probability.is_monotonic_increasing.all()


def test_disputes_after_cutoff_affect_validation_but_not_training(
    spark, tiny, tmp_path
):
    cutoff = datetime(2025, 1, 1)
    for spec in (TRANSACTIONS, ORDERS):
        append_table_file(tmp_path, spec.name, read_arrow_table(tiny, spec))
    prior_disputes = read_arrow_table(tiny, DISPUTES).filter(
        pc.field(OPENED_AT) < cutoff
    )
    append_table_file(tmp_path, DISPUTES.name, prior_disputes)
    train = run_reference_sql("build_joined_dataset", tmp_path).filter(
        pc.field(PURCHASED_AT) < cutoff
    )
    joined = run_reference_sql("build_joined_dataset", tiny).to_pandas()
    holdout = joined[joined[PURCHASED_AT] >= cutoff]
    per_month = holdout.groupby(holdout[PURCHASED_AT].dt.to_period("M")).is_disputed

    metrics = monitoring.out_of_time_validation(spark, tiny).toPandas()
    assert list(metrics.total) == list(per_month.size())
    assert list(metrics.disputed) == list(per_month.sum())
    assert set(metrics.train_rows) == {len(train)}
    assert set(metrics.train_disputed) == {pc.sum(train["is_disputed"]).as_py()}
    assert metrics.reviewed.between(
        metrics.total // 10, metrics.total / 3, "left"
    ).all()
    with pytest.raises(FitError):
        monitoring.out_of_time_validation(spark, tiny, train_before="2023-01-10")


def test_drift_report_is_empty_without_baseline(spark, tiny):
    assert monitoring.monitor_feature_drift(
        spark, tiny, baseline_before="1990-01-01"
    ).isEmpty()


def published_records(folder):
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def test_republishing_overwrites_previous_outputs(spark, odd, tmp_path):
    result = publishing.publish_stage_outputs(spark, odd, str(tmp_path))
    manifest = {entry.output_name: entry for entry in result.collect()}
    assert {path.name for path in (tmp_path / "published").iterdir()} == set(manifest)
    updated_orders = run_reference_sql("upsert_order_updates", odd).select(
        ORDERS.columns
    )
    append_table_file(tmp_path / "updated", ORDERS.name, updated_orders)
    for spec in (TRANSACTIONS, DISPUTES):
        append_table_file(tmp_path / "updated", spec.name, read_arrow_table(odd, spec))
    joined = run_reference_sql("build_joined_dataset", tmp_path / "updated").to_pandas()
    ids = joined.order_id
    values = joined.payment_value
    expected = pytest.approx((len(ids), ids.nunique(), ids.isna().sum(), values.sum()))
    assert manifest["joined"][2:] == expected and manifest["features"][2:] == expected
    for name in ("customer_history", "merchant_history"):
        assert manifest[name].row_count == len(updated_orders)
    for entry in manifest.values():
        assert len(published_records(tmp_path / entry.path)) == entry.row_count


def test_publishing_compresses_scratch_tables_and_enables_shuffle_cleanup(
    spark, odd, tmp_path
):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_materialize = publishing.materialize
    files = []
    cleanup_values = set()

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        files.extend(materialized_df.inputFiles())
        cleanup_values.add(spark.conf.get(cleanup_key, None))
        return materialized_df

    with patch.object(publishing, "materialize", materialize_spy):
        publishing.publish_stage_outputs(spark, odd, str(tmp_path))
    assert files and all(name.endswith(".zstd.parquet") for name in files)
    assert cleanup_values == {"true"} and spark.conf.get(cleanup_key, None) is None
