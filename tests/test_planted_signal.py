"""Test that model jobs recover the signal injected into dirty synthetic data, and no other."""

import math
import random
from datetime import datetime, timedelta

import pytest

from riskframe.plans import experiments, history, training
from riskframe.sources.schemas import DISPUTES, ORDERS, PURCHASED_AT, TRANSACTIONS
from riskframe.sources.workspace import Workspace
from tests.support import pairwise_auc, run_reference_sql, write_table


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write tables where vouchers and 25% of merchants raise dispute risk, but customers do not."""
    rng = random.Random(13)
    orders, payments, disputes = [], [], []
    for index in range(4_000):
        merchant_id = rng.randrange(20)
        is_voucher = rng.random() < 0.25
        orders.append(
            {
                "order_id": index,
                "customer_id": rng.choice([None, *rng.choices(range(500), k=9)]),
                "merchant_id": merchant_id,
                PURCHASED_AT: (
                    datetime(2024, 1, 1) + timedelta(hours=index)
                    if index % 99
                    else None
                ),
                "delivery_delay_days": rng.choice([None, math.nan, -2.0, 3.0]),
            }
        )
        join_keys = {"transaction_id": index, "canonical_order_id": index}
        payment_type = (
            "voucher" if is_voucher else rng.choice([None, "wallet", "Wallet"])
        )
        payments.append(
            {
                **join_keys,
                "payment_type": payment_type,
                "payment_value": rng.uniform(-5, 90),
            }
        )
        if rng.random() < 0.02 + 0.35 * is_voucher + 0.35 * (merchant_id < 5):
            has_proof = rng.random() < 0.5
            text = (
                "I can show the receipt."
                if has_proof
                else rng.choice([None, "no receipt"])
            )
            status = rng.choice(["open", *["lost" if has_proof else "won"] * 4])
            disputes.append({**join_keys, "dispute_status": status, "claim_text": text})

    input_dir = tmp_path_factory.mktemp("planted")
    for spec, rows in (
        (ORDERS, orders),
        (TRANSACTIONS, payments),
        (DISPUTES, disputes),
    ):
        write_table(input_dir, spec, [*rows, *rows[:10], {}], files=2)
    return str(input_dir)


def test_model_comparison_identifies_predictive_feature_groups(
    spark, planted, tmp_path
):
    result_df = experiments.compare_risk_models(spark, planted, str(tmp_path), trees=30)
    by_model = {row.model_name: row for row in result_df.collect()}
    auc = {name: row.roc_auc for name, row in by_model.items()}
    assert auc["B"] == pytest.approx(0.5, abs=0.08)
    assert min(auc["A"], auc["C"], auc["D"]) > 0.62
    assert min(auc["E"], auc["F"]) > max(auc["A"], auc["D"]) + 0.05
    assert by_model["F"].auc_lower < auc["F"] < by_model["F"].auc_upper
    assert Workspace(spark, str(tmp_path)).versions("model").latest() is None


def test_point_in_time_comparison_detects_look_ahead_bias(spark, planted):
    result_df = experiments.compare_point_in_time_models(
        spark, planted, trees=10, resamples=100
    )
    by_model = {row.model_name: row for row in result_df.collect()}
    # The synthetic disputes have no opening timestamp, so none is known at purchase time.
    assert by_model["D"].look_ahead > 0.1 and by_model["A"].look_ahead == 0
    assert by_model["D"].known_auc == pytest.approx(0.5, abs=0.08)
    assert (
        by_model["B"].original_feature_count,
        by_model["B"].known_feature_count,
    ) == (8, 6)
    assert by_model["F"].auc_lower < by_model["F"].known_auc < by_model["F"].auc_upper
    total_rows = run_reference_sql("build_joined_dataset", planted).num_rows
    assert {row.train_rows + row.test_rows for row in by_model.values()} == {total_rows}


def test_random_forest_scores_only_holdout_with_high_auc(spark, planted):
    result_pdf = experiments.train_risk_forest(spark, planted, trees=30).toPandas()
    assert (
        len(result_pdf)
        == run_reference_sql("attach_history_features", planted).num_rows
    )
    assert (result_pdf.risk_score.notna() == (result_pdf.split == "test")).all()
    holdout_pdf = result_pdf[result_pdf.split == "test"]
    assert pairwise_auc(holdout_pdf.actual_disputed, holdout_pdf.risk_score) > 0.75


def test_features_with_injected_signal_rank_highest(spark, planted):
    assert (
        training.top_risk_coefficients(spark, planted).first().feature
        == "payment_type_voucher"
    )
    feature_aucs = (
        history.feature_signal_auc(spark, planted)
        .toPandas()
        .set_index("feature")
        .roc_auc
    )
    assert feature_aucs.idxmax() == "merchant_previous_dispute_rate"


def test_claim_model_predicts_outcome_from_text(spark, planted):
    result_pdf = experiments.classify_claim_outcome(spark, planted).toPandas()
    assert result_pdf.loss_score.between(0, 1).all()
    holdout_pdf = result_pdf[result_pdf.split == "test"]
    assert pairwise_auc(holdout_pdf.lost, holdout_pdf.loss_score) == 1
