"""Tests for audit results against hand-computed values, row ordering and saved job outputs."""

import math
import statistics
from datetime import datetime

import pytest

from riskframe.plans import (
    audit_trail,
    audits,
    datasets,
    evaluation,
    features,
    history,
    ingest,
)
from riskframe.sources.schemas import (
    DECISION_TRAIL,
    DISPUTES,
    EXPORT_RECORDS,
    HOLDOUT_SCORES,
    MERCHANT_FEATURES,
    ORDERS,
    PURCHASED_AT,
    TRANSACTIONS,
)
from riskframe.sources.workspace import Workspace
from tests.support import as_tuples, assert_same_rows, write_table


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    """Write three merchants, each with one order of 20 payments (0, 12 and 3 disputed).

    Four more payments have no matching order. One dispute is a duplicate, one references a
    different order than its payment does, and one references an unknown payment.
    """
    years = (2025, 2023, 2024)
    payment_types = ("card", "voucher", "wallet", None)
    orders = [
        {"order_id": n, "merchant_id": 10 + n, PURCHASED_AT: datetime(years[n], 1, 1)}
        for n in range(3)
    ]
    payment_keys = [
        {"transaction_id": n, "canonical_order_id": n // 20} for n in range(64)
    ]
    payments = [
        keys | {"payment_type": payment_types[n // 20], "payment_value": float(n)}
        for n, keys in enumerate(payment_keys)
    ]
    disputes = [
        payment_keys[n] | {"dispute_id": n} for n in (*range(20, 32), 20, 40, 41)
    ]
    disputes.append({"dispute_id": 41, "transaction_id": 42, "canonical_order_id": 1})
    disputes.append({"dispute_id": 99, "transaction_id": 99})
    cases = [
        {"case_id": n, "model_name": "A", "risk_score": score, "actual_disputed": label}
        for n, (score, label) in enumerate(
            [(0.9, 1), (0.6, 0), (0.6, 0), (0.4, 1), (0.1, 0)]
        )
    ]
    records = [
        {"file_name": "a/orders.csv", "record_no": n, "record_text": text}
        for n, text in enumerate(["whole,gap,text", "1,2,3", "4,NA,x", "cut,off"])
    ]
    folder = tmp_path_factory.mktemp("worked")
    for spec, rows in [
        (ORDERS, orders),
        (TRANSACTIONS, payments),
        (DISPUTES, disputes),
        (HOLDOUT_SCORES, cases),
        (DECISION_TRAIL, cases),
        (EXPORT_RECORDS, records),
    ]:
        write_table(folder, spec, rows, files=2)
    return str(folder)


YEARS = [(2023, 1, 1), (2024, 1, 1), (2025, 1, 0)]
SEGMENTS = [
    ("payment_type", "voucher", 20, 12, 0.6),
    ("payment_type", "wallet", 20, 3, 0.15),
    ("payment_type", "card", 20, 0, 0.0),
]
TOP_MERCHANTS = [
    (1, 11, 20, 0.6, 15 / 64),
    (2, 12, 20, 0.15, 15 / 64),
    (3, 10, 20, 0.0, 15 / 64),
]


def expected_noise_row(merchant_id, disputed_count, verdict):
    expected = 20 * 15 / 64
    z_score = (disputed_count - expected) / math.sqrt(expected * 49 / 64)
    return merchant_id, 20, disputed_count, expected, z_score, verdict


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (audits.yearly_order_counts, YEARS),
        (audits.segment_dispute_rates, SEGMENTS),
        (audits.top_dispute_merchants, TOP_MERCHANTS),
    ],
)
def test_rows_are_returned_in_expected_order(spark, worked, job, expected):
    assert as_tuples(job(spark, worked)) == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            audits.merchant_rate_noise_test,
            [
                expected_noise_row(10, 0, "low"),
                expected_noise_row(11, 12, "high"),
                expected_noise_row(12, 3, "chance"),
            ],
        ),
        (
            audits.label_definition_comparison,
            [
                ("joined_rows", 65, 16, 16 / 65),
                ("transaction_flag", 64, 15, 15 / 64),
                ("order_flag", 3, 2, 2 / 3),
                ("distinct_ids", 64, 16, 0.25),
            ],
        ),
        (
            audits.repeated_key_report,
            [
                ("payment_disputes.dispute_id", 20, 2, 1, 1),
                ("payment_disputes.dispute_id", 41, 2, 1, 2),
                ("payment_disputes.transaction_id", 20, 2, 1, 1),
            ],
        ),
        (
            audits.broken_link_report,
            [
                *(
                    ("transaction_without_order", txn_id, 3, None)
                    for txn_id in range(60, 64)
                ),
                ("dispute_order_mismatch", 42, 1, 41),
                ("dispute_without_order", 99, None, 99),
                ("dispute_without_transaction", 99, None, 99),
            ],
        ),
        (
            ingest.infer_csv_schemas,
            [
                ("a/orders.csv", 0, "whole", "bigint", 2, 0),
                ("a/orders.csv", 1, "gap", "double", 1, 1),
                ("a/orders.csv", 2, "text", "string", 2, 0),
            ],
        ),
        (
            evaluation.threshold_curve,
            [
                ("A", 1, 0.9, 1, 0, 1.0, 0.5, 0.0),
                ("A", 2, 0.6, 1, 2, 1 / 3, 0.5, 2 / 3),
                ("A", 3, 0.4, 2, 2, 0.5, 1.0, 2 / 3),
                ("A", 4, 0.1, 2, 3, 0.4, 1.0, 1.0),
            ],
        ),
        (
            evaluation.cost_based_cutoff,
            [("A", cost, 0.4, 4, 2, 0, 2) for cost in (5, 10, 20)],
        ),
        (
            audit_trail.per_class_metrics,
            [
                ("undisputed", 1 / 2, 1 / 3, 0.4, 3, 0.4),
                ("disputed", 1 / 3, 1 / 2, 0.4, 2, 0.4),
                ("macro", 5 / 12, 5 / 12, 0.4, 5, 0.4),
                ("weighted", 13 / 30, 0.4, 0.4, 5, 0.4),
            ],
        ),
    ],
)
def test_results_match_hand_computed_values(spark, worked, job, expected):
    assert_same_rows(job(spark, worked), expected)


def test_label_audit_and_join_save_reports(spark, worked, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    audits.audit_dispute_target(spark, worked, workspace)
    reports = {"years": YEARS, "segments": SEGMENTS, "top_merchants": TOP_MERCHANTS}
    for name, expected in reports.items():
        assert_same_rows(workspace.report(audits.TARGET_AUDIT, name), expected)
    datasets.build_joined_dataset(spark, worked, workspace)
    sizes = [(TRANSACTIONS.name, 64, 7), (ORDERS.name, 3, 15), (DISPUTES.name, 17, 9)]
    assert_same_rows(workspace.report("joined", "sizes"), [*sizes, ("joined", 65, 28)])


def test_medians_and_scaling_stats_are_saved(spark, worked, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    features.impute_model_features(spark, worked, workspace)
    medians = dict(workspace.load("medians").collect())
    assert (len(medians), medians["payment_value"], medians["payment_total"]) == (
        10,
        31.0,
        None,
    )
    features.scale_features(spark, worked, workspace, train_before="2024-06-01")
    values = [20, *range(20, 60)]
    expected = [
        ("payment_value", 31.0, statistics.fmean(values), statistics.pstdev(values))
    ]
    assert_same_rows(
        workspace.load("scales").where("feature = 'payment_value'"), expected
    )


def test_merchant_history_saves_preview_and_profile(spark, tiny, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    history_pdf = history.build_merchant_history(spark, tiny, workspace).toPandas()
    preview_pdf = workspace.report("merchant_history", "first_rows").toPandas()
    assert list(preview_pdf.order_id) == list(history_pdf.order_id.nsmallest(10))
    expected = [(name, *history_pdf[name].describe()) for name in MERCHANT_FEATURES]
    assert_same_rows(
        workspace.report("merchant_history", "profile").drop("null_count"), expected
    )
