"""Tests for labels and customer and merchant history, using hand-computed expected values."""

from datetime import datetime

import pytest
from riskframe.operators import history, integrity, labels, timing
from riskframe.sources.schemas import (
    DELIVERED_AT,
    DISPUTES,
    LABEL,
    OPENED_AT,
    ORDERS,
    PURCHASED_AT,
    TRANSACTIONS,
)
from tests.support import assert_same_rows, make_df


def table(spark, spec, columns, rows):
    return make_df(spark, spec, [dict(zip(columns, row)) for row in rows])


@pytest.fixture(scope="module")
def orders(spark):
    columns = ["order_id", "customer_id", "merchant_id", PURCHASED_AT, "order_status"]
    return table(
        spark,
        ORDERS,
        [*columns, "delivery_delay_days", DELIVERED_AT],
        [
            (
                1,
                7,
                9,
                datetime(2024, 1, 1),
                "delivered",
                -2.0,
                datetime(2024, 1, 3, 12),
            ),
            (
                3,
                7,
                9,
                datetime(2024, 1, 3, 12),
                "delivered",
                5.0,
                datetime(2024, 1, 25),
            ),
            (2, 7, 9, datetime(2024, 1, 3, 12), "canceled", None, None),
            (4, 7, 9, datetime(2024, 2, 2, 12), "delivered", 0.0, None),
            (5, None, None, datetime(2024, 3, 1), "delivered", 1.0, None),
        ],
    )


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [(1, 1, 60.0), (2, 1, 40.0), (3, 2, 50.0), (4, 4, 30.0), (5, 99, 1.0)]
    columns = ["transaction_id", "canonical_order_id", "payment_value"]
    return table(spark, TRANSACTIONS, columns, rows)


@pytest.fixture(scope="module")
def disputes(spark):
    rows = [(1, 1, 1, datetime(2024, 1, 20)), (None, 1, 1, None), (3, 77, None, None)]
    columns = ["dispute_id", "transaction_id", "canonical_order_id", OPENED_AT]
    return table(spark, DISPUTES, columns, rows)


def test_join_fans_out_per_dispute_but_flagging_does_not(
    transactions, orders, disputes
):
    columns = ["transaction_id", "order_id", LABEL]
    unique_rows = [(1, 1, 1), (2, 1, 0), (3, 2, 0), (4, 4, 0), (5, None, 0)]
    joined = labels.join_and_label(transactions, orders, disputes, columns)
    assert_same_rows(joined, [(1, 1, 1), *unique_rows])
    flagged = labels.label_transactions(transactions, orders, disputes)
    assert_same_rows(flagged.select(columns), unique_rows)


def test_class_balance_includes_orphaned_disputes(transactions, orders, disputes):
    summary = integrity.key_summary(transactions, orders, disputes).first()
    assert (summary.disputed_ids, summary.dispute_rate, summary.multi_disputed) == (
        2,
        2 / 5,
        1,
    )


def test_customer_history_breaks_ties_by_id_and_avg_delay_requires_current_delay(
    orders, transactions
):
    assert_same_rows(
        history.customer_history(orders, transactions),
        [
            (1, 0, 0.0, None, 0, None, None, None, None),
            (2, 1, 100.0, 100.0, 0, 0.0, None, 0.0, 2.5),
            (3, 2, 150.0, 75.0, 1, 1 / 2, -1.0, 0.0, 0.0),
            (4, 3, 150.0, 50.0, 1, 1 / 3, 1.0, 1 / 3, 30.0),
            (5, *[None] * 8),
        ],
    )


def test_at_delivery_requires_exact_timestamp_match(spark, orders):
    rows = [(1, datetime(2024, 1, 3, hour)) for hour in (6, 12, 18)] + [
        (2, datetime(2024, 1, 2))
    ]
    disputes = table(spark, DISPUTES, ["canonical_order_id", OPENED_AT], rows)
    timeline = timing.dispute_timeline(disputes, orders)
    assert_same_rows(
        timeline.select(timing.DELIVERY_GAP, "timing"),
        [
            (0.25, "before_delivery"),
            (0.0, "at_delivery"),
            (-0.25, "after_delivery"),
            (None, "unknown"),
        ],
    )
    summary = timing.timing_summary(timeline).first()
    assert (summary.missing_share, summary.at_share, summary.before_purchase) == (
        1 / 4,
        1 / 3,
        1,
    )
