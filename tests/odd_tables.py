"""Small tables combining many data quality edge cases. All rows and text are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources import schemas
from tests.support import arrow_table, write_table

NAN = math.nan

# In the test session time zone, one timestamp falls in a DST gap and another in a DST overlap.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 7, 1),
    datetime(2025, 10, 1),
    datetime(2026, 2, 1, 12),
]

EXPORTS = {
    "a/transactions.csv": [
        "transaction_id,canonical_order_id,payment_type,payment_value,payment_type,order_id",
        "1,10,wallet,9.5,second,not a number",
        '2,"10","NA",-1.5E+3,,',
        '3,11,"a ""b"", c",.5,,',
        "4,,None, 1,,",
        "5,12,back\\slash ,1e2,,",
        "1234567890123456789,1,x,1,,",
        "transaction_id,canonical_order_id,payment_type,payment_value,payment_type,order_id",
        '6,10,"cut off',
        '7,10,in"side,1,,',
        '8,10,"after"wards,1,,',
        "9,10,bare\nbreak,1,,",
        '10,"10\n",x,1,,',
        "11,10,x,1,,,",
        "",
    ],
    "b/transactions.csv": ["transaction_id,payment_type", "1,wallet", '"broken'],
    "c/transactions.csv": ['transaction_id,"canonical_order_id', "1,2"],
    "a/orders.csv": [
        '"order_purchase_timestamp","order_id","Order_Status","z","z"',
        "2024-03-10 02:30:00,10,x,,",
        "2024-02-29T23:59:59,10,x,,",
        "2023-02-29,11,x,,",
        "0000-01-01,12,x,,",
        "0001-01-01,13,x,,",
        "2024-01-01 24:00:00,14,x,,",
        "2024-01-01 10:00:00.5,15,x,,",
        "#N/A N/A,,x,,",
        *(f"2024-05-01,{100 + index},x,," for index in range(30)),
    ],
    "b/orders.csv": ["order_id,order_status"],
    "c/orders.csv": [None, "1,delivered"],
    "d/orders.csv": ["order_id", "", "7"],
    "a/disputes.csv": [
        "claim_text,transaction_id,canonical_order_id,dispute_id",
        '"Größe, ""24"" 😞\r\nzweite Zeile",1,10,',
        '"' + 'very long, ""quoted"" ' * 2_000 + '",1,10,5',
        '"""",2,,6',
    ],
    "orders.csv": ["order_id", "1"],
    "a/notes.csv": ["a,b,c,", "1,1,x,", "2,NA,3,"],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)

    def one_of(*values: object) -> object:
        return rng.choice(values)

    def skewed_id(count: int) -> int | None:
        return one_of(1, 1, 1, None, *rng.choices(range(count), k=5))

    def random_timestamp() -> datetime | None:
        offset = timedelta(hours=one_of(0, 0, rng.randrange(-3_000, 3_000)))
        return one_of(None, *(timestamp + offset for timestamp in TIMES))

    def random_amount() -> float | None:
        amounts = (rng.randrange(999) / 4 for _ in range(4))
        return one_of(None, NAN, 0.0, -0.0, -4.0, 16.0, *amounts)

    def make_order(order_id: int | None) -> dict:
        return {
            "order_id": order_id,
            "customer_id": skewed_id(30),
            "merchant_id": skewed_id(6),
            "order_status": one_of(
                None, "delivered", "canceled", "Canceled", "nan", "😞", "ﬁ"
            ),
            "order_channel": one_of(None, "web", "web ", "WEB", "", "a.b`c", "télé"),
            "derived_delivery_state": one_of("late", "on_time"),
            schemas.PURCHASED_AT: random_timestamp(),
            schemas.DELIVERED_AT: random_timestamp(),
            "delivery_delay_days": one_of(None, NAN, -3.0, 0.0, 2.5),
            "purchase_to_delivery_days": one_of(None, 0.1),
            "payment_total": random_amount(),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, 8) + [rows[-1]] * 40

    orders = add_duplicates(
        [make_order(key) for key in [*range(100), *[2] * 9, 3, None, None]]
    )
    transactions = add_duplicates(
        [
            {
                "transaction_id": transaction_id,
                "canonical_order_id": 2 if transaction_id == 5 else skewed_id(110),
                "payment_type": one_of(
                    None, "wallet", "voucher", "Voucher", "nan", "it's"
                ),
                "payment_installments": one_of(None, 0, 1, 12),
                "payment_value": random_amount(),
                "authorization_status": one_of(None, "authorized"),
                "transaction_status": one_of("settled", "failed"),
            }
            for transaction_id in [None, None, 3, 4, *range(150)]
        ]
    )
    disputes = add_duplicates(
        [
            {
                "dispute_id": one_of(None, 0, index, index, index),
                "transaction_id": skewed_id(170),
                "canonical_order_id": skewed_id(110),
                "dispute_amount": random_amount(),
                "dispute_status": one_of(None, "won", "lost", "Lost"),
                schemas.OPENED_AT: random_timestamp(),
                "claim_text": one_of(None, "", "never came", "never came "),
            }
            for index in range(90)
        ]
    )
    updates = add_duplicates(
        [
            {
                "update_id": update_id,
                "exported_at": datetime(2026, 7, one_of(1, 2, 3), one_of(2, 23)),
                **make_order(one_of(2, 3, *(skewed_id(120) for _ in range(8)))),
            }
            for update_id in rng.sample(range(1_000), 70)
        ]
    )

    def random_score() -> float:
        return one_of(
            0.0, 0.5, 0.5, math.nextafter(0.5, 1), 1.0, rng.random(), rng.random()
        )

    predictions_by_model = {
        "A": [(one_of(0, 0, 1), random_score()) for _ in range(121)],
        "a": [(one_of(0, 1), 0.25) for _ in range(40)],
        "no disputes": [(0, random_score()) for _ in range(11)],
        "only disputes": [(1, random_score()) for _ in range(3)],
        "single": [(0, 0.7)],
    }
    holdout = [
        {
            "case_id": case_id,
            "model_name": name,
            "merchant_id": skewed_id(9),
            "actual_disputed": label,
            "risk_score": score,
        }
        for name, predictions in predictions_by_model.items()
        for case_id, (label, score) in enumerate(predictions)
    ]
    cases = [
        {
            "case_id": case_id,
            **{
                name: rng.randrange(-8, 99) / 4
                for name in schemas.MODEL_NUMERIC_FEATURES
            },
            "risk_score": random_score(),
            "actual_disputed": one_of(0, 0, 1),
            "decision": one_of("resolve", "resolve", "escalate", "Escalate"),
        }
        for case_id in rng.sample(range(-50, 900), 230)
    ]
    one_hot_columns = {
        "payment_type_wallet": [one_of(True, False) for _ in cases],
        "payment_type_nan": [False for _ in cases],
        "order_status_odd.name": [case["actual_disputed"] == 0 for case in cases],
    }
    decision_trail = arrow_table(schemas.DECISION_TRAIL, cases)
    for name, values in one_hot_columns.items():
        decision_trail = decision_trail.append_column(name, pa.array(values))

    one_hot_terms = [
        *(f"payment_type_{value}" for value in ("Voucher", "voucher", "nan")),
        "unknown_flag",
        *(f"order_channel_{value}" for value in ("", "web ", "a.b`c")),
        "amount_bucket_low",
    ]
    terms = [
        {
            "model_id": model_id,
            "feature": name,
            "coefficient": (
                one_of(0.25, 0.25, -0.5)
                if name in one_hot_terms
                else one_of(1, -1) / 256
            ),
            "fill_value": 16.0,
        }
        for model_id in (9, 2)
        for name in (*schemas.MODEL_NUMERIC_FEATURES, *one_hot_terms)
    ]
    model_params = {
        "intercept": -0.125,
        "review_cutoff": 0.45,
        "low_edge": 16.0,
        "high_edge": 100.0,
    }
    records = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, texts in EXPORTS.items()
        for record_no, text in enumerate(texts)
        if text is not None
    ]

    for spec, rows in [
        (schemas.ORDERS, orders),
        (schemas.TRANSACTIONS, transactions),
        (schemas.DISPUTES, disputes),
        (schemas.ORDER_UPDATES, updates),
        (schemas.HOLDOUT_SCORES, holdout),
        (schemas.MODEL_TERMS, terms),
        (
            schemas.RISK_MODELS,
            [{"model_id": model_id, **model_params} for model_id in (9, 2)],
        ),
        (schemas.EXPORT_RECORDS, records),
    ]:
        write_table(folder, spec, rng.sample(rows, len(rows)), files=3)
    pq.write_table(decision_trail, folder / "decision_trail.parquet")
