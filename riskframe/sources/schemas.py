"""Table schemas and column groups shared across jobs."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()

LABEL = "is_disputed"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
OPENED_AT = "dispute_opened_at"
SCORE = "risk_score"
ACTUAL = "actual_disputed"
DECISION = "decision"
CUTOFF = "cutoff"
MODEL_NAME = "model_name"

# Provenance columns added during ingestion to identify each row's source.
RECORD_KEY = ("file_name", "record_no")
MICRO_BATCH = "micro_batch"
PROVENANCE = (*RECORD_KEY, MICRO_BATCH)

ROW_IDS = ("transaction_id", "order_id", "dispute_id")
ENTITY_IDS = (*ROW_IDS, "canonical_order_id", "customer_id", "merchant_id")
DISPUTE_FIELDS = ("dispute_type", "dispute_reason", "dispute_amount", "dispute_status")
RAW_NUMERIC_FEATURES = (
    "payment_value",
    "payment_total",
    "payment_installments",
    "payment_count",
    "delivery_delay_days",
    "purchase_to_delivery_days",
)
DERIVED_NUMERIC_FEATURES = (
    "total_to_value_ratio",
    "is_delayed",
    "purchase_hour",
    "purchase_dow",
)
MODEL_NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + DERIVED_NUMERIC_FEATURES
CATEGORICAL_FEATURES = (
    "payment_type",
    "authorization_status",
    "transaction_status",
    "order_status",
    "order_channel",
    "derived_delivery_state",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared column types and required columns."""

    name: str
    types: dict[str, DataType]
    required: tuple[str, ...]
    export_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def with_text_ids(self) -> "TableSpec":
        """Return a copy with string entity id columns, for providers that use non-numeric ids."""
        types = {
            name: STRING if name in ENTITY_IDS else dtype
            for name, dtype in self.types.items()
        }
        return replace(self, types=types)


TRANSACTIONS = TableSpec(
    "payment_transactions",
    {
        "transaction_id": BIGINT,
        "canonical_order_id": BIGINT,
        "payment_type": STRING,
        "payment_installments": BIGINT,
        "payment_value": DOUBLE,
        "authorization_status": STRING,
        "transaction_status": STRING,
    },
    required=("transaction_id", "canonical_order_id"),
    export_name="transactions",
)

ORDERS = TableSpec(
    "merchant_orders",
    {
        "order_id": BIGINT,
        "customer_id": BIGINT,
        "merchant_id": BIGINT,
        "order_status": STRING,
        "order_channel": STRING,
        "derived_delivery_state": STRING,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
        "delivery_delay_days": DOUBLE,
        "purchase_to_delivery_days": DOUBLE,
        "payment_total": DOUBLE,
        "payment_count": BIGINT,
    },
    required=("order_id",),
    export_name="orders",
)

DISPUTES = TableSpec(
    "payment_disputes",
    {
        "dispute_id": BIGINT,
        "transaction_id": BIGINT,
        "canonical_order_id": BIGINT,
        "dispute_type": STRING,
        "dispute_reason": STRING,
        "dispute_amount": DOUBLE,
        "dispute_status": STRING,
        "dispute_opened_at": TIMESTAMP,
        "claim_text": STRING,
    },
    required=("transaction_id", "canonical_order_id"),
    export_name="disputes",
)

RAW_TABLES = (TRANSACTIONS, ORDERS, DISPUTES)

ORDER_UPDATES = TableSpec(
    "order_updates",
    {"update_id": BIGINT, "exported_at": TIMESTAMP, **ORDERS.types},
    required=("update_id", "exported_at", *ORDERS.columns),
)

EXPORT_RECORDS = TableSpec(
    "export_records",
    {"file_name": STRING, "record_no": BIGINT, "record_text": STRING},
    required=("file_name", "record_no", "record_text"),
)

JOINED = TableSpec(
    "joined",
    {
        **TRANSACTIONS.types,
        **ORDERS.types,
        **{name: DISPUTES.types[name] for name in ("dispute_id", *DISPUTE_FIELDS)},
        LABEL: INT,
    },
    required=("transaction_id", "order_id", LABEL),
)

CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    {
        "order_id": BIGINT,
        "customer_previous_order_count": BIGINT,
        "customer_previous_total_spend": DOUBLE,
        "customer_previous_avg_order_value": DOUBLE,
        "customer_previous_cancel_count": BIGINT,
        "customer_previous_cancellation_rate": DOUBLE,
        "customer_previous_avg_delivery_delay": DOUBLE,
        "customer_previous_delayed_order_rate": DOUBLE,
        "customer_days_since_previous_order": DOUBLE,
    },
    required=("order_id",),
)

MERCHANT_HISTORY = TableSpec(
    "merchant_history",
    {
        "order_id": BIGINT,
        "merchant_previous_order_count": BIGINT,
        "merchant_previous_dispute_count": BIGINT,
        "merchant_previous_dispute_rate": DOUBLE,
    },
    required=("order_id",),
)

CUSTOMER_FEATURES = tuple(CUSTOMER_HISTORY.columns[1:])
MERCHANT_FEATURES = tuple(MERCHANT_HISTORY.columns[1:])
ALL_NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + CUSTOMER_FEATURES + MERCHANT_FEATURES

DECISION_TRAIL = TableSpec(
    "decision_trail",
    {
        "case_id": BIGINT,
        **dict.fromkeys(MODEL_NUMERIC_FEATURES, DOUBLE),
        "risk_score": DOUBLE,
        "actual_disputed": BIGINT,
        "decision": STRING,
    },
    required=("risk_score", "actual_disputed", "decision"),
    export_name="audit_trail",
)

HOLDOUT_SCORES = TableSpec(
    "holdout_scores",
    {
        "case_id": BIGINT,
        "model_name": STRING,
        "merchant_id": BIGINT,
        "actual_disputed": BIGINT,
        "risk_score": DOUBLE,
    },
    required=("case_id", "model_name", "actual_disputed", "risk_score"),
)

RISK_MODELS = TableSpec(
    "risk_models",
    {
        "model_id": BIGINT,
        "intercept": DOUBLE,
        "review_cutoff": DOUBLE,
        "low_edge": DOUBLE,
        "high_edge": DOUBLE,
    },
    required=("model_id", "intercept", "review_cutoff", "low_edge", "high_edge"),
)

MODEL_TERMS = TableSpec(
    "model_terms",
    {
        "model_id": BIGINT,
        "feature": STRING,
        "coefficient": DOUBLE,
        "fill_value": DOUBLE,
    },
    required=("model_id", "feature", "coefficient", "fill_value"),
)
