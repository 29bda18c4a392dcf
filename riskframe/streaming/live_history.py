"""Score incoming payments using customer and merchant history updated by two other streams.

A payment's features are its order's point-in-time history, using only data known before the
purchase. Each micro-batch produces deltas to the events that this history aggregates, and any
payment whose features may have changed is rescored. Decisions therefore always match a single
batch run over all data received so far, regardless of batch boundaries or arrival order.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from riskframe.functions.columns import content_hash, timestamp_ntz_literal
from riskframe.models.risk_model import RiskModel
from riskframe.models.training import train
from riskframe.operators.features import FEATURE_INPUTS
from riskframe.operators.frames import union_all
from riskframe.operators.joins import flag_matches, adaptive_lookup_join
from riskframe.operators.labels import left_join_orders
from riskframe.operators.point_in_time import (
    KNOWN_AT,
    KNOWN_CUSTOMER_FEATURES,
    KNOWN_MERCHANT_FEATURES,
    customer_events,
    merchant_events,
    with_known_history,
)
from riskframe.operators.splits import is_training
from riskframe.plans.training import prepare_training_data
from riskframe.session import run_concurrently, temporary_settings, get_unset_defaults
from riskframe.sources.inputs import Source
from riskframe.sources.schemas import (
    CUTOFF,
    DECISION,
    DELIVERED_AT,
    DISPUTES,
    OPENED_AT,
    ORDERS,
    PURCHASED_AT,
    SCORE,
    TRANSACTIONS,
)
from riskframe.sources.scratch import materialize, create_scratch_folder, scratch_scope
from riskframe.sources.workspace import Output, Workspace
from riskframe.streaming.runner import StreamJob

LIVE_FEATURES = (*KNOWN_CUSTOMER_FEATURES, *KNOWN_MERCHANT_FEATURES)

_LINK = "canonical_order_id"
_HISTORY = "history"
_TRAINED_ON = "training_payments"
_HISTORY_INPUTS = ("order_id", "customer_id", "merchant_id", DELIVERED_AT)
_ORDER_COLUMNS = [
    name for name in ORDERS.columns if name in (*_HISTORY_INPUTS, *FEATURE_INPUTS)
]
_MIN_DATE = "0001-01-01"
# Use zstd because the logs retain every row and event indefinitely.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


class _InputTables(NamedTuple):
    orders: DataFrame
    payments: DataFrame
    disputes: DataFrame

    def digest(self) -> list:
        """Return each table's row count and a checksum that is independent of row order."""

        def compute_digest(df: DataFrame) -> tuple:
            checksum = F.sum(content_hash(df.columns).cast("decimal(20, 0)"))
            return df.agg(count("*"), checksum).first()

        return run_concurrently(
            self.orders.sparkSession, *(partial(compute_digest, df) for df in self)
        )


class _Backlog(NamedTuple):
    """The ``digest`` of a model's training inputs, and their orders with history features."""

    digest: list
    stamped: DataFrame


class LiveScorer:
    """Maintains the current decisions and the input rows and events needed to update them."""

    def __init__(
        self, job: StreamJob, model: RiskModel, backlog: _Backlog | None = None
    ):
        self._spark = job.spark
        self._model = model
        self._backlog = backlog
        self._orders = job.keyed_log("orders", "order_id")
        self._payments = job.keyed_log("payments", _LINK)
        self._disputes = job.keyed_log("disputes", _LINK)
        # A batch touches few customers but most merchants, so merchant events are keyed by time.
        self._customer_events = job.keyed_log("customer_events", "customer_id")
        self._merchant_events = job.keyed_log("merchant_events", KNOWN_AT)
        self._merchant_totals = job.table("merchant_totals", "merchant_id")
        self.decisions = job.table("decisions", _LINK)

    def take(
        self, orders: DataFrame, payments: DataFrame, disputes: DataFrame, batch: int
    ) -> None:
        """Store a micro-batch and upsert the affected decisions. Every step is idempotent."""
        if self.decisions.has_merged(batch):
            return
        incoming = _InputTables(
            *run_concurrently(
                self._spark,
                lambda: self._orders.append(orders, batch),
                lambda: self._payments.append(payments, batch),
                lambda: self._disputes.append(disputes, batch),
            )
        )
        if batch == 0:
            orders, payments, events = (
                incoming.orders,
                incoming.payments,
                self._record(incoming, None, batch),
            )
        else:
            stale_order_ids = self._stale_orders(incoming, batch)
            orders, stale_payments = self._stored(
                lambda: self._orders.rows_for(stale_order_ids, batch + 1),
                lambda: self._payments.rows_for(stale_order_ids, batch + 1),
            )
            payments = stale_payments.unionByName(
                incoming.payments.filter(isnull(_LINK))
            )
            events = self._stored(
                lambda: self._customer_events.rows_for(
                    orders.select("customer_id"), batch + 1
                ),
                lambda: self._merchant_events_for(orders, batch),
            )
        if batch == 0 and self._backlog and self._backlog.digest == incoming.digest():
            enriched_orders = self._backlog.stamped
        else:
            enriched_orders = materialize(_with_live_features(orders, *events))
        joined_df = left_join_orders(
            payments, enriched_orders.drop("customer_id", "merchant_id")
        )
        history = when(isnotnull("order_id"), struct(*LIVE_FEATURES))
        decisions = self._model.decide(
            joined_df.withColumn(_HISTORY, history), _LINK, _HISTORY
        )
        self.decisions.merge(decisions, batch)

    def _stale_orders(self, incoming: _InputTables, batch: int) -> DataFrame:
        """Log the batch's events and return the IDs of the orders it references or affects."""
        order_refs = (df.select(_LINK) for df in (incoming.payments, incoming.disputes))
        batch_order_ids = union_all(
            [incoming.orders.select(col("order_id").alias(_LINK)), *order_refs]
        )
        batch_order_ids = materialize(batch_order_ids.dropna().distinct())
        logs = (self._orders, self._payments, self._disputes)
        previous = _InputTables(
            *self._stored(
                *(partial(log.rows_for, batch_order_ids, batch) for log in logs)
            )
        )
        current = _InputTables(*map(union_all, zip(previous, incoming)))
        customer_deltas, merchant_deltas = self._record(current, previous, batch)
        affected_order_ids = run_concurrently(
            self._spark,
            lambda: self._purchased_after(customer_deltas, "customer_id", batch),
            lambda: self._purchased_after(merchant_deltas, "merchant_id", batch),
        )
        return materialize(
            union_all([batch_order_ids, *affected_order_ids]).dropna().distinct()
        )

    def _stored(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        dfs = run_concurrently(self._spark, *builders)
        return run_concurrently(self._spark, *(partial(materialize, df) for df in dfs))

    def _record(
        self, after: _InputTables, before: _InputTables | None, batch: int
    ) -> list[DataFrame]:
        """Log the customer and merchant event deltas between two snapshots of the same orders."""

        def log_customer_deltas() -> DataFrame:
            previous_events = before and customer_events(before.orders, before.payments)
            deltas = _compute_event_deltas(
                customer_events(after.orders, after.payments),
                previous_events,
                "customer_id",
            )
            return self._customer_events.append(deltas, batch)

        def log_merchant_deltas() -> DataFrame:
            previous_events = before and merchant_events(before.orders, before.disputes)
            deltas = _compute_event_deltas(
                merchant_events(after.orders, after.disputes),
                previous_events,
                "merchant_id",
            )
            logged_deltas = self._merchant_events.append(deltas, batch)
            self._merchant_totals.accumulate(logged_deltas, batch, _merchant_totals)
            return logged_deltas

        return run_concurrently(self._spark, log_customer_deltas, log_merchant_deltas)

    def _purchased_after(
        self, deltas: DataFrame, entity_key: str, batch: int
    ) -> DataFrame:
        """Return the IDs of orders placed after their entity's earliest changed event."""
        earliest_changes = materialize(
            deltas.groupBy(entity_key).agg(F.min(KNOWN_AT).alias("since"))
        )
        if entity_key == "customer_id":
            events = self._customer_events.rows_for(
                earliest_changes.select(entity_key), batch + 1
            )
        else:
            events = self._merchant_events_since(earliest_changes, "since", batch)
        purchases = adaptive_lookup_join(
            events.filter("purchased > 0"), earliest_changes, [entity_key]
        )
        later_purchases = purchases.filter(col(KNOWN_AT) > col("since"))
        return later_purchases.select(col("order_id").alias(_LINK))

    def _merchant_events_since(
        self, df: DataFrame, timestamp_col: str, batch: int
    ) -> DataFrame:
        (earliest,) = df.agg(F.min(timestamp_col).cast("string")).first()
        is_recent = (
            col(KNOWN_AT) >= timestamp_ntz_literal(earliest) if earliest else lit(False)
        )
        return self._merchant_events.read(before=batch + 1).filter(is_recent)

    def _merchant_events_for(self, orders: DataFrame, batch: int) -> DataFrame:
        """Return events since the earliest purchase, plus a per-merchant rollup of prior events."""
        recent_events = self._merchant_events_since(orders, PURCHASED_AT, batch)
        totals = self._merchant_totals.rows_for(orders.select("merchant_id"))
        negated_events = recent_events.withColumns(
            {name: -col(name) for name in ("purchased", "disputed")}
        )
        prior_totals = _merchant_totals(union_all([totals, negated_events]))
        return union_all(
            [
                recent_events,
                prior_totals.withColumn(KNOWN_AT, timestamp_ntz_literal(_MIN_DATE)),
            ]
        )


def _with_live_features(
    orders: DataFrame, customer_events_df: DataFrame, merchant_events_df: DataFrame
) -> DataFrame:
    """Add ``LIVE_FEATURES`` to orders and drop the delivery time, which only the events need."""
    return with_known_history(
        orders.drop(DELIVERED_AT), customer_events_df, merchant_events_df
    )


def _compute_event_deltas(
    after: DataFrame, before: DataFrame | None, entity_key: str
) -> DataFrame:
    """Return the delta events that, added to ``before``, produce the same sums as ``after``."""
    key_cols = [entity_key, "order_id", KNOWN_AT]
    if before is not None:
        value_cols = [name for name in after.columns if name not in key_cols]
        signed_events = after.unionByName(
            before.withColumns({name: -col(name) for name in value_cols})
        )
        sums = (
            F.sum(name).cast(after.schema[name].dataType).alias(name)
            for name in value_cols
        )
        is_changed = reduce(or_, (col(name) != 0 for name in value_cols))
        after = signed_events.groupBy(*key_cols).agg(*sums).filter(is_changed)
    return after.filter(isnotnull(entity_key))


def _merchant_totals(events: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("purchased", "disputed"))
    return events.groupBy("merchant_id").agg(*sums)


def _train_on_backlog(
    job: StreamJob, workspace: Workspace, scratch_dir: str
) -> _Backlog:
    """Train the production model with ``LIVE_FEATURES`` added, and save it with its training IDs.

    The enriched orders are materialized in ``scratch_dir`` for reuse, since the first micro-batch
    usually contains the same rows.
    """
    transactions, orders, disputes = job.inputs.raw_tables()
    orders = orders.select(_ORDER_COLUMNS)
    transactions = transactions.select(TRANSACTIONS.columns)
    events = customer_events(orders, transactions), merchant_events(orders, disputes)
    enriched_orders = materialize(_with_live_features(orders, *events), scratch_dir)
    joined_df, encoding = prepare_training_data(transactions, enriched_orders, disputes)
    training = train(encoding.index(joined_df), encoding)
    workspace.save(
        _TRAINED_ON, training.rows.filter(is_training()).select("transaction_id")
    )
    training.freeze(model_id=1).save(job.spark, workspace.location("model"))
    input_tables = _InputTables(orders, transactions, disputes.select(_LINK, OPENED_AT))
    return _Backlog(input_tables.digest(), enriched_orders)


def stream_score_with_live_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    model: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Score incoming payments using history features updated by the order and dispute streams.

    Payments are scored immediately, then rescored if their order or an earlier event arrives late.
    History features are returned unimputed, with nulls where the model used a median.

    If no ``model`` is given, the first run trains one on the backlog and saves it for later runs.
    ``in_sample`` then flags the payment IDs in its training set.
    """
    job = StreamJob.of(
        "live_scoring", spark, source, output, files_per_batch, poll_seconds
    )
    workspace = Workspace(spark, job.folder)
    backlog = None
    with temporary_settings(
        spark, get_unset_defaults(spark, _COMPRESSION_SETTINGS)
    ), scratch_scope(spark):
        if not model and workspace.versions("model").latest() is None:
            job_scratch_dir = create_scratch_folder(spark)
            with scratch_scope(spark):
                backlog = _train_on_backlog(job, workspace, job_scratch_dir)
        scorer = LiveScorer(
            job, RiskModel.load(spark, model or workspace.location("model")), backlog
        )
        job.run(
            scorer.take,
            job.arrivals(ORDERS, _ORDER_COLUMNS),
            job.arrivals(TRANSACTIONS),
            job.arrivals(DISPUTES, [_LINK, OPENED_AT]),
        )
    decisions = scorer.decisions.read().select(
        "transaction_id",
        "order_id",
        "model_id",
        f"{_HISTORY}.*",
        SCORE,
        CUTOFF,
        DECISION,
    )
    if model:
        return decisions.withColumn("in_sample", lit(False))
    return flag_matches(decisions, workspace.load(_TRAINED_ON), "in_sample")
