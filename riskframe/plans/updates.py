"""Jobs that incrementally update a saved table.

The first run on an output folder performs the initial load. Each batch is merged atomically and
exactly once, so an interrupted or repeated run resumes from the first unmerged batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, year

from riskframe.errors import OutputError
from riskframe.functions.columns import timestamp_ntz_literal
from riskframe.incremental.customer_history import CustomerHistoryStore
from riskframe.incremental.labels import LabelStore
from riskframe.incremental.merchant_history import MerchantHistoryStore
from riskframe.incremental.orders import OrderStore
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import (
    CUSTOMER_FEATURES,
    DISPUTES,
    MERCHANT_FEATURES,
    OPENED_AT,
    ORDER_UPDATES,
    ORDERS,
    PURCHASED_AT,
    TRANSACTIONS,
)
from riskframe.sources.workspace import Output, Workspace

FIRST_LOAD_BEFORE = "2025-10-01"

_INCREMENTAL_BATCH_ID = "after-first-load"


def _is_before(timestamp_column: str, cutoff: str) -> Column:
    return isnotnull(timestamp_column) & (
        col(timestamp_column) < timestamp_ntz_literal(cutoff)
    )


def _needs_first_load(table: KeyedTable, lineage: Sequence[str]) -> bool:
    if not table.exists():
        return True
    if table.details().get("made_from") != list(lineage):
        raise OutputError(
            f"{table.location} was loaded from other inputs. Name a batch to merge a source of "
            "only new rows into it, or choose another output folder."
        )
    return False


def upsert_order_updates(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert nightly exports of changed and new orders into the ``current_orders`` table.

    Returns the table with an ``action`` column showing how each row changed since the initial load.
    """
    inputs = Inputs.of(spark, source)
    store = OrderStore(Workspace.of(spark, output))
    if not store.table.exists():
        store.load(inputs.orders())
    store.merge(inputs.read(ORDER_UPDATES))
    return store.table.read().select(*ORDERS.columns, "action", "update_id")


def refresh_customer_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply order updates to ``current_customer_history``, recomputing only affected customers."""
    inputs = Inputs.of(spark, source)
    store = CustomerHistoryStore(Workspace.of(spark, output))
    transactions = inputs.transactions()
    if not store.table.exists():
        store.load(inputs.orders(strict=True), transactions)
    (batch,) = inputs.signatures(ORDER_UPDATES)
    store.merge(batch, inputs.read(ORDER_UPDATES, [PURCHASED_AT]), transactions)
    return store.table.read().select(
        "order_id", "customer_id", *CUSTOMER_FEATURES, "touched"
    )


def refresh_merchant_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    first_load_before: str = FIRST_LOAD_BEFORE,
    batch: str | None = None,
) -> DataFrame:
    """Update ``current_merchant_history`` with new orders and late-arriving disputes.

    The initial load covers orders and disputes before ``first_load_before``; the rest are merged
    incrementally. With ``batch``, the source must contain only new rows, merged under that id.
    """
    inputs = Inputs.of(spark, source)
    store = MerchantHistoryStore(Workspace.of(spark, output))
    orders = inputs.orders(strict=True)
    disputes = inputs.disputes()
    if batch:
        store.merge(batch, orders, disputes)
    else:
        lineage = [*inputs.signatures(ORDERS, DISPUTES), first_load_before]
        is_initial_order = _is_before(PURCHASED_AT, first_load_before)
        is_initial_dispute = _is_before(OPENED_AT, first_load_before)
        if _needs_first_load(store.table, lineage):
            initial_dfs = orders.filter(is_initial_order), disputes.filter(
                is_initial_dispute
            )
            store.load(*initial_dfs, made_from=lineage)
        incremental_dfs = orders.filter(~is_initial_order), disputes.filter(
            ~is_initial_dispute
        )
        store.merge(_INCREMENTAL_BATCH_ID, *incremental_dfs)
    history = store.table.read()
    return history.select(
        "order_id", *MERCHANT_FEATURES, "first_load", "first_dispute_count"
    )


def merge_late_disputes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    first_load_before: str = FIRST_LOAD_BEFORE,
    batch: str | None = None,
) -> DataFrame:
    """Merge late-arriving disputes into ``payment_labels``, keeping one label per payment.

    The initial load covers disputes before ``first_load_before``; the rest are merged by
    quarter. With ``batch``, the source must contain only new rows, merged under that id.
    """
    inputs = Inputs.of(spark, source)
    store = LabelStore(Workspace.of(spark, output))
    disputes = inputs.disputes()
    if batch:
        store.merge(
            batch,
            disputes,
            inputs.transactions() if inputs.find(TRANSACTIONS) else None,
        )
        return store.table.read()

    lineage = [*inputs.signatures(TRANSACTIONS, DISPUTES), first_load_before]
    is_initial_dispute = _is_before(OPENED_AT, first_load_before)
    if _needs_first_load(store.table, lineage):
        store.load(
            inputs.transactions(),
            disputes.filter(is_initial_dispute),
            made_from=lineage,
        )
    late_disputes = disputes.filter(~is_initial_dispute)
    year_quarter = concat(year(OPENED_AT), lit("-Q"), F.quarter(OPENED_AT))
    batch_key = coalesce(year_quarter, lit("undated"))
    for (quarter,) in sorted(late_disputes.select(batch_key).distinct().collect()):
        store.merge(
            f"{_INCREMENTAL_BATCH_ID}-{quarter}",
            late_disputes.filter(batch_key == quarter),
        )
    return store.table.read()
