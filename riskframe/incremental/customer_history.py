"""Incremental customer history, recomputed only for customers affected by order updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, struct

from riskframe.incremental.orders import RECENCY, latest_updates, never_updated
from riskframe.operators.history import CUSTOMER_INPUTS, with_customer_history
from riskframe.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    prefilter_by_batch_keys,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Workspace

_TIMELINE_KEY = "timeline"


def _with_timeline_key(orders: DataFrame) -> DataFrame:
    """Add the key that groups rows for recomputation: the customer ID, or the order ID if null."""
    customer_key = concat(lit("customer "), "customer_id")
    order_key = concat(lit("order "), "order_id")
    return orders.select(
        coalesce(customer_key, order_key).alias(_TIMELINE_KEY),
        *CUSTOMER_INPUTS,
        *RECENCY
    )


class CustomerHistoryStore:
    """Stores each order's customer features alongside the order columns they are derived from.

    Keeping both in one table makes a refresh a single atomic merge. ``touched`` flags the rows of
    customers that have been recomputed since the initial load.
    """

    def __init__(self, workspace: Workspace):
        location = workspace.location("current_customer_history")
        self.table = KeyedTable(workspace.spark, location, [_TIMELINE_KEY])

    def load(self, orders: DataFrame, transactions: DataFrame) -> None:
        """Create the history table from the initial orders and transactions."""
        history = with_customer_history(
            _with_timeline_key(never_updated(orders)), transactions
        )
        self.table.create(history.withColumn("touched", lit(False)))

    def merge(self, batch_id: str, updates: DataFrame, transactions: DataFrame) -> None:
        """Apply non-stale updates and recompute history for each order's old and new customer."""
        if self.table.has_merged(batch_id):
            return
        with scratch_scope(self.table.spark):
            incoming = materialize(latest_updates(_with_timeline_key(updates)))
            # Updates lack the order's previous customer, so look it up with a column-pruned scan.
            existing = self.table.read().select("order_id", _TIMELINE_KEY, *RECENCY)
            existing = prefilter_by_batch_keys(
                existing, "order_id", incoming, "order_id"
            )
            existing = materialize(semi_join(existing, incoming.select("order_id")))
            version = struct(*RECENCY)
            applied_versions = existing.dropna(subset=RECENCY).select(
                "order_id", version.alias("applied")
            )
            is_newer = isnull("applied") | (version > col("applied"))
            joined = lookup_join(incoming, applied_versions, ["order_id"])
            upserts = materialize(joined.filter(is_newer).drop("applied"))

            updated_ids = upserts.select("order_id")
            old_keys = semi_join(existing, updated_ids).select(_TIMELINE_KEY)
            affected_keys = materialize(
                old_keys.union(upserts.select(_TIMELINE_KEY)).distinct()
            )
            unchanged_orders = anti_join(
                self.table.rows_for(affected_keys), updated_ids
            )
            orders = materialize(
                unchanged_orders.select(upserts.columns).union(upserts)
            )

            payments = prefilter_by_batch_keys(
                transactions, "canonical_order_id", orders, "order_id"
            )
            history = with_customer_history(orders, payments)
            recomputed = history.withColumn("touched", isnotnull("customer_id"))
            self.table.merge(recomputed, batch_id, removed=affected_keys)
