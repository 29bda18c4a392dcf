"""Incremental merchant history, updated for new orders and late-arriving disputes."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from riskframe.functions.columns import indicator, timestamp_ntz_literal, nulls_last
from riskframe.operators.frames import union_all
from riskframe.operators.history import (
    MERCHANT_INPUTS,
    merchant_features,
    with_merchant_history,
)
from riskframe.operators.joins import (
    flag_matches,
    semi_join,
    adaptive_lookup_join,
    prefilter_by_batch_keys,
)
from riskframe.operators.labels import disputed_order_ids
from riskframe.operators.running import running_totals, sum_before
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import LABEL, PURCHASED_AT
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Workspace

_POSITION = "merchant_previous_order_count"
_DISPUTES = "merchant_previous_dispute_count"
_MAX_TIMESTAMP = "9999-12-31 23:59:59.999999"


class MerchantHistoryStore:
    """Stores merchant features for each order row, keyed by merchant and timeline position.

    ``first_load`` flags rows from the initial load, and ``first_dispute_count`` preserves their
    dispute count as of that load.
    """

    def __init__(self, workspace: Workspace):
        spark = workspace.spark
        location = workspace.location("current_merchant_history")
        self.table = KeyedTable(spark, location, ["merchant_id", _POSITION])
        self._disputed = KeyedTable(
            spark, workspace.location("disputed_order_ids"), ["order_id"]
        )

    def load(self, orders: DataFrame, disputes: DataFrame, **details: Any) -> None:
        """Create the history table from the initial orders and disputes."""
        self._disputed.create(disputed_order_ids(disputes).dropna().distinct())
        history = with_merchant_history(orders.select(*MERCHANT_INPUTS), disputes)
        audit_cols = {"first_load": lit(True), "first_dispute_count": col(_DISPUTES)}
        self.table.create(history.withColumns(audit_cols), **details)

    def merge(self, batch_id: str, orders: DataFrame, disputes: DataFrame) -> None:
        """Merge a batch of new orders and disputes, upserting only new or changed rows."""
        if self.table.has_merged(batch_id):
            return
        newly_disputed = disputed_order_ids(disputes).dropna()
        self._disputed.merge(newly_disputed.distinct(), batch_id)
        with scratch_scope(self.table.spark):
            existing = self.table.read()
            timeline = self._open_timelines(
                existing, orders.select(*MERCHANT_INPUTS), newly_disputed
            )
            with_totals = running_totals(
                materialize(timeline),
                ["merchant_id"],
                [col("is_order"), *nulls_last(PURCHASED_AT, "order_id", _POSITION)],
                {
                    "position": sum_before("orders"),
                    "disputes_before": sum_before("disputed"),
                },
            )
            recomputed = array("position", "disputes_before", "disputed")
            is_changed = recomputed != array(_POSITION, _DISPUTES, LABEL)
            upserts = with_totals.filter(col("is_order") & is_changed).withColumns(
                {
                    LABEL: col("disputed").cast("int"),
                    **merchant_features(col("position"), col("disputes_before")),
                }
            )
            self.table.merge(upserts.select(existing.columns), batch_id)

    def _open_timelines(
        self, existing: DataFrame, new_orders: DataFrame, newly_disputed: DataFrame
    ) -> DataFrame:
        """Return each merchant's orders since its earliest change, plus one row of prior totals."""
        sort_time = coalesce(PURCHASED_AT, timestamp_ntz_literal(_MAX_TIMESTAMP))
        candidates = prefilter_by_batch_keys(
            existing, "order_id", newly_disputed, "order_id"
        )
        orders_to_relabel = semi_join(
            candidates.filter(col(LABEL) == 0), newly_disputed
        )
        changes_by_merchant = union_all([new_orders, orders_to_relabel]).groupBy(
            "merchant_id"
        )
        cutoffs = materialize(changes_by_merchant.agg(F.min(sort_time).alias("since")))
        affected = adaptive_lookup_join(
            self.table.rows_near(cutoffs), cutoffs, ["merchant_id"]
        )

        prior_totals = (
            affected.filter(sort_time < col("since"))
            .groupBy("merchant_id", lit(False).alias("is_order"))
            .agg(count("*").alias("orders"), F.sum(LABEL).alias("disputed"))
        )
        stale_orders = affected.filter(sort_time >= col("since")).drop("since")
        new_orders = new_orders.withColumn("first_load", lit(False))
        orders_to_recompute = materialize(union_all([stale_orders, new_orders]))
        disputed_ids = self._disputed.rows_for(orders_to_recompute.select("order_id"))
        flagged = flag_matches(orders_to_recompute, disputed_ids, "disputed")
        counts = {"orders": lit(1), "disputed": indicator(col("disputed"))}
        return union_all(
            [prior_totals, flagged.withColumns({"is_order": lit(True), **counts})]
        )
