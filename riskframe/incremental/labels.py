"""Per-payment dispute labels, updated incrementally as disputes arrive weeks later."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, isnull, lit, some, when

from riskframe.functions.columns import indicator, null_to_zero
from riskframe.operators.frames import union_all
from riskframe.operators.joins import anti_join
from riskframe.session import run_concurrently
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import LABEL, OPENED_AT
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Workspace

_KEY = "transaction_id"


def _build_labels(
    payments: DataFrame, disputes: DataFrame, is_first_load: bool
) -> DataFrame:
    """Aggregate disputes and any existing labels in ``payments`` into one label per payment ID."""
    dispute_records = disputes.select(
        _KEY,
        lit(1).alias("dispute_rows"),
        col(OPENED_AT).alias("first_opened_at"),
        lit(not is_first_load).alias("flipped"),
    )
    combined = union_all(
        [payments.withColumn("is_payment", lit(True)), dispute_records]
    )
    dispute_count = null_to_zero(F.sum("dispute_rows"))
    all_disputes_late = every(when(col("dispute_rows") > 0, col("flipped")))
    aggregated = (
        combined.filter(isnotnull(_KEY))
        .groupBy(_KEY)
        .agg(
            indicator(dispute_count > 0).alias(LABEL),
            dispute_count.alias("dispute_rows"),
            F.min("first_opened_at").alias("first_opened_at"),
            all_disputes_late.eqNullSafe(True).alias("flipped"),
            some("is_payment").alias("is_payment"),
        )
    )
    return aggregated.filter("is_payment").drop("is_payment")


def _find_unmatched_disputes(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    reason = when(isnull(_KEY), "no_transaction_id").otherwise("unknown_transaction")
    return anti_join(disputes, payments.select(_KEY)).withColumn("reason", reason)


class LabelStore:
    """Stores one label per payment ID and quarantines disputes with no matching payment.

    ``flipped`` flags payments whose disputes all arrived after the initial load.
    """

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.table = KeyedTable(
            self.spark, workspace.location("payment_labels"), [_KEY]
        )
        self.quarantine = KeyedTable(
            self.spark, workspace.location("quarantine/disputes"), [_KEY]
        )

    def load(
        self, transactions: DataFrame, disputes: DataFrame, **details: Any
    ) -> None:
        """Create the label and quarantine tables from the initial transactions and disputes."""
        payments = transactions.select(_KEY)
        self.quarantine.create(_find_unmatched_disputes(disputes, payments))
        self.table.create(
            _build_labels(payments, disputes, is_first_load=True), **details
        )

    def merge(
        self, batch_id: str, disputes: DataFrame, transactions: DataFrame | None = None
    ) -> None:
        """Merge a batch of new disputes and payments, upserting only the affected labels.

        Quarantined disputes are matched to new payments, and are removed from quarantine only
        after they have been merged into the labels.
        """
        if self.quarantine.has_merged(batch_id):
            return
        new_payments = [transactions.select(_KEY)] if transactions else []
        with scratch_scope(self.spark):
            batch_keys = union_all([disputes.select(_KEY), *new_payments])
            existing_labels, quarantined = run_concurrently(
                self.spark,
                lambda: materialize(self.table.rows_for(batch_keys)),
                lambda: materialize(
                    self.quarantine.rows_for(batch_keys).drop("reason")
                ),
            )
            payments = union_all([existing_labels, *new_payments])
            disputes = union_all([disputes, quarantined])
            self.table.merge(
                _build_labels(payments, disputes, is_first_load=False), batch_id
            )
            self.quarantine.merge(
                _find_unmatched_disputes(disputes, payments),
                batch_id,
                quarantined.select(_KEY),
            )
