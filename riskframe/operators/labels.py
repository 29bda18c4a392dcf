"""Join payments to orders and disputes, and derive the variants of the dispute label.

Ids may be null or duplicated in any table. Null ids never match, and rows are not deduplicated
unless a function states otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from riskframe.functions.columns import indicator, null_to_zero, quoted
from riskframe.operators.frames import count_rows, concat_summary_columns
from riskframe.operators.joins import flag_matches, semi_join, lookup_join, equi_join
from riskframe.operators.skew import find_hot_keys
from riskframe.sources.schemas import DISPUTE_FIELDS, LABEL
from riskframe.sources.tables import present_columns, require_columns

PAIR_COUNTS = ("transaction_count", "disputed_count")
ORDER_MATCHES = "_order_matches"
DISPUTE_MATCHES = "_dispute_matches"


def is_canceled() -> Column:
    """Return 1 if the order status is exactly 'canceled', otherwise 0."""
    return indicator(col("order_status") == "canceled")


def is_delayed() -> Column:
    """Return 1 if the order arrived after its promised date, or 0 if on time or unknown."""
    return indicator(col("delivery_delay_days") > 0)


def left_join_orders(
    df: DataFrame, orders: DataFrame, stand_in: DataFrame | None = None
) -> DataFrame:
    """Left join payments or disputes to every order row matching their ``canonical_order_id``."""
    require_columns(df, ["canonical_order_id"], "The table to link to orders")
    require_columns(orders, ["order_id"], "The order table")
    return equi_join(
        df, orders, "canonical_order_id", "order_id", left_stand_in=stand_in
    )


def join_and_label(
    transactions: DataFrame,
    orders: DataFrame,
    disputes: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Left join payments to disputes and orders, setting ``is_disputed`` to 1 on a dispute match.

    The result has one row per combination of payment, order row and dispute. It includes all
    payment and order columns plus the dispute outcome, or only ``columns`` if given.
    """
    require_columns(transactions, ["transaction_id"], "The transaction table")
    require_columns(disputes, ["transaction_id"], "The dispute table")
    outcome_cols = present_columns(disputes, ["dispute_id", *DISPUTE_FIELDS])
    if columns is not None:
        # Prune unused columns first, because the join strategy is chosen by input size.
        outcome_cols = [name for name in outcome_cols if name in columns]
        orders = orders.drop(*set(orders.columns) - {"order_id", *columns})
    outcomes_df = disputes.select("transaction_id", *outcome_cols, lit(1).alias(LABEL))
    # Join disputes first so that the wide order columns are shuffled only once.
    labelled_df = equi_join(
        transactions, outcomes_df, "transaction_id", "transaction_id"
    )
    joined_df = left_join_orders(
        labelled_df.withColumn(LABEL, null_to_zero(LABEL)), orders, transactions
    )
    all_cols = [*transactions.columns, *orders.columns, *outcome_cols, LABEL]
    return joined_df.select(*map(quoted, columns or all_cols))


def disputed_order_ids(disputes: DataFrame) -> DataFrame:
    """Return the ``order_id`` referenced by each dispute."""
    return disputes.select(col("canonical_order_id").alias("order_id"))


def flag_disputed_transactions(
    transactions: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Add ``is_disputed`` to each payment without duplicating those with multiple disputes."""
    flagged_df = flag_matches(transactions, disputes.select("transaction_id"), LABEL)
    return flagged_df.withColumn(LABEL, col(LABEL).cast("int"))


def flag_disputed_orders(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add ``is_disputed`` to each order row without duplicating those with multiple disputes."""
    flagged_df = flag_matches(orders, disputed_order_ids(disputes), LABEL)
    return flagged_df.withColumn(LABEL, col(LABEL).cast("int"))


def disputed_orders(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the order rows referenced by at least one dispute."""
    return semi_join(orders, disputed_order_ids(disputes))


def label_transactions(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return each payment with its order's merchant and channel, and an ``is_disputed`` flag."""
    payment_cols = [
        "transaction_id",
        "canonical_order_id",
        "payment_type",
        "transaction_status",
    ]
    order_cols = ["order_id", "merchant_id", "order_channel"]
    flagged_df = flag_disputed_transactions(
        transactions.select(*payment_cols), disputes
    )
    return left_join_orders(
        flagged_df, orders.select(*order_cols), transactions
    ).select(*payment_cols, *order_cols, LABEL)


def count_labelled_pairs(
    transactions: DataFrame,
    orders: DataFrame,
    disputes: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``transaction_count`` and ``disputed_count`` for the ``label_transactions`` rows.

    ``group_cols`` lists the payment and order columns to group by. If any order id is a hot key,
    payments are pre-aggregated to avoid many-to-many join fan-out on ids repeated in both tables.
    """

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in PAIR_COUNTS))

    flagged_df = flag_disputed_transactions(transactions, disputes)
    payments = flagged_df.withColumns(dict(zip(PAIR_COUNTS, (lit(1), col(LABEL)))))
    join_key = col("canonical_order_id")
    if find_hot_keys(transactions.filter(join_key.isNotNull()), join_key):
        payments = sum_counts(
            payments, "canonical_order_id", *present_columns(transactions, group_cols)
        )
    order_dimensions = orders.select("order_id", *present_columns(orders, group_cols))
    return sum_counts(
        left_join_orders(payments, order_dimensions, stand_in=transactions), *group_cols
    )


def order_totals(transactions: DataFrame) -> DataFrame:
    """Sum all payments per ``order_id`` as ``order_value``."""
    order_payments = transactions.filter(isnotnull("canonical_order_id"))
    by_order = order_payments.groupBy(col("canonical_order_id").alias("order_id"))
    return by_order.agg(F.sum("payment_value").alias("order_value"))


def with_order_values(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``order_value`` (0 for unpaid orders) and the canceled and delayed flags."""
    return lookup_join(orders, order_totals(transactions), ["order_id"]).withColumns(
        {
            "order_value": null_to_zero("order_value"),
            "is_canceled": is_canceled(),
            "is_delayed": is_delayed(),
        }
    )


def with_match_counts(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Add each payment's ``ORDER_MATCHES`` and ``DISPUTE_MATCHES`` counts, null if unmatched."""
    order_counts = count_rows(
        orders, ORDER_MATCHES, [col("order_id").alias("canonical_order_id")]
    )
    dispute_counts = count_rows(disputes, DISPUTE_MATCHES, ["transaction_id"])
    enriched_df = lookup_join(transactions, dispute_counts, ["transaction_id"])
    return lookup_join(
        enriched_df, order_counts, ["canonical_order_id"], stand_in=transactions
    )


def _join_sizes(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute joined row counts from per-payment match counts, without running the full join."""
    payment_keys = transactions.select("transaction_id", "canonical_order_id")
    fan_out = coalesce(ORDER_MATCHES, lit(1)) * coalesce(DISPUTE_MATCHES, lit(1))
    return with_match_counts(payment_keys, orders, disputes).agg(
        count("*").alias("transaction_rows"),
        count(DISPUTE_MATCHES).alias("disputed_transactions"),
        null_to_zero(F.sum(fan_out)).alias("joined_rows"),
        null_to_zero(F.sum(when(isnotnull(DISPUTE_MATCHES), fan_out))).alias(
            "disputed_rows"
        ),
        null_to_zero(F.sum(when(isnull(ORDER_MATCHES), fan_out))).alias(
            "rows_without_order"
        ),
    )


def join_coverage(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return one row of input and output row counts summarizing join coverage and fan-out."""
    counts = concat_summary_columns(
        _join_sizes(transactions, orders, disputes),
        count_rows(orders, "order_rows"),
        count_rows(disputes, "dispute_rows"),
    )
    return counts.select(
        "transaction_rows",
        "order_rows",
        "dispute_rows",
        "joined_rows",
        "disputed_rows",
        "rows_without_order",
        (col("joined_rows") - col("transaction_rows")).alias("added_rows"),
    )


def compare_label_definitions(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute the dispute rate under each of the four label definitions used by the jobs."""
    counts = concat_summary_columns(
        _join_sizes(transactions, orders, disputes),
        flag_disputed_orders(orders.select("order_id"), disputes).agg(
            count("*").alias("order_rows"),
            null_to_zero(F.sum(LABEL)).alias("disputed_orders"),
        ),
        disputes.agg(count_distinct("transaction_id").alias("disputed_ids")),
    )
    definitions = {
        "joined_rows": ("joined_rows", "disputed_rows"),
        "transaction_flag": ("transaction_rows", "disputed_transactions"),
        "order_flag": ("order_rows", "disputed_orders"),
        "distinct_ids": ("transaction_rows", "disputed_ids"),
    }
    row_structs = [
        struct(
            lit(name).alias("definition"),
            col(population_col).alias("population"),
            col(disputed_col).alias("disputed"),
        )
        for name, (population_col, disputed_col) in definitions.items()
    ]
    return counts.select(inline(array(*row_structs))).withColumn(
        "dispute_rate", try_divide("disputed", "population")
    )
