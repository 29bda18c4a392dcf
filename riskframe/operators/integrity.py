"""Duplicate key and referential integrity checks for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from riskframe.functions.columns import content_hash, null_to_zero
from riskframe.operators.frames import count_rows, concat_summary_columns, union_all
from riskframe.operators.joins import anti_join, flag_matches
from riskframe.sources.schemas import DISPUTES, ORDERS, TRANSACTIONS


def key_summary(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return one row with class balance (by distinct disputed ids) and duplicates per table."""
    row_count = col("rows")
    duplicate_count = null_to_zero(F.sum(row_count - 1))
    counts = concat_summary_columns(
        count_rows(transactions, "rows", ["transaction_id"]).agg(
            null_to_zero(F.sum(row_count)).alias("transaction_rows"),
            duplicate_count.alias("surplus_transactions"),
        ),
        count_rows(orders, "rows", ["order_id"]).agg(
            duplicate_count.alias("surplus_orders")
        ),
        count_rows(disputes, "rows", ["dispute_id"]).agg(
            duplicate_count.alias("surplus_disputes")
        ),
        count_rows(
            disputes.dropna(subset="transaction_id"), "rows", ["transaction_id"]
        ).agg(
            count("*").alias("disputed_ids"),
            count_if(row_count > 1).alias("multi_disputed"),
        ),
    )
    return counts.select(
        "transaction_rows",
        "disputed_ids",
        try_divide("disputed_ids", "transaction_rows").alias("dispute_rate"),
        "surplus_transactions",
        "surplus_orders",
        "surplus_disputes",
        "multi_disputed",
    )


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` value with its number of distinct row ``versions``.

    Rows are compared by a 128-bit hash to avoid shuffling long strings.
    """
    hashes = [content_hash(df.columns, seed).alias(f"hash_{seed}") for seed in (1, 2)]
    version_counts = count_rows(df, "copies", [col(key).alias("key_value"), *hashes])
    key_counts = version_counts.groupBy("key_value").agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - 1).alias("surplus_rows"),
        count("*").alias("versions"),
    )
    return key_counts.filter(col("row_count") > 1)


def find_duplicate_keys(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Find duplicate ids (including null) in each table, and payments with multiple disputes."""
    checks = [
        (TRANSACTIONS, transactions, "transaction_id"),
        (ORDERS, orders, "order_id"),
        (DISPUTES, disputes, "dispute_id"),
        (DISPUTES, disputes.filter(isnotnull("transaction_id")), "transaction_id"),
    ]
    return union_all(
        find_duplicate_values(df, key).select(
            lit(f"{spec.name}.{key}").alias("key_name"), "*"
        )
        for spec, df, key in checks
    )


def find_referential_violations(
    transactions: DataFrame, orders: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return one row per foreign key violation (``problem``) in each payment or dispute row."""
    order_ids = orders.select(col("order_id").alias("canonical_order_id"))
    payment_keys = transactions.select("transaction_id", "canonical_order_id")
    orphan_payments = anti_join(payment_keys, order_ids)

    dispute_keys = disputes.select(*payment_keys.columns, "dispute_id")
    parent_keys_by_flag = {
        "has_order": order_ids,
        "has_payment": payment_keys.select("transaction_id"),
        "has_same_order": payment_keys,
    }
    for flag_col, parent_keys in parent_keys_by_flag.items():
        dispute_keys = flag_matches(
            dispute_keys, parent_keys, flag_col, stand_in=disputes
        )
    has_order, has_payment, has_same_order = map(col, parent_keys_by_flag)
    has_order_mismatch = has_payment & isnotnull("canonical_order_id") & ~has_same_order
    problems = array(
        when(~has_order, "dispute_without_order"),
        when(~has_payment, "dispute_without_transaction"),
        when(has_order_mismatch, "dispute_order_mismatch"),
    )
    dispute_checks = dispute_keys.select(
        explode(problems).alias("problem"), *payment_keys.columns, "dispute_id"
    )
    payment_violations = orphan_payments.select(
        lit("transaction_without_order").alias("problem"), "*"
    )
    return union_all([payment_violations, dispute_checks.filter(isnotnull("problem"))])
