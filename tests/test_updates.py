"""Saved tables stay correct across repeated, out-of-order, interrupted and incremental batches."""

import pyarrow.compute as pc
import pytest

from riskframe.errors import OutputError
from riskframe.incremental.labels import LabelStore
from riskframe.plans import updates
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import DISPUTES, ORDER_UPDATES, ORDERS, TRANSACTIONS
from riskframe.sources.workspace import Workspace
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_files_recursive,
    split_table,
    append_table_file,
    run_reference_sql,
    stopped_before_finishing,
    read_arrow_table,
)


@pytest.mark.parametrize(
    ("job", "stop_at"),
    [
        (updates.upsert_order_updates, "current_orders/.*_changes/version-0+2"),
        (updates.merge_late_disputes, "payment_labels/.*_changes/version-0+2"),
        (updates.refresh_customer_history, "_changes"),
        (updates.refresh_merchant_history, "merchant_history/.*_changes"),
    ],
)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, odd, tmp_path, job, stop_at
):
    with stopped_before_finishing(stop_at):
        job(spark, odd, str(tmp_path))
    assert_matches_reference_sql(job(spark, odd, str(tmp_path)), job.__name__, odd)
    files_before = list_files_recursive(tmp_path)
    assert_matches_reference_sql(job(spark, odd, str(tmp_path)), job.__name__, odd)
    assert list_files_recursive(tmp_path) == files_before


def run_on_shuffled_updates(spark, source_dir, work_dir, job):
    for index, part in enumerate(
        split_table(read_arrow_table(source_dir, ORDER_UPDATES), 2)
    ):
        append_table_file(work_dir, f"updates_{index}", part)
        inputs = Inputs(
            spark,
            source_dir,
            {ORDER_UPDATES.name: f"{work_dir}/updates_{index}.parquet"},
        )
        result = job(spark, inputs, str(work_dir))
    return result


def test_customer_history_is_independent_of_update_batching(spark, odd, tmp_path):
    refreshed = run_on_shuffled_updates(
        spark, odd, tmp_path, updates.refresh_customer_history
    )
    expected = run_reference_sql("refresh_customer_history", odd)
    assert_same_rows(refreshed.drop("touched"), expected.drop_columns("touched"))


def test_only_affected_customers_are_rewritten(spark, tiny, tmp_path):
    result = updates.refresh_customer_history(spark, tiny, str(tmp_path))
    (change_path,) = tmp_path.glob("current_customer_history/*/_changes/*")
    rewritten = spark.read.parquet(str(change_path)).filter("customer_id is not null")
    assert rewritten.count() == result.filter("touched").count() < result.count() / 2


def test_merchant_history_merges_late_orders_and_writes_only_changed_rows(
    spark, odd, tmp_path
):
    output = tmp_path / "out"
    for spec in (ORDERS, DISPUTES):
        for index, part in enumerate(split_table(read_arrow_table(odd, spec), 3)):
            append_table_file(tmp_path / str(index), spec.name, part)
    for index, batch in enumerate([None, "second", "third"]):
        source = f"{tmp_path}/{index}"
        result = updates.refresh_merchant_history(
            spark, source, str(output), batch=batch
        )
    history = result.drop("first_load", "first_dispute_count")
    assert_matches_reference_sql(history, "build_merchant_history", odd)

    append_table_file(
        tmp_path / "repeat", ORDERS.name, read_arrow_table(odd, ORDERS).slice(0, 0)
    )
    append_table_file(
        tmp_path / "repeat", DISPUTES.name, read_arrow_table(odd, DISPUTES)
    )
    updates.refresh_merchant_history(
        spark, f"{tmp_path}/repeat", str(output), batch="repeat"
    )
    latest_change_path = max(output.glob("current_merchant_history/*/_changes/*"))
    assert spark.read.parquet(str(latest_change_path)).isEmpty()
    with pytest.raises(OutputError, match="other inputs"):
        updates.refresh_merchant_history(spark, odd, str(output))


def test_label_merge_adds_new_payments_and_quarantines_unmatched_disputes(
    spark, odd, tmp_path
):
    is_new = (pc.field("transaction_id") > 100) & pc.field("transaction_id").is_valid()
    for spec in (TRANSACTIONS, DISPUTES):
        append_table_file(
            tmp_path / "first", spec.name, read_arrow_table(odd, spec).filter(~is_new)
        )
        append_table_file(
            tmp_path / "later", spec.name, read_arrow_table(odd, spec).filter(is_new)
        )
    workspace = Workspace(spark, str(tmp_path / "out"))
    updates.merge_late_disputes(spark, f"{tmp_path}/first", workspace)
    for _ in range(2):
        labels = updates.merge_late_disputes(
            spark, f"{tmp_path}/later", workspace, batch="week/2"
        )
    expected = run_reference_sql("merge_late_disputes", odd)
    assert_same_rows(labels.drop("flipped"), expected.drop_columns("flipped"))
    unmatched_count = (
        len(read_arrow_table(odd, DISPUTES)) - pc.sum(expected["dispute_rows"]).as_py()
    )
    assert LabelStore(workspace).quarantine.read().count() == unmatched_count > 0


def test_quarantined_dispute_is_counted_once_its_payment_arrives(spark, odd, tmp_path):
    is_new = (pc.field("transaction_id") > 100) & pc.field("transaction_id").is_valid()
    payments = read_arrow_table(odd, TRANSACTIONS)
    disputes = read_arrow_table(odd, DISPUTES)
    append_table_file(tmp_path / "first", TRANSACTIONS.name, payments.filter(~is_new))
    append_table_file(tmp_path / "first", DISPUTES.name, disputes)
    append_table_file(tmp_path / "later", TRANSACTIONS.name, payments.filter(is_new))
    append_table_file(tmp_path / "later", DISPUTES.name, disputes.slice(0, 0))
    workspace = Workspace(spark, str(tmp_path / "out"))
    updates.merge_late_disputes(spark, f"{tmp_path}/first", workspace)
    with stopped_before_finishing("quarantine"):
        updates.merge_late_disputes(
            spark, f"{tmp_path}/later", workspace, batch="payments"
        )
    labels = updates.merge_late_disputes(
        spark, f"{tmp_path}/later", workspace, batch="payments"
    )
    expected = run_reference_sql("merge_late_disputes", odd)
    assert_same_rows(labels.drop("flipped"), expected.drop_columns("flipped"))
    unmatched_count = len(disputes) - pc.sum(expected["dispute_rows"]).as_py()
    assert LabelStore(workspace).quarantine.read().count() == unmatched_count
