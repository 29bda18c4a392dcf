"""Tests for reading the supported input formats and writing outputs atomically."""

import csv
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from riskframe.errors import InputError
from riskframe.operators.csv_records import read_lines
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.joins import prefilter_by_batch_keys
from riskframe.plans import audit_trail, audits, datasets, history
from riskframe.session import temporary_settings
from riskframe.sources.inputs import Inputs, read_table
from riskframe.sources.keyed_table import BLOCK_BYTES_SETTING, KeyedTable
from riskframe.sources.schemas import DECISION_TRAIL, ORDERS, PURCHASED_AT, RAW_TABLES
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.tables import write_files
from riskframe.sources.workspace import Workspace
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_files_recursive,
    stopped_before_finishing,
)

# Synthetic CSV exports with deliberate data quality issues.
EXPORTS = {
    "transactions.csv": [
        "transaction_id,canonical_order_id,payment_installments,payment_value,fee",
        "t1,o1,3.0,NaN,0.5",
        "t2,o9,NA,7,",
    ],
    "orders.csv": [
        "order_id,order_purchase_timestamp,order_delivered_customer_date,gift,boxes,note",
        'o1,2024-01-01 13:00:00,2024-01-02,True,2,"a, ""b""\nc"',
        "o2,not a date,null,false,,7",
    ],
    "disputes.csv": [
        "transaction_id,canonical_order_id,dispute_opened_at",
        "t1,o1,2024-01-03",
        "t5,o2,soon",
    ],
}


@pytest.fixture
def exports(spark, tmp_path):
    for name, records in EXPORTS.items():
        (tmp_path / name).write_text("\n".join(records))
    return Inputs(spark, str(tmp_path), text_ids=True)


def test_csv_columns_use_declared_types_or_fall_back_to_inference(spark, exports):
    joined = datasets.build_joined_dataset(spark, exports)
    payment_cols = ["transaction_id", "payment_installments", "payment_value", "fee"]
    assert_same_rows(
        joined.select(
            *payment_cols, PURCHASED_AT, "gift", "boxes", "note", "is_disputed"
        ),
        [
            ("t1", 3, None, 0.5, datetime(2024, 1, 1, 13), True, 2, 'a, "b"\nc', 1),
            ("t2", None, 7.0, None, None, None, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_dispute_target,
        history.build_customer_history,
        history.build_merchant_history,
    ],
)
def test_strict_jobs_raise_on_unparseable_purchase_timestamp(spark, exports, job):
    with pytest.raises(InputError, match="unreadable time 'not a date'"):
        job(spark, exports)


def test_timing_audit_treats_unparseable_timestamps_as_null(spark, exports):
    summary = audits.audit_dispute_timing(spark, exports).first()
    assert (summary.total, summary.both_dates, summary.purchase_gap_count) == (2, 1, 1)


def test_unparseable_number_raises_error_with_column_name(spark, exports):
    with pytest.raises(Exception, match="transaction_id is not a bigint: t1"):
        Inputs(spark, exports.folder).transactions().collect()


def test_errors_list_missing_tables_and_required_columns(spark, exports):
    with pytest.raises(InputError, match="decision_trail is needed"):
        audit_trail.report_business_metrics(spark, exports)
    orders_path = f"{exports.folder}/orders.csv"
    with pytest.raises(InputError, match="risk_score, actual_disputed, decision"):
        audit_trail.report_business_metrics(
            spark, Inputs(spark, None, {"decision_trail": orders_path})
        )
    with pytest.raises(InputError, match="transaction_id, canonical_order_id"):
        Inputs(spark, None, {"payment_transactions": orders_path}).transactions()


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_job_results_match_across_file_formats(spark, tiny, tmp_path, file_format):
    for spec in (*RAW_TABLES, DECISION_TRAIL):
        write_files(
            Inputs(spark, tiny).read(spec),
            str(tmp_path / spec.export_name),
            file_format,
        )
    workspace = Workspace(spark, str(tmp_path / "out"), file_format)
    joined = datasets.build_joined_dataset(spark, str(tmp_path), workspace)
    assert all(name.endswith(file_format) for name in joined.inputFiles())
    assert_matches_reference_sql(joined, "build_joined_dataset", tiny)
    segments = audit_trail.segment_review_metrics(spark, str(tmp_path))
    assert_matches_reference_sql(segments, "segment_review_metrics", tiny)


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    disputes = [(n, n, f'one, "two"\r\n\n{n},3\n') for n in range(300)]
    with (tmp_path / "disputes.csv").open("w", newline="") as file:
        csv.writer(file).writerow(
            ["transaction_id", "canonical_order_id", "claim_text"]
        )
        csv.writer(file).writerows(disputes)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert read_lines(spark.read, str(tmp_path)).rdd.getNumPartitions() > 5
        assert_same_rows(Inputs(spark, str(tmp_path)).disputes(), disputes)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a.csv").write_text("order_id,merchant_id\n1,10\n\n2\n")
    (tmp_path / "orders" / "b.csv").write_text(
        '"a\nnote",merchant_id,order_id\r\n5" box,30,3\r\n'
    )
    orders = Inputs(spark, str(tmp_path)).orders()
    assert orders.columns == ["order_id", "merchant_id", "a\nnote"]
    assert_same_rows(orders, [(1, 10, None), (2, None, None), (3, 30, '5" box')])


def test_csv_export_round_trips_joined_dataset(spark, tiny):
    assert_matches_reference_sql(
        datasets.export_joined_csv(spark, tiny), "build_joined_dataset", tiny
    )


def test_reads_table_from_catalog(spark, tiny):
    Inputs(spark, tiny).orders().createOrReplaceTempView("catalog_orders")
    inputs = Inputs(spark, locations={ORDERS.name: "table:catalog_orders"})
    assert_matches_reference_sql(
        history.merchant_cold_start(spark, inputs), "merchant_cold_start", tiny
    )


def test_catalog_table_signature_depends_on_values_not_partitioning(spark):
    inputs = Inputs(spark, locations={ORDERS.name: "table:repriced_orders"})

    def compute_signature(factor, num_partitions):
        df = spark.range(9, numPartitions=num_partitions)
        orders = df.selectExpr("id as order_id", f"id * {factor}D as payment_total")
        orders.createOrReplaceTempView("repriced_orders")
        return inputs.signatures(ORDERS)

    assert compute_signature(1, 1) == compute_signature(1, 3) != compute_signature(2, 3)


def test_table_overwrite_is_atomic(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.save("numbers", spark.range(3))
    initial_files = list_files_recursive(tmp_path)
    with stopped_before_finishing("numbers"):
        workspace.save("numbers", spark.range(5))
    assert workspace.load("numbers").count() == 3
    workspace.save("numbers", spark.range(7))
    assert read_table(spark, workspace.location("numbers")).count() == 7
    assert initial_files <= list_files_recursive(tmp_path)


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "key int, age int, text string")

    table = KeyedTable(spark, str(tmp_path), ["key"], ["age"], max_batches=2)
    table.create(
        make_df(
            (1, None, "old"), (1, None, "old too"), (2, None, "kept"), (None, None, "a")
        )
    )
    table.merge(make_df((1, 5, "new"), (None, 5, "b")), "first")
    expected = [(1, 5, "new"), (2, None, "kept"), (None, None, "a"), (None, 5, "b")]
    for batch_id in "abcdef":
        table.merge(make_df((1, 4, "stale")), batch_id)
        table.merge(make_df((None, 5, "b")), "first")
        assert_same_rows(read_table(spark, str(tmp_path)), expected)
    assert table.merged_batches() == ["first", *"abcdef"]
    assert len(list(tmp_path.iterdir())) == 2


def test_small_batch_with_outlier_key_reads_and_rewrites_only_affected_blocks(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_batches=1)
    batch = create_small_dataframe(
        spark, [(3, -1), (39_998, -1), (39_999, -1)], "id bigint, value bigint"
    )
    with temporary_settings(spark, {BLOCK_BYTES_SETTING: "30000"}):
        table.create(spark.range(40_000).selectExpr("id", "abs(xxhash64(id)) as value"))
        initial_files = set(table.read().inputFiles())
        scanned_files = set(table.rows_near(batch).inputFiles())
        table.merge(batch)
    assert len(initial_files) > 12 and len(scanned_files) <= 2
    assert initial_files - set(table.read().inputFiles()) == scanned_files
    assert table.read().count() == 40_000
    assert_same_rows(table.rows_for(batch.select("id")), batch)


def test_outlier_key_does_not_widen_prefilter_ranges(spark, as_if_large):
    batch = create_small_dataframe(
        spark, zip([7, None, *range(99_000, 99_500), -(2**62)]), "key bigint"
    )
    assert (
        prefilter_by_batch_keys(spark.range(100_000), "id", batch, "key").count() == 501
    )
    assert prefilter_by_batch_keys(
        spark.range(100_000), "id", batch.filter("key is null"), "key"
    ).isEmpty()


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(checkpoint_dir).path)
    assert not inner_path.exists()
    assert outer_df.count() == 1
