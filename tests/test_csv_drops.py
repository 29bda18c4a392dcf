"""Tests for raw CSV ingestion. All file contents, including malformed records, are synthetic."""

import csv
import io
import random

import pytest

from riskframe.errors import InputError
from riskframe.operators.csv_records import assemble_records, read_lines
from riskframe.plans import features, ingest
from riskframe.session import temporary_settings
from riskframe.sources.workspace import Workspace
from tests.support import assert_same_rows


def read_export_records(spark, folder):
    records = assemble_records(read_lines(spark.read, str(folder)))
    return records.orderBy("record_no").drop("file_name")


def write_csv_drop(folder, **contents):
    folder.mkdir(parents=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_bytes(text.encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_input_splits(
    spark, as_if_large, tmp_path, line_end
):
    rng = random.Random(11)

    def make_record():
        tokens = ["é", "x", ",", '"', "\n", "\r\n"]
        fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [make_record() for _ in range(400)]
    write_csv_drop(tmp_path / "drop", disputes=line_end.join(expected) + line_end)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert read_lines(spark.read, str(tmp_path)).rdd.getNumPartitions() > 10
        assert [
            row.record_text for row in read_export_records(spark, tmp_path).collect()
        ] == expected


def test_truncated_record_does_not_consume_subsequent_records(spark, tmp_path):
    text = (
        '\N{BYTE ORDER MARK}id,text\n1,"cut\n2,fine\n\n3,"two\n\nlines"\n4,"cut\n5,last'
    )
    write_csv_drop(tmp_path / "drop", disputes=text)
    assert [tuple(row) for row in read_export_records(spark, tmp_path).collect()] == [
        (0, "id,text"),
        (1, '1,"cut'),
        (2, "2,fine"),
        (4, '3,"two\n\nlines"'),
        (7, '4,"cut'),
        (8, "5,last"),
    ]


@pytest.fixture
def drops(tmp_path):
    write_csv_drop(
        tmp_path / "drops" / "first",
        transactions="canonical_order_id,transaction_id\n10,1\n11,2\n12,three\n",
        disputes='transaction_id,canonical_order_id,claim_text\n1,10,"late,\nand wet"\n',
    )
    write_csv_drop(
        tmp_path / "drops" / "second",
        transactions="transaction_id\n4\n",
        orders="order_id\n10\n",
    )
    return str(tmp_path / "drops")


def test_joins_across_drops_and_quarantines_invalid_records(spark, drops, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    joined = ingest.join_csv_exports(spark, drops, workspace)
    actual = joined.select("transaction_id", "order_id", "is_disputed")
    assert_same_rows(actual, [(1, 10, 1), (2, None, 0)])
    assert_same_rows(
        workspace.load("quarantine/records").select(
            "record_no", "record_text", "reason"
        ),
        [(3, "12,three", "bad_number"), (1, "4", "rejected_file")],
    )
    assert tuple(workspace.report("joined", "matches").first()) == (2, 1, 1)


def test_strict_validation_saves_report_and_lists_invalid_files(spark, drops, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    with pytest.raises(
        InputError, match="2 file.*first/transactions.csv.*second/transactions.csv"
    ):
        ingest.validate_csv_exports(spark, drops, workspace, strict=True)
    assert workspace.load("csv_validation").count() == 4


def test_strict_validation_does_not_truncate_invalid_file_list(spark, tmp_path):
    for index in range(30):
        write_csv_drop(tmp_path / f"drop_{index}", orders="order_id\nnot a number\n")
    with pytest.raises(InputError) as exc_info:
        ingest.validate_csv_exports(spark, str(tmp_path), strict=True)
    assert all(f"drop_{index}/orders.csv" in str(exc_info.value) for index in range(30))


def test_ingestion_is_idempotent_for_typed_table_and_quarantine(spark, odd, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    for _ in range(2):
        outcomes = (
            ingest.ingest_transaction_csv(spark, odd, workspace).toPandas().outcome
        )
        assert workspace.load("transactions").count() == (outcomes == "ok").sum() == 3
        assert (
            workspace.load("quarantine/transactions_records").count()
            == len(outcomes) - 3
        )


def test_downstream_stages_can_read_joined_exports(spark, tiny, tmp_path):
    joined = ingest.join_csv_exports(spark, tiny, str(tmp_path))
    assert (
        features.build_feature_table(spark, None, str(tmp_path)).count()
        == joined.count()
    )
