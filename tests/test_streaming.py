"""Streams give the batch result whatever the arrival order, batch size and interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pyarrow.compute as pc
import pytest
from riskframe.models.risk_model import RiskModel
from riskframe.operators.features import FeatureEncoding
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.datasets import build_joined_dataset
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import (
    DECISION_TRAIL,
    DISPUTES,
    EXPORT_RECORDS,
    OPENED_AT,
    ORDERS,
    PURCHASED_AT,
    TRANSACTIONS,
)
from riskframe.sources.tables import write_files
from riskframe.sources.workspace import Workspace
from riskframe.streaming import live_history
from riskframe.streaming.drops import stream_csv_drops
from riskframe.streaming.live_history import (
    LIVE_FEATURES,
    stream_score_with_live_history,
)
from riskframe.streaming.monitors import (
    stream_daily_dispute_timing,
    stream_review_monitor,
)
from riskframe.streaming.scoring import stream_score_transactions
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    split_table,
    append_table_file,
    run_reference_sql,
    stopped_before_finishing,
    read_arrow_table,
    write_table,
)


@pytest.mark.parametrize(
    ("job", "streamed", "stop_at"),
    [
        (stream_score_transactions, [TRANSACTIONS], "decisions/micro_batch=1"),
        (stream_daily_dispute_timing, [DISPUTES], "_changes"),
        (stream_review_monitor, [DECISION_TRAIL], "figures/version-0+2"),
    ],
)
def test_batches_stops_and_replays_change_nothing(
    spark, odd, tmp_path, job, streamed, stop_at
):
    inputs = Inputs(
        spark, odd, {spec.name: f"{tmp_path}/{spec.name}.parquet" for spec in streamed}
    )
    output = tmp_path / "out"

    def land(index):
        for spec in streamed:
            append_table_file(
                tmp_path, spec.name, split_table(read_arrow_table(odd, spec), 3)[index]
            )

    land(0)
    land(1)
    with stopped_before_finishing(stop_at):
        job(spark, inputs, str(output), files_per_batch=1)
    job(spark, inputs, str(output), files_per_batch=1)
    # Without its commit record Spark replays the batch, as after a crash right after the sink.
    for commit in output.glob("streams/*/checkpoint/commits/*1*"):
        commit.unlink()
    land(2)
    assert_matches_reference_sql(job(spark, inputs, str(output)), job.__name__, odd)


def test_a_polling_job_starts_on_an_empty_folder_and_takes_files_as_they_land(
    spark, odd, tmp_path
):
    landing = tmp_path / "landing"
    published = tmp_path / "streams" / "review_monitor" / "figures"
    landing.mkdir()
    inputs = Inputs(spark, locations={DECISION_TRAIL.name: str(landing)})
    for part in split_table(read_arrow_table(odd, DECISION_TRAIL), 2):
        append_table_file(tmp_path, "waiting", part)

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            stream_review_monitor, spark, inputs, str(tmp_path), poll_seconds=0.2
        )
        wait_until(lambda: spark.streams.active)
        try:
            for count, path in enumerate(
                sorted((tmp_path / "waiting.parquet").iterdir()), start=1
            ):
                (landing / path.name).hardlink_to(path)
                wait_until(
                    lambda: len(list(published.glob("*/_finished.json"))) == count
                )
        finally:
            spark.streams.active[0].stop()
    assert_matches_reference_sql(running.result(), "stream_review_monitor", odd)


def test_the_monitor_follows_the_current_version_of_a_saved_trail(
    spark, tiny, tmp_path
):
    workspace = Workspace(spark, str(tmp_path), "csv")
    trail = Inputs(spark, tiny).read(DECISION_TRAIL)
    for rows in (trail.limit(5), trail):
        workspace.save("audit_trail", rows)
        figures = stream_review_monitor(spark, str(tmp_path), workspace)
    assert_matches_reference_sql(figures, "stream_review_monitor", tiny)


def test_a_stream_reads_csv_files_with_reordered_and_extra_columns(
    spark, tiny, tmp_path
):
    disputes = Inputs(spark, tiny).disputes()
    is_even = "dispute_id % 2 <=> 0"
    reordered = disputes.selectExpr("'x' as extra", *reversed(disputes.columns))
    write_files(disputes.where(is_even), str(tmp_path / "landing" / "a"), "csv")
    write_files(
        reordered.where(f"not {is_even}"), str(tmp_path / "landing" / "b"), "csv"
    )
    inputs = Inputs(spark, tiny, {DISPUTES.name: str(tmp_path / "landing")})
    days = stream_daily_dispute_timing(spark, inputs)
    assert_matches_reference_sql(days, "stream_daily_dispute_timing", tiny)


def test_drops_are_loaded_once_and_feed_the_batch_jobs(spark, odd, tmp_path):
    records = read_arrow_table(odd, EXPORT_RECORDS)
    output = str(tmp_path / "out")
    is_first = pc.ends_with(pc.field("file_name"), "orders.csv")
    append_table_file(tmp_path, EXPORT_RECORDS.name, records.filter(is_first))
    with stopped_before_finishing("quarantine"):
        stream_csv_drops(spark, str(tmp_path), output)
    append_table_file(tmp_path, EXPORT_RECORDS.name, records.filter(~is_first))
    assert_matches_reference_sql(
        stream_csv_drops(spark, str(tmp_path), output), "stream_csv_drops", odd
    )
    expected = run_reference_sql("join_csv_exports", odd).drop_columns(
        ["file_name", "record_no"]
    )
    assert_same_rows(
        build_joined_dataset(spark, f"{output}/streams/csv_drops"), expected
    )


def test_raw_files_are_picked_up_as_they_land_and_a_bad_one_stops_nothing(
    spark, tmp_path
):
    # Both files are made up for the test; the second is not text at all.
    contents = [b'order_id,order_status\n1,"two\nlines"\nx,\n', b'\xff\x00"\n\x89PNG\n']
    for index, content in enumerate(contents):
        (tmp_path / "landing" / str(index)).mkdir(parents=True)
        (tmp_path / "landing" / str(index) / "orders.csv").write_bytes(content)
        counts = stream_csv_drops(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
    outcomes = ("ok", "bad_number", "rejected_file")
    assert_same_rows(counts, [("orders", outcome, 1, 1) for outcome in outcomes])


def test_a_backlog_is_scored_with_exact_point_in_time_history(spark, tiny, tmp_path):
    decisions = stream_score_with_live_history(spark, tiny, str(tmp_path)).toPandas()
    assert len(decisions) == run_reference_sql("score_transactions", tiny).num_rows
    assert decisions.risk_score.between(0, 1).all()
    assert 0.03 < (decisions.decision == "escalate").mean() < 0.25
    assert 0.75 < decisions.in_sample.mean() < 0.85

    for entity in ("customer", "merchant"):
        stated = run_reference_sql(f"{entity}_history_point_in_time", tiny).to_pandas()
        unique = stated.dropna(subset="order_id").drop_duplicates(
            "order_id", keep=False
        )
        both = decisions.merge(unique)
        names = [name for name in LIVE_FEATURES if name.startswith(entity)]
        expected = both[[name.removeprefix(f"{entity}_") for name in names]]
        assert len(both) > 0.9 * len(decisions)
        np.testing.assert_allclose(both[names], expected, atol=1e-9)


@pytest.mark.parametrize(("has_late_order", "builds"), [(False, 1), (True, 2)])
def test_the_history_of_training_serves_a_first_batch_of_the_same_rows(
    spark, tmp_path, monkeypatch, has_late_order, builds
):
    def order(number):
        day = datetime(2024, 1, 1) + timedelta(number)
        return {
            "order_id": number,
            "customer_id": 7,
            "merchant_id": 9,
            PURCHASED_AT: day,
        }

    links = [{"transaction_id": n, "canonical_order_id": n} for n in range(40)]
    write_table(tmp_path, ORDERS, map(order, range(40)))
    write_table(
        tmp_path, TRANSACTIONS, [{**e, "payment_value": n} for n, e in enumerate(links)]
    )
    write_table(tmp_path, DISPUTES, links[::4])
    train = live_history.train
    build = Mock(wraps=live_history.with_known_history)

    def train_while_files_land(*arguments):
        if has_late_order:
            write_table(tmp_path, ORDERS, [order(-1)])
        return train(*arguments)

    monkeypatch.setattr(live_history, "train", train_while_files_land)
    monkeypatch.setattr(live_history, "with_known_history", build)
    decisions = stream_score_with_live_history(spark, str(tmp_path))
    counts = decisions.select("order_id", "customer_known_order_count")
    assert_same_rows(counts, [(n, n + has_late_order) for n in range(40)])
    assert build.call_count == builds


def test_live_decisions_do_not_depend_on_batches_or_on_what_lands_first(
    spark, odd, tmp_path
):
    location = str(tmp_path / "model")
    fills = dict.fromkeys(LIVE_FEATURES, 1.0)
    weights = {name: 0.001 * (index + 1) for index, name in enumerate(LIVE_FEATURES)}
    model = RiskModel(
        1, FeatureEncoding(None, Vocabulary({})), fills, -1.0, weights, 0.4
    )
    model.save(spark, location)
    # Every part spans all times and ids, and each payment lands before or after its order.
    for shift, spec in enumerate((ORDERS, TRANSACTIONS, DISPUTES)):
        parts = split_table(read_arrow_table(odd, spec), 3)
        for part in parts[shift:] + parts[:shift]:
            append_table_file(tmp_path, spec.name, part)
    assert_same_rows(
        stream_score_with_live_history(
            spark, str(tmp_path), model=location, files_per_batch=1
        ),
        stream_score_with_live_history(spark, odd, model=location),
    )


def test_a_dispute_raises_the_risk_of_later_payments_only(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    zeros = dict.fromkeys(LIVE_FEATURES, 0.0)
    coefficients = zeros | {"merchant_known_dispute_rate": 4.0}
    model = RiskModel(
        5, FeatureEncoding(None, Vocabulary({})), zeros, -1.0, coefficients, 0.5
    )
    model.save(spark, workspace.location("given"))

    def land(order_id, disputed_ids):
        day = datetime(2024, 1, order_id)
        order = {
            "order_id": order_id,
            "customer_id": 7,
            "merchant_id": 9,
            PURCHASED_AT: day,
        }
        write_table(tmp_path, ORDERS, [order])
        write_table(tmp_path, TRANSACTIONS, [{"canonical_order_id": order_id}])
        opened = day.replace(hour=9)
        claims = [
            {"canonical_order_id": each, OPENED_AT: opened} for each in disputed_ids
        ]
        write_table(tmp_path, DISPUTES, claims)

    def run():
        location = workspace.location("given")
        return stream_score_with_live_history(
            spark, str(tmp_path), workspace, model=location
        )

    land(1, [])
    run()
    land(2, [1])
    with stopped_before_finishing("decisions/.*_changes"):
        run()
    land(4, [1, 4])
    customer = ["customer_known_order_count", "customer_days_since_known_order"]
    assert_same_rows(
        run().select("order_id", *customer, "merchant_known_dispute_count", "decision"),
        [(1, 0, None, 0, "resolve"), (2, 1, 1, 0, "resolve"), (4, 2, 2, 1, "escalate")],
    )
