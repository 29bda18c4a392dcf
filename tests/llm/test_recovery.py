"""Check that jobs return the same rows after losing shuffle output, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Drop each new shuffle's map outputs once, as soon as any exist. Yield the affected IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    baseline_id = spark.sparkContext._jsc.sc().newShuffleId()
    dropped_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.002):
            shuffle_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            for shuffle_id in {
                sid for sid in shuffle_ids if sid > baseline_id
            } - dropped_ids:
                status = statuses.get(shuffle_id)
                if status is not None and status.numAvailableMapOutputs():
                    status.removeOutputsOnExecutor("driver")
                    dropped_ids.add(shuffle_id)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield dropped_ids
        finally:
            stop_event.set()
        future.result()


def digest_stored_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return queries.digest_conversations(
        queries.read_corpus_table(spark, folder, "conversations")
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.identify_languages,
        digest_stored_conversations,
        queries.nearest_embeddings,
        queries.top_quantized_matches,
        queries.group_near_duplicates,
        queries.score_documents,
        queries.shard_documents,
        queries.mix_documents,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny, job):
    expected = job(spark, tiny).toArrow()
    with losing_shuffles(spark) as dropped_ids:
        actual = job(spark, tiny).toArrow()
    assert dropped_ids and len(actual)
    assert_same_rows(actual, expected)
