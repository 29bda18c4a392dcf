import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import Broadcast, cloudpickle
from pyspark.sql.functions import col, lit

from riskframe.errors import InputError
from riskframe.llm import packets, queries
from riskframe.llm.katz import KatzModel
from riskframe.llm.ngrams import NgramBucket, good_turing_discounts, ngrams_to_table
from riskframe.llm.word_counts import FIRST_TOKEN, START, UNKNOWN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenize,
    random_words,
    read_parquet_rows,
)
from tests.support import assert_same_rows


class ReferenceKatz:
    """Reference Katz backoff model that applies the definition one token at a time."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        count_of_counts = Counter(
            (len(c), n) for c, counts in self.followers.items() for n in counts.values()
        )
        self.discounts = [
            good_turing_discounts(
                [count_of_counts[length, count] for count in range(7)]
            )
            for length in range(order)
        ]
        self.distribution = cache(self._distribution)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + reference_tokenize(text) + ["end"]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def _distribution(self, context: tuple) -> tuple[dict, float]:
        """Return the probabilities of tokens observed after a context, and its backoff weight."""
        counts = self.followers.get(context, {})
        discounts = self.discounts[len(context)]
        discounted = {
            token: count * discounts[min(count, 6)] for token, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        lower_order_mass = (
            sum(self.probability((*context[1:], token)) for token in counts)
            if context
            else 0
        )
        weight = (1 - sum(discounted.values()) / total) / (1 - lower_order_mass)
        return {token: count / total for token, count in discounted.items()}, weight

    def probability(self, ngram: tuple) -> float:
        probs, weight = self.distribution(ngram[:-1])
        return probs.get(ngram[-1]) or weight * (
            self.probability(ngram[1:]) if ngram[1:] else 1
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def make_synthetic_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(random_words(rng, rng.randrange(60), 3_000)) for _ in range(count)]


def test_total_discount_equals_singleton_mass():
    count_of_counts = np.array([0, 1_000, 300, 140, 80, 50, 35])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    assert (np.arange(7) * count_of_counts * (1 - discounts)).sum() == pytest.approx(
        1_000
    )
    assert good_turing_discounts([0, 0, 3, 0, 0, 0, 9]).tolist() == [1] * 7


def test_trigram_scores_match_reference_regardless_of_partitioning(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    train_texts = [
        *make_synthetic_texts(1, 300),
        *["so very common"] * 150,
        None,
        "w1 " * 3_000,
    ]
    texts = [
        *train_texts[:20],
        *make_synthetic_texts(2, 400),
        *EDGE_CASE_TEXTS,
        "so very common",
        "so w1 very",
    ] * 2
    model = KatzModel.fit(
        make_documents_df(spark, train_texts),
        order=3,
        tokens_per_bucket=2_000,
        broadcast_words=50,
    )
    reference = ReferenceKatz(train_texts, 3)
    expected = [(doc_id, reference.score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        model.score(make_documents_df(spark, texts)).drop("text"), expected
    )


def test_reloaded_model_is_normalized_per_context_and_matches_reference(
    spark, tmp_path
):
    train_texts = [*make_synthetic_texts(3, 200), *["always the same"] * 9]
    KatzModel.fit(make_documents_df(spark, train_texts), order=3).save(
        str(tmp_path / "model")
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))

    contexts = model.contexts.toArrow()
    tables = [packets.unpack(packet) for packet in model.ngrams.toArrow()["packet"]]
    bucket = NgramBucket(model.estimator, tables, contexts)
    tokens = np.arange(UNKNOWN, FIRST_TOKEN + model.words.ids.distinct)
    seen_contexts = contexts.filter(pc.field("length") == 3)["context"].to_pylist()
    for context in [
        *seen_contexts,
        [UNKNOWN, UNKNOWN],
        [UNKNOWN, FIRST_TOKEN],
        [FIRST_TOKEN, START],
    ]:
        ngrams = np.stack(np.broadcast_arrays(*context, tokens))
        assert (10 ** bucket.log_probabilities(ngrams)).sum() == pytest.approx(
            1, abs=1e-9
        )

    texts = ["always the same", "w1 w2 unheard " * 400_000]
    conflicting_cols = {name: lit(name) for name in ("score", "key", "row")}
    df = make_documents_df(spark, texts).withColumns(conflicting_cols)
    reference = ReferenceKatz(train_texts, 3)
    expected = [
        (doc_id, "key", "row", reference.score(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(model.score(df).drop("text"), expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = KatzModel.fit(make_documents_df(spark, []))
    scored_df = model.words.score(
        model.score(make_documents_df(spark, ["two words", None]))
    )
    assert_same_rows(scored_df.drop("text"), [(0, 0.0, 3, 0, 0.0), (1, 0.0, 1, 0, 0.0)])
    with pytest.raises(InputError):
        KatzModel.fit(scored_df, order=1)


def test_score_documents_fits_on_training_fold_and_scores_all_documents(spark, tiny):
    documents = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(tiny, "documents")
    }
    held_out = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        [text for doc_id, text in documents.items() if doc_id not in held_out], 2
    )
    counts, expected = reference.followers[()], []
    total = counts.total()
    for doc_id, text in documents.items():
        token_freqs = [counts[ngram[-1]] for ngram in reference.ngrams(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in token_freqs
        )
        num_known = sum(count > 0 for count in token_freqs)
        is_held_out = doc_id in held_out
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_freqs),
                num_known,
                total,
                base_score,
                reference.score(text),
            )
        )
    assert_same_rows(queries.score_documents(spark, tiny), expected)


def test_rare_words_do_not_leave_texts_or_packets_in_shuffle_files(
    spark, as_if_large, tmp_path
):
    rng = random.Random(4)
    words = [rng.randbytes(20).hex() for _ in range(2_000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(100)]
    texts += [texts[0], f"unheard {words[0]} {words[0]}", None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "texts"))
    df = spark.read.parquet(str(tmp_path / "texts"))
    id_col = df.columns[0]
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for d in disk_manager.localDirsString()
            for f in Path(d).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    model = KatzModel.fit(
        df.filter(col(id_col) < 80), "text", 2, 1_000, broadcast_words=50
    )
    scored = model.score(df, with_base=True).drop("text").collect()
    remaining_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            remaining_bytes += path.stat().st_size
    assert remaining_bytes < sum(map(len, texts[:100])) / 20

    reference = ReferenceKatz(texts[:80], 2)
    expected = []
    counts = reference.followers[()]
    for doc_id, text in enumerate(texts):
        token_freqs = np.array([counts[ngram[-1]] for ngram in reference.ngrams(text)])
        base_score = np.log10(
            (token_freqs + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected.append(
            (
                doc_id,
                reference.score(text),
                len(token_freqs),
                np.count_nonzero(token_freqs),
                base_score,
            )
        )
    assert_same_rows(scored, expected)


def test_batches_rows_for_1000_addresses_into_packets_with_one_shuffle():
    route = packets.Route.among(1_000)
    buffer = packets.PacketBuffer(route)
    rows = pa.table({"address": range(1_000), "x": range(1_000)})
    assert route.span == 1 and not any(buffer.add(rows) for _ in range(20))
    (flushed,) = buffer.flush()
    assert flushed["address"].to_pylist() == list(range(1_000))
    assert packets.unpack(flushed["packet"][7])["x"].to_pylist() == [7] * 20


def test_deserializes_large_packet_in_bounded_batches():
    rows = pa.table({"x": np.arange(1_200_000)})
    batches = list(
        packets.deserialize_packets(pa.array([packets.serialize_packet(rows)]))
    )
    assert max(map(len, batches)) <= 250_000
    assert pa.concat_tables(batches) == rows


def test_bucket_aggregation_peak_memory_is_under_twice_result_size(spark):
    model = KatzModel.fit(make_documents_df(spark, [" ".join(map(str, range(1_000)))]))
    pairs = np.random.default_rng(5).integers(1_000_000, size=1_500_000)
    rows = ngrams_to_table(np.divmod(pairs, 1_000), count=np.full(len(pairs), 2))
    tables = (rows.slice(start, 50_000) for start in range(0, len(rows), 50_000))
    tracemalloc.start()
    try:
        aggregated = model.estimator.layout.tallied(tables, 2)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    assert aggregated == ngrams_to_table(
        np.divmod(unique_pairs, 1_000), count=2 * counts
    )
    assert peak_bytes < 2 * aggregated.nbytes


def test_serialized_estimator_excludes_vocabulary_broadcast(spark, monkeypatch):
    model = KatzModel.fit(make_documents_df(spark, ["a few words"]))
    pickled = []
    monkeypatch.setattr(
        Broadcast,
        "__reduce__",
        lambda broadcast: pickled.append(broadcast) or (list, ()),
    )
    cloudpickle.dumps(model.estimator)
    assert not pickled
    cloudpickle.dumps(model.words.ids)
    assert pickled == [model.words.ids.common]


def test_scores_match_reference_when_bucket_spans_many_batches(spark, monkeypatch):
    monkeypatch.setattr(packets, "_ROWS_AT_ONCE", 100)
    train_texts = [*make_synthetic_texts(6, 200), *["so very common"] * 20]
    texts = [*train_texts[:10], *make_synthetic_texts(7, 30), "so very common", None]
    model = KatzModel.fit(make_documents_df(spark, train_texts), order=3)
    reference = ReferenceKatz(train_texts, 3)
    expected = [(doc_id, reference.score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        model.score(make_documents_df(spark, texts)).drop("text"), expected
    )
