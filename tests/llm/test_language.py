import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, when

from riskframe.llm import queries
from riskframe.llm.language import LanguageIdentifier
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    executed_plan,
    make_documents_df,
    save,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING = [
    ("the cat and the hat that sat on the mat", "en"),
    ("a", "en"),
    ("there is the other thing", "en"),
    ("der Bär und die Katze schlafen über dem Dach", "de"),
    ("unlabelled", None),
    (None, "fr"),
    ("", "es"),
]


def reference_bits(train_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, train_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                counts_by_context[data[pos - length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := counts_by_context.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order):
    identifier = LanguageIdentifier.fit(
        table(spark, TRAINING, LABELLED_SCHEMA), order=order
    )
    assert list(identifier.trees) == ["de", "en"]
    texts = [*EDGE_CASE_TEXTS, "the other cat", "the other cat", "die Bären", "t"]
    rows = identifier.predict(make_documents_df(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0.0, None)
            continue
        bits_by_lang = {
            label: reference_bits(
                [t for t, lang in TRAINING if lang == label], row.text, order
            )
            for label in identifier.trees
        }
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.code_bits == pytest.approx(min(bits_by_lang.values()))
        assert 0 <= row.score <= 1


def test_byte_probabilities_sum_to_one_and_unseen_language_scores_low(spark):
    identifier = LanguageIdentifier.fit(table(spark, TRAINING, LABELLED_SCHEMA))
    for context in (b"", b" th", b"the ", b"zzze"):
        ngram_keys = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
        assert np.exp2(
            -identifier.trees["en"].code_lengths(ngram_keys)
        ).sum() == pytest.approx(1)
    predictions_df = identifier.predict(
        make_documents_df(spark, ["the hat is there", "совсем другой язык"])
    )
    known, unseen = predictions_df.orderBy("doc_id").collect()
    assert known.score > 0.99 and unseen.score < 0.01


def test_breaks_ties_alphabetically_and_overwrites_conflicting_columns(spark):
    identifier = LanguageIdentifier.fit(
        table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    df = make_documents_df(spark, ["same"]).withColumns(
        {"score": lit("old"), "lang_pred": lit(1)}
    )
    predictions_df = identifier.predict(df)
    assert predictions_df.columns == [*df.columns, "code_bits"]
    assert predictions_df.first()[2:4] == (pytest.approx(0.5), "a")
    assert executed_plan(predictions_df.filter("score > 0.1")).count("identify(") == 1


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert identifier.predict(make_documents_df(spark, ["text"])).first()[2:] == (
        "und",
        0.0,
        None,
    )
    assert identifier.predict(make_documents_df(spark, [])).collect() == []


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    rng = random.Random(2)
    rows = [(rng.randbytes(50).hex(), "common") for _ in range(2_000)] + [
        ("x" * 9_000, "rare")
    ]
    identifier = LanguageIdentifier.fit(
        table(spark, rows, LABELLED_SCHEMA), order=6, max_training_bytes=8_000
    )
    assert list(identifier.trees) == ["common", "rare"]
    assert 2_000 < np.count_nonzero(identifier.trees["common"].runs >= 256**7) <= 4_000


def test_identify_languages_is_accurate_on_held_out_documents(spark, small):
    documents_df = queries.read_corpus_table(spark, small, "documents")
    held_out_df = (
        queries.identify_languages(spark, small)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.95


def test_identify_languages_excludes_held_out_documents_from_training(spark, tmp_path):
    df = table(
        spark,
        [(doc_id, "some text", "en", "web") for doc_id in range(40)],
        DOCUMENT_SCHEMA,
    )
    df = df.withColumn("lang", when(queries.is_held_out(4), "aa").otherwise("en"))
    predictions = queries.identify_languages(
        spark, save(df, tmp_path, "documents")
    ).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "en"),
        (False, "en"),
    }
