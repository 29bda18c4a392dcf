import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from riskframe.llm import bpe, queries
from riskframe.sources.scratch import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA, random_words, save, table
from tests.support import assert_same_rows


def test_each_stage_consumes_previous_stage_output(spark):
    rng = random.Random(1)
    clean = [
        (n, " ".join(random_words(rng, 100)), "xx", ("a", "b", None)[n % 3])
        for n in range(48)
    ]
    rejected = [(100, None, "xx", "a"), (101, "", None, "b"), (102, "12 34", "xx", "a")]
    rejected += [(103, "совсем другой язык", None, "a")]
    duplicates = [
        clean[0],
        (200, clean[1][1], None, "z"),
        (None, f"{clean[2][1]} more", "xx", "a"),
    ]
    conflicting_cols = {
        name: lit(name) for name in ("score", "size", "copies", "row", "node")
    }
    documents_df = table(
        spark, clean + rejected + duplicates, DOCUMENT_SCHEMA
    ).withColumns(conflicting_cols)

    results = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered_df, deduped_df, mixed_df, encoded_df = results
    assert (
        filtered_df.schema
        == deduped_df.schema
        == mixed_df.schema
        == materialize(documents_df).schema
    )
    assert_same_rows(
        filtered_df, [(*row, *conflicting_cols) for row in clean + duplicates]
    )
    assert_same_rows(deduped_df, [(*row, *conflicting_cols) for row in clean])
    assert mixed_df.subtract(deduped_df).isEmpty()
    assert_same_rows(
        mixed_df.groupBy("source").count(), [("a", 30), ("b", 12), (None, 6)]
    )
    decoded_df = bpe.decode(encoded_df, bpe.Tokenizer.from_rank_file())
    texts_df = decoded_df.select("doc_id", col("decoded").cast("string"))
    assert_same_rows(texts_df, mixed_df.select("doc_id", "text"))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    save(table(spark, [], "vec_id long, embedding array<float>"), folder, "embeddings")
    return save(table(spark, [], DOCUMENT_SCHEMA), folder, "documents")


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.tokenize_documents,
        queries.identify_languages,
        queries.nearest_embeddings,
        queries.top_quantized_matches,
        queries.group_near_duplicates,
        queries.score_documents,
        queries.shard_documents,
        queries.mix_documents,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []
