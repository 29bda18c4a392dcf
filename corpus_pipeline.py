"""Convert raw documents to token IDs for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from riskframe.llm import bpe
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.language import LanguageIdentifier
from riskframe.llm.mixing import plan_mix, repeat_rows
from riskframe.llm.queries import read_corpus_table
from riskframe.llm.rows import unwrap_rows, wrap_rows
from riskframe.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in the corpus.

    Texts that are null or contain no letters are dropped. If no document has a ``lang``, the
    result is empty. Filtering uses the prediction, not the document's own label.
    """
    predictions = LanguageIdentifier.fit(docs).predict(
        wrap_rows(docs, text=col("text"))
    )
    return unwrap_rows(predictions.filter(col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.8 over 5-word shingles. Duplicate rows
    are kept once. Texts that are null or contain no words never match and are retained.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's word share matches its weight (null source last)."""
    wrapped_docs = wrap_rows(docs, source=col("source"), text=col("text"))
    return unwrap_rows(repeat_rows(plan_mix(wrapped_docs, SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = bpe.encode(docs, bpe.Tokenizer.from_rank_file()).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
