"""Corpus jobs that each apply one operator to a full table and summarize the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from riskframe.llm import bpe
from riskframe.llm.arc import convert_to_warc
from riskframe.llm.archive_files import get_http_header
from riskframe.llm.chat import TURNS_PER_PART, ChatTemplate, format_conversations
from riskframe.llm.chat_digests import (
    digest_multipart_conversations,
    digest_single_part_conversations,
)
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.katz import KatzModel
from riskframe.llm.language import LanguageIdentifier
from riskframe.llm.mixing import plan_mix
from riskframe.llm.projection_search import ProjectionIndex
from riskframe.llm.sharding import assign_shards
from riskframe.llm.texts import null_to_empty, word_count
from riskframe.llm.vectors import is_finite
from riskframe.llm.voronoi_join import VoronoiJoin
from riskframe.llm.warc import read_warc
from riskframe.operators.joins import lookup_join, adaptive_lookup_join
from riskframe.sources import storage
from riskframe.sources.scratch import materialize

_HELD_OUT_FOLD = 2
_BYTES_PER_RECORD = 8

# DuckDB SQL equivalent of ``top_quantized_matches``.
TOP_QUANTIZED_MATCHES_SQL = """
WITH quantized AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM quantized AS query JOIN quantized AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``conversations`` or ``pages`` table."""
    return spark.read.parquet(storage.join_path(folder, f"{table_name}.parquet"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)


def tokenize_documents(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer.from_rank_file(rank_file)
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, tokenizer).drop("text")
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents, then predict every document's language."""
    documents = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out(4)
    )
    predictions = LanguageIdentifier.fit(documents.filter(~col("held_out"))).predict(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def digest_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then count and hash the turns and training text parsed from the output.

    Multipart conversations are detected by counting turns per id, and hashed one part at a time.
    """
    keyed = turns.select(
        "conv_id", "turn", "role", "text", xxhash64("conv_id").alias("key")
    )
    multipart_counts = materialize(
        keyed.groupBy("key").count().filter(col("count") > TURNS_PER_PART)
    )
    if multipart_counts.isEmpty():
        return digest_single_part_conversations(
            format_conversations(keyed, template), template
        )
    joined = adaptive_lookup_join(keyed, multipart_counts, ["key"])
    single_part = format_conversations(joined.filter(isnull("count")), template)
    multipart = format_conversations(joined.filter(isnotnull("count")), template)
    return digest_single_part_conversations(single_part, template).unionByName(
        digest_multipart_conversations(multipart, template)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return ProjectionIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def top_quantized_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th embedding, quantizing in steps of 1/256."""
    finite = read_corpus_table(spark, folder, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized_vector = transform(
        "embedding", lambda value: floor(value.cast("double") * 256)
    )
    quantized = finite.select("vec_id", quantized_vector.alias("embedding"))
    return VoronoiJoin(k=5).search(quantized.filter("vec_id % 50 = 0"), quantized)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    documents = read_corpus_table(spark, folder, "documents")
    return JaccardJoin(width=4, threshold=0.85).components(documents)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under Katz and add-one unigram models.

    Both models are trained on six sevenths of the documents.
    """
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", is_held_out(7).alias("held_out"), "text"
    )
    model = KatzModel.fit(documents.filter(~col("held_out")))
    train_tokens = lit(model.words.ids.total).cast("long").alias("train_tokens")
    return model.score(documents, with_base=True).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def convert_page_archives(
    spark: SparkSession, source_path: str, target_path: str, id_header: str
) -> DataFrame:
    """Convert ARC files to WARC, read them back and return each page's record metadata.

    Page ids come from the HTTP header ``id_header``. Duplicate payloads are stored only under the
    lowest id.
    """
    page_id = get_http_header(id_header).try_cast("long")
    convert_to_warc(spark, source_path, target_path, precedence=page_id)
    metadata = struct(page_id.alias("page_id"), "payload_bytes", "payload_sha256")
    pages = read_warc(spark, target_path, with_payload=False).filter(
        isnotnull("http_head")
    )
    pages = materialize(
        pages.select("record_type", "record_id", "refers_to", metadata.alias("own"))
    )

    responses, revisits = (
        pages.filter(col("record_type") == t) for t in ("response", "revisit")
    )
    originals = responses.select(
        col("record_id").alias("refers_to"), col("own").alias("first")
    )
    resolved = responses.unionByName(
        lookup_join(revisits, originals, ["refers_to"]), True
    )
    original_metadata = coalesce("first", "own")
    return resolved.select(
        "own.page_id",
        original_metadata["payload_bytes"].alias("payload_bytes"),
        original_metadata["payload_sha256"].alias("payload_digest"),
        "record_type",
        col("first.page_id").alias("refers_to"),
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one."""
    text = null_to_empty(col("text"))
    doc_stats = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _BYTES_PER_RECORD).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(materialize(doc_stats), shards)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus.

    Source weights cycle through 5, 2 and 1, and each document is sampled at most three times.
    """
    documents = read_corpus_table(spark, folder, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    mix_plan = plan_mix(
        materialize(doc_sizes), (5, 2, 1), max_copies=3, size=col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
