import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from riskframe.errors import InputError
from riskframe.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    executed_plan,
    make_documents_df,
    read_parquet_rows,
    table,
)

BYTES = [bytes([value]) for value in range(256)]


def rank_file(name: str = bpe.RANK_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def tiktoken_encoder(path: Path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    alphabet = "aaeehst  \n\t'’0189.-éß漢字я́\x00\x1c\x85  ﻿🙂Ā▁"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[0],
        "a long text. " * 200_000,
    ]
    tokenizer = bpe.Tokenizer.from_rank_file(str(rank_file(name)))
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), tokenizer), tokenizer
    ).toArrow()
    reference_encode = tiktoken_encoder(rank_file(name))
    assert len(result) == len(texts)
    for row in result.to_pylist():
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_merges_lowest_rank_first_and_skips_merges_on_exact_token_match(spark):
    tokenizer = bpe.Tokenizer.from_tokens([*BYTES, b"bc", b"ab", b"aa", b"xyz"])
    encoded_df = bpe.encode(
        make_documents_df(spark, ["abc", "aaa", "xyz", "xyzx"]), tokenizer
    )
    assert [row.token_ids for row in encoded_df.orderBy("doc_id").collect()] == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 120],
    ]


def test_round_trips_invalid_utf8_and_overwrites_conflicting_column(spark):
    # Deliberately malformed UTF-8.
    invalid_utf8 = b"ok \xff\xfe \xc3"
    df = spark.range(1).select(lit(invalid_utf8).cast("string").alias("text"), "id")
    tokenizer = bpe.Tokenizer.from_tokens(BYTES)
    encoded_df = bpe.encode(df.withColumn("token_ids", lit("old")), tokenizer)
    assert encoded_df.columns == ["text", "id", "token_ids"]
    assert (
        bpe.decode(encoded_df, tokenizer).select("decoded").first().decoded
        == invalid_utf8
    )
    assert bpe.decode(encoded_df.limit(0), tokenizer).collect() == []


def test_null_or_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [None, [], [104, 105], [104, None], [256], [-1]]
    df = table(
        spark, enumerate(token_id_lists), "id int, token_ids array<int>", files=1
    )
    decoded = bpe.decode(df, bpe.Tokenizer.from_tokens(BYTES)).orderBy("id").collect()
    assert [row.decoded for row in decoded] == [None, b"", b"hi", None, None, None]


@pytest.mark.parametrize("tokens", [BYTES[1:], [*BYTES, b"a"], [b"", *BYTES]])
def test_rejects_invalid_vocabulary(tokens):
    with pytest.raises(InputError):
        bpe.Tokenizer.from_tokens(tokens)


def test_tokenize_documents_computes_digests_in_one_pass(spark, tiny):
    result_df = queries.tokenize_documents(spark, tiny)
    plan = executed_plan(result_df)
    assert plan.count("encode_texts(") == 1 and "Exchange" not in plan
    encode = tiktoken_encoder(rank_file())
    actual = {row[0]: row[1:] for row in result_df.collect()}
    for document in read_parquet_rows(tiny, "documents"):
        token_ids = encode(document["text"])
        assert actual.pop(document["doc_id"]) == (
            len(token_ids),
            hashlib.sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            hashlib.sha256(document["text"].encode()).hexdigest(),
        )
    assert not actual
