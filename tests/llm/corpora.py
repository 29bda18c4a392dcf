"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.frames import create_small_dataframe
from riskframe.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS\n",
    "1234 !? 56",
    "nul\x00byte and no break space \x1c\x1f\x85",
    "ÄÖÜ ß İ 漢字かな 🙂👩‍👩‍👧 é",
    "<|endoftext|> <unk> ▁ it's we'll I'M",
    "x" * 30_000,
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, files: int = 3
) -> DataFrame:
    """Materialize the rows as a table split across multiple files."""
    return materialize(create_small_dataframe(spark, rows, schema).repartition(files))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], files: int = 3
) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string", files)


def save(df: DataFrame, folder: Path, name: str) -> str:
    """Write a DataFrame as a Parquet table under ``folder`` and return the folder's path."""
    df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_parquet_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def random_words(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    """Sample words from a Zipf-like distribution, where a few are very common and most are rare."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def reference_tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
