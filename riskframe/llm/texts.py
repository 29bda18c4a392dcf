"""Word tokenization and helpers for processing texts in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_count

from riskframe.session import get_unset_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_CHUNK_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in one chunk, unless the session sets its own limit.

    Spark's default is 64 MiB, and the JVM and Python worker each hold several copies of a batch.
    """
    defaults = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_CHUNK_BYTES * 3 // 4)
    }
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text's raw bytes without validating UTF-8. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield array slices of at most ``MAX_CHUNK_BYTES``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    start = 0
    while start < len(texts):
        end = (
            int(
                np.searchsorted(offsets, offsets[start] + MAX_CHUNK_BYTES, side="right")
            )
            - 1
        )
        end = max(end, start + 1)
        yield slice(start, end)
        start = end


def iter_text_chunks(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split each array with ``iter_chunk_slices`` and yield the chunks in order."""
    for texts in arrays:
        yield from (texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts))


def iter_batch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch with ``iter_chunk_slices`` on its ``text`` column, preserving row order."""
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
        )


def word_hash(word: bytes) -> int:
    """Return the signed 64-bit hash of a word."""
    return xxhash.xxh3_64_intdigest(word) - 2**63


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``hashes[codes[offsets[i]:offsets[i + 1]]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split into words matching ``WORD_PATTERN``. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = as_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    # Splitting yields an empty token when a text is empty or has leading or trailing whitespace.
    is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    hashes = np.fromiter(map(word_hash, vocabulary), np.int64, len(vocabulary))
    return TokenizedTexts(hashes, codes[is_word], offsets)
