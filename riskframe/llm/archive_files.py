"""Read web archive files one at a time, streaming the records within each file.

Files are loaded through Spark, so any storage system it supports can be used. Each file must fit
in a task's memory as stored, before decompression.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import decode, lit, nullif, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Parser = Callable[[BinaryIO], Iterator[dict]]

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_RECORD = 512


def read_records(
    spark: SparkSession,
    location: str,
    parser: Parser,
    fields_ddl: str,
    with_payload: bool,
) -> DataFrame:
    """Read records from the plain or gzipped files at a location using ``parser``.

    In addition to the format-specific columns in ``fields_ddl``, each record has its ``file``, its
    ``offset`` in the uncompressed stream, the content columns from ``split_http_block``, and an
    ``error`` that is null unless the record is corrupt.
    """
    content_ddl = "http_head binary, payload_bytes long, payload_sha256 string"
    content_ddl += ", payload binary" if with_payload else ""
    schema = StructType.fromDDL(
        f"file string, offset long, {fields_ddl}, {content_ddl}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_file_records(content.as_py(), parser):
                    records.append(record | {"file": path})
                    buffered_bytes += record.get("payload_bytes", 0) + _BYTES_PER_RECORD
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.select("path", "content").mapInArrow(parse_partition, schema)


def split_http_block(block: bytes, may_be_http: bool) -> dict:
    """Split a block into ``http_head`` (None if absent) and ``payload``, with its size and hash."""
    is_http = may_be_http and block.startswith(b"HTTP/")
    header_end = _HEADER_END_PATTERN.search(block).end() if is_http else 0
    payload = block[header_end:]
    return {
        "http_head": block[:header_end] or None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
    }


def get_http_header(name: str) -> Column:
    """Return the value of the first HTTP header with this name, or null if missing or empty."""
    headers = decode("http_head", "ISO-8859-1")
    value = regexp_extract(headers, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def _parse_file_records(content: bytes, parser: Parser) -> Iterator[dict]:
    stream = BytesIO(content)
    try:
        yield from parser(
            gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": f"broken compression: {error}"}
