"""Write and read WARC 1.1 files (ISO 28500)."""

import gzip
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, octet_length, sha2

from riskframe.llm.archive_files import read_records, split_http_block
from riskframe.llm.texts import as_bytes, iter_text_chunks
from riskframe.sources import storage

_CRLF = "\r\n"
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_MAX_LENGTH_DIGITS = 9


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record to bytes with its non-null headers, block digest and content length."""
    headers = {
        **headers,
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    header_text = concat_ws(_CRLF, lit("WARC/1.1"), *header_lines, lit(_CRLF))
    return concat(header_text.cast("binary"), block, lit((2 * _CRLF).encode()))


def write_warc(records: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write a column of serialized records to a new directory, one ``.warc.gz`` per partition.

    Each record is a separate gzip member, so readers can seek to any record. Output goes through
    Spark's text writer, which handles task failures and retries.
    """

    def compress_record(record: bytes) -> bytes:
        # Drop the last byte, as the writer's NUL line separator replaces it. It is the high byte
        # of the length and is zero below 16 MiB. If nonzero, first append an empty member, which
        # always ends in zero.
        member = gzip.compress(record, compression_level, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batch.column(0) for batch in batches):
            yield pa.record_batch(
                {"member": list(map(compress_record, as_bytes(chunk)))}
            )

    spark = records.sparkSession
    members = records.toDF("record").mapInArrow(compress_batches, "member binary")
    members.select(col("member").cast("string")).write.text(path, "none", lineSep="\0")
    for file_name in storage.matching_names(spark, path, "part-*.txt"):
        part_path = storage.join_path(path, file_name)
        storage.publish(spark, part_path, f"{part_path.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the records of all WARC files at ``path``, with their main headers as columns.

    A record with a missing or incorrect length becomes a row with an ``error``, and parsing resumes
    at the next record. ``payload_digest`` comes from the header; ``payload_sha256`` is computed.
    """
    header_schema = ", ".join(f"{name} string" for name in _HEADERS)
    return read_records(spark, path, parse_warc, header_schema, with_payload)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        if line.startswith(b"WARC/"):
            record = _record(stream)
            is_resyncing = "error" in record
            yield record | {"offset": offset}
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"offset": offset, "error": "no record begins here"}


def _record(stream: BinaryIO) -> dict:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip(_CRLF):
        value = line
        if line[0] not in " \t":
            name, _, value = line.partition(":")
        headers[name.lower()] = (
            f"{headers.get(name.lower(), '')} {value.strip()}".strip()
        )
    record = {field: headers.get(header) for field, header in _HEADERS.items()}

    content_length = headers.get("content-length", "")
    block_start = stream.tell()
    if content_length.isdecimal() and len(content_length) <= _MAX_LENGTH_DIGITS:
        block = stream.read(int(content_length))
        if stream.read(4) == (2 * _CRLF).encode():
            is_http = headers.get("content-type", "").startswith("application/http")
            return record | split_http_block(block, is_http)
    stream.seek(block_start)
    return record | {"error": "wrong declared length"}
