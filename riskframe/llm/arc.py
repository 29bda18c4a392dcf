"""Convert legacy ARC web archives, versions 1 and 2, to WARC.

An ARC record is a header line followed by a content block of the declared length. The header
fields depend on the version in the file's first record. ARC records have no ID, type or digest, so
these are generated. Duplicate payloads are stored once and referenced by ``revisit`` records.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)

from riskframe.llm.archive_files import read_records, split_http_block
from riskframe.llm.warc import build_warc_record, write_warc
from riskframe.operators.joins import adaptive_lookup_join
from riskframe.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header line patterns for both versions. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>[A-Za-z][\w+.-]*:[^\r]*?) (?P<ip_address>\S+) (?P<date>\d{14}|\d{12}) "
)
_CONTENT_TYPE_PATTERN = rb"(?P<content_type>[^\r]*) "
_V2_FIELDS_PATTERN = (
    rb"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
)
_LENGTH_PATTERN = rb"(?P<length>\d{1,9})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _CONTENT_TYPE_PATTERN + _LENGTH_PATTERN),
    2: re.compile(
        _COMMON_FIELDS_PATTERN
        + _CONTENT_TYPE_PATTERN
        + _V2_FIELDS_PATTERN
        + _LENGTH_PATTERN
    ),
}
_VERSION_BLOCK_PREFIX = "filedesc:"
_ARC_SCHEMA = (
    "version int, url string, ip_address string, captured_at timestamp_ntz, content_type string, "
    "result_code string, checksum string, location string"
)


def read_arc(
    spark: SparkSession, location: str, with_payload: bool = True
) -> DataFrame:
    """Read all ARC records at a location, including version blocks. Timestamps are in UTC.

    Fields that are ``-`` or absent in version 1 are null. An invalid header line, date or length
    produces a row with ``error`` set, and parsing resumes at the next header line.
    """
    return read_records(spark, location, parse_arc, _ARC_SCHEMA, with_payload)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version = 1
    needs_resync = False
    line = stream.readline()
    while line:
        offset = stream.tell() - len(line)
        if not (header := _match_header(line, version)):
            if line.strip() and not needs_resync:
                needs_resync = True
                yield {
                    "offset": offset,
                    "error": f"no header line of version {version}",
                }
            line = stream.readline()
            continue

        record = {
            name: None if value == b"-" else value.decode(errors="backslashreplace")
            for name, value in header.groupdict().items()
        }
        block_start = offset + len(line)
        block = stream.read(int(record["length"]))
        if record["url"].startswith(_VERSION_BLOCK_PREFIX):
            version = 2 if block.startswith(b"2 ") else 1
        record |= {
            "offset": offset,
            "version": version,
            "captured_at": _parse_arc_timestamp(record["date"]),
        }

        # The declared length is valid only if the block is followed by a newline, a header or EOF.
        line = stream.readline()
        is_truncated = len(block) < int(record["length"])
        needs_resync = (
            is_truncated or bool(line.strip()) and not _match_header(line, version)
        )
        if needs_resync:
            stream.seek(block_start)
            line = stream.readline()
            yield record | {"error": "wrong declared length"}
        elif record["captured_at"] is None:
            yield record | {"error": "impossible date"}
        else:
            yield record | split_http_block(
                block, record["url"].lower().startswith("http")
            )


def convert_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC files at ``source`` to WARC files in the new directory ``target``.

    Version blocks map to ``warcinfo``, HTTP responses to ``response`` and anything else, such as
    DNS lookups, to ``resource``. Response payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first record by ``precedence`` (default: capture time) keeps the payload and
    the rest become ``revisit`` records. Nulls sort last, and ties are broken by file and offset.

    Returns one row per ARC record with ``record_id``, ``record_type`` and ``refers_to``, but no
    payload. Corrupt records are returned with their ``error`` and are not written. Empty payloads
    and duplicate records are retained, and an empty source directory produces no records.
    """
    index = materialize(
        _with_warc_type_and_id(read_arc(spark, source, with_payload=False))
    )
    precedence = col("captured_at") if precedence is None else precedence
    revisits = materialize(_find_revisits(index, min_revisit_bytes, precedence))

    def mark_revisits(records: DataFrame) -> DataFrame:
        record_type = when(isnotnull("refers_to"), "revisit").otherwise(
            col("record_type")
        )
        return adaptive_lookup_join(records, revisits, ["record_id"]).withColumn(
            "record_type", record_type
        )

    valid_records = _with_warc_type_and_id(read_arc(spark, source)).filter(
        isnull("error")
    )
    write_warc(mark_revisits(valid_records).select(_to_warc_record()), target)
    return mark_revisits(index).select(*index.columns, "refers_to")


def _match_header(line: bytes, version: int) -> re.Match | None:
    if line.startswith(_VERSION_BLOCK_PREFIX.encode()):
        return _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[1].fullmatch(
            line
        )
    return _HEADER_PATTERNS[version].fullmatch(line)


def _parse_arc_timestamp(digits: str) -> datetime | None:
    try:
        components = (int(digits[i : i + 2]) for i in range(4, len(digits), 2))
        return datetime(int(digits[:4]), *components)
    except ValueError:
        return None


def _with_warc_type_and_id(records: DataFrame) -> DataFrame:
    """Add each record's WARC type and a deterministic name-based UUID."""
    digest = sha1(concat_ws("#", "file", "offset"))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    record_type = (
        when(isnotnull("error"), None)
        .when(col("url").startswith(_VERSION_BLOCK_PREFIX), "warcinfo")
        .when(isnotnull("http_head"), "response")
        .otherwise("resource")
    )
    record_id = concat(lit("<urn:uuid:"), uuid, lit(">"))
    return records.withColumns({"record_id": record_id, "record_type": record_type})


def _find_revisits(index: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Return responses with duplicate payloads, each with the original's ID, URL and date."""
    candidates = index.filter("record_type = 'response'").filter(
        col("payload_bytes") >= min_bytes
    )
    sort_keys = [
        precedence.isNull().alias("is_last"),
        precedence.alias("rank"),
        "file",
        "offset",
    ]
    original = F.min(struct(*sort_keys, "record_id", "url", "captured_at")).alias(
        "first"
    )
    payload_groups = candidates.groupBy("payload_sha256").agg(
        original, count("*").alias("copies")
    )
    joined = adaptive_lookup_join(
        candidates, payload_groups.filter("copies > 1"), ["payload_sha256"]
    )
    return joined.filter(col("first.record_id") != col("record_id")).select(
        "record_id",
        col("first.record_id").alias("refers_to"),
        col("first.url").alias("first_url"),
        col("first.captured_at").alias("first_captured_at"),
    )


def _to_warc_record() -> Column:
    def escape_uri(name: str) -> Column:
        return replace(replace(name, lit(" "), lit("%20")), lit("\\x"), lit("%"))

    def format_date(name: str) -> Column:
        # Cast to string, since formatting a timestamp_ntz would convert via the session time zone.
        return concat(replace(col(name).cast("string"), lit(" "), lit("T")), lit("Z"))

    is_revisit = isnotnull("refers_to")
    is_capture = col("record_type") != "warcinfo"
    http_type = when(isnotnull("http_head"), "application/http; msgtype=response")
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": format_date("captured_at"),
        "WARC-Target-URI": when(is_capture, escape_uri("url")),
        "WARC-IP-Address": when(is_capture, nullif("ip_address", lit("0.0.0.0"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Refers-To-Target-URI": escape_uri("first_url"),
        "WARC-Refers-To-Date": format_date("first_captured_at"),
        "WARC-Payload-Digest": when(
            is_capture, concat(lit("sha256:"), "payload_sha256")
        ),
        "Content-Type": coalesce(
            http_type, declared_type, lit("application/octet-stream")
        ),
    }
    full_block = concat(coalesce("http_head", lit(b"")), "payload")
    return build_warc_record(
        headers, when(is_revisit, col("http_head")).otherwise(full_block)
    )
