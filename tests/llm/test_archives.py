"""All archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import uuid
import zlib
from datetime import datetime
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from riskframe.llm.arc import convert_to_warc, parse_arc
from riskframe.llm.archive_files import get_http_header
from riskframe.llm.queries import convert_page_archives
from riskframe.llm.warc import parse_warc, read_warc
from tests.support import assert_same_rows

# This local time does not exist in the test session's time zone (DST gap).
DATE = "20010401023000"
PAGE = (
    b"<p>\xff\x00\r\n\r\nhttp://b.example/ 192.0.2.9 20010101000000 text/html 3\nWARC/1.1\n"
    * 3
)


def record(
    version: int, url: str, block: bytes, date: str = DATE, surplus: int = 0
) -> bytes:
    v2_fields = " 200 - http://moved.example/ 0 old.arc" if version == 2 else ""
    header_line = (
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block) + surplus}\n"
    )
    return header_line.encode() + block + b"\n"


def version_block(version: int) -> bytes:
    return record(
        version, "filedesc://old.arc", b"%d 0 test\nURL IP-address\n" % version
    )


def http_response(payload: bytes, page: object = "") -> bytes:
    return f"HTTP/1.0 200 OK\r\nPage: {page}\r\n\r\n".encode() + payload


def write_archive_folder(tmp_path: Path, **files: bytes) -> tuple[str, str]:
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / f"{name}.arc").write_bytes(content)
    return str(tmp_path / "arc"), str(tmp_path / "warc")


def read_warc_records(folder: str) -> list[tuple[dict, bytes]]:
    """Return (headers, block) for each gzip member, asserting that it is one complete record."""
    records = []
    for path in Path(folder).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            member = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if member:
                raw_headers, _, block = member.partition(b"\r\n\r\n")
                version_line, *lines = raw_headers.decode().split("\r\n")
                assert version_line == "WARC/1.1" and block.endswith(b"\r\n\r\n")
                records.append(
                    (dict(line.split(": ", 1) for line in lines), block[:-4])
                )
    return records


def test_parses_headers_using_preceding_version_block():
    url = "http://a.example/a b"
    data = b"".join(
        version_block(v) + record(v, url, http_response(PAGE)) for v in (2, 1)
    )
    _, v2_record, _, v1_record = parse_arc(BytesIO(data))
    assert (v2_record["version"], v2_record["location"], v2_record["checksum"]) == (
        2,
        "http://moved.example/",
        None,
    )
    assert v1_record["version"] == 1 and "location" not in v1_record
    for parsed in (v1_record, v2_record):
        assert (parsed["url"], parsed["content_type"]) == (
            "http://a.example/a b",
            "text/plain",
        )
        assert (parsed["captured_at"], parsed["payload"]) == (
            datetime(2001, 4, 1, 2, 30),
            PAGE,
        )
        assert data[parsed["offset"] :].startswith(b"http://a.example/")


def test_parsers_report_corrupt_records_and_continue():
    valid_arc = record(1, "dns:good.example", b"fine")
    corrupt_records = [
        b"not a header\nnor this\n",
        record(1, "dns:short.example", b"0123456789", surplus=-4),
        record(1, "dns:long.example", b"0123456789", surplus=9),
        record(1, "dns:date.example", b"", date="20011332000000"),
        record(1, "dns:cut.example", b"0123456789", surplus=9_999),
    ]
    parsed = list(
        parse_arc(BytesIO(b"".join(corrupt + valid_arc for corrupt in corrupt_records)))
    )
    assert [entry["payload"] for entry in parsed[1::2]] == [b"fine"] * 5
    bad_length = "wrong declared length"
    errors = [
        "no header line of version 1",
        bad_length,
        bad_length,
        "impossible date",
        bad_length,
    ]
    assert [entry["error"] for entry in parsed[::2]] == errors

    valid_warc = (
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    )
    parsed = list(
        parse_warc(
            BytesIO(b"junk\n" + valid_warc.replace(b": 2", b": 30") + valid_warc)
        )
    )
    assert [entry.get("error") for entry in parsed] == [
        "no record begins here",
        bad_length,
        None,
    ]
    assert (parsed[2]["record_type"], parsed[2]["payload"]) == ("resource", b"ok")


def test_conversion_sets_record_ids_dates_types_and_digests(spark, tmp_path):
    large_payload = b"x" * (17 * 2**20)
    v1_records = [
        version_block(1),
        record(1, "http://later.example/", http_response(PAGE), date="200502030405"),
        record(1, "dns:a.example", b"192.0.2.1"),
        record(1, "http://huge.example/", http_response(large_payload)),
    ]
    v2_records = [
        version_block(2),
        record(2, "http://early.example/a b", http_response(PAGE, 7)),
        b"junk\n",
    ]
    gzipped = b"".join(map(gzip.compress, v2_records))
    source, target = write_archive_folder(
        tmp_path, a=b"".join(v1_records), b=gzipped, c=gzipped[:20], d=b""
    )
    index = convert_to_warc(spark, source, target).collect()
    assert sum(row.error is not None for row in index) == 2

    records = read_warc_records(target)
    ids = {headers["WARC-Record-ID"] for headers, _ in records}
    assert len(records) == 6 and ids == {
        row.record_id for row in index if row.error is None
    }
    assert {uuid.UUID(record_id.strip("<>")).version for record_id in ids} == {
        5
    } and len(ids) == 6
    for headers, block in records:
        assert int(headers["Content-Length"]) == len(block)
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    by_url = {
        headers.get("WARC-Target-URI"): (headers, block) for headers, block in records
    }
    original, original_block = by_url["http://early.example/a%20b"]
    revisit, revisit_block = by_url["http://later.example/"]
    assert (original_block, revisit_block) == (
        http_response(PAGE, 7),
        http_response(b""),
    )
    assert (original["WARC-Type"], original["WARC-Date"]) == (
        "response",
        "2001-04-01T02:30:00Z",
    )
    assert (revisit["WARC-Type"], revisit["WARC-Date"]) == (
        "revisit",
        "2005-02-03T04:05:00Z",
    )
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert (
        revisit["WARC-Payload-Digest"] == f"sha256:{hashlib.sha256(PAGE).hexdigest()}"
    )
    assert by_url["dns:a.example"][0]["WARC-Type"] == "resource"
    assert by_url[None][0]["WARC-Type"] == "warcinfo"

    responses_df = read_warc(spark, target).filter("record_type = 'response'")
    assert_same_rows(
        responses_df.select(get_http_header("PAGE"), "payload"),
        [("7", PAGE), (None, large_payload)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        convert_to_warc(spark, source, target)


def test_deduplicates_payloads_of_at_least_100_bytes_keeping_lowest_page(
    spark, as_if_large, tmp_path
):
    large, small = b"a" * 100, b"a" * 99
    pages = [(large, page) for page in [*range(60, 4, -1), 5, ""]]
    pages += [(small, 1), (small, 2), (b"", 3)]
    records = [record(1, "http://a.example/", http_response(*page)) for page in pages]
    folders = write_archive_folder(
        tmp_path, a=b"".join(records[::2]), b=b"".join(records[1::2])
    )

    def make_row(page: int | None, payload: bytes, *extra_fields: object) -> tuple:
        return (page, len(payload), hashlib.sha256(payload).hexdigest(), *extra_fields)

    expected = [make_row(page, large, "revisit", 5) for page in [*range(5, 61), None]]
    responses = [(5, large), (1, small), (2, small), (3, b"")]
    expected += [make_row(*response, "response", None) for response in responses]
    assert_same_rows(convert_page_archives(spark, *folders, "Page"), expected)


def test_empty_archive_folder_returns_no_records(spark, tmp_path):
    assert (
        convert_page_archives(spark, *write_archive_folder(tmp_path), "Page").collect()
        == []
    )
