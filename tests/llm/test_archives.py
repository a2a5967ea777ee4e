"""Tests for ARC to WARC conversion using hand-written files. All captures, including corrupt ones, are synthetic."""

import gzip
import hashlib
import uuid
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from rankflow.llm.archive_files import read_arc, read_warc, warc_records
from rankflow.llm.archives import convert_arc, read_converted

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# A payload containing a fake embedded record and non-text bytes.
FORGED_HEADER_PAYLOAD = b"\r\n\r\nhttp://forged.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\xff\x00WARC/1.1\r\n"
LARGE_PAYLOAD = bytes(range(256)) * 40_000


def make_arc_record(header, block):
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://a.example/with space 192.0.2.1 19961104142103 text/html",
        HTTP_HEADER + FORGED_HEADER_PAYLOAD,
    ),
    make_arc_record(
        "dns:a.example 0.0.0.0 19961399 no-type", b"a.example. IN A 192.0.2.1"
    ),
    make_arc_record(
        "http://a.example/empty 192.0.2.1 199611041422 text/html", HTTP_HEADER
    ),
    b"not a header\nnor this\n",
    make_arc_record(
        "http://a.example/long 192.0.2.1 19961104142300 image/gif",
        HTTP_HEADER + LARGE_PAYLOAD,
    ),
    make_arc_record(
        "http://a.example/cut 192.0.2.1 19961104142400 text/html",
        HTTP_HEADER + b"missing end",
    )[:-12],
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL IP-address\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19961001000000 text/html 200 abc - 100 two.arc",
        HTTP_HEADER + FORGED_HEADER_PAYLOAD,
    ),
    *[
        make_arc_record(
            "http://b.example/e 192.0.2.2 19970101000000 text/html 302 - http://c.example/ 9 two.arc",
            HTTP_HEADER,
        )
    ]
    * 2,
]


def sha1(data):
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def legacy(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("old crawl")
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (arc_dir / "zero.arc").write_bytes(b"")
    return str(arc_dir)


@pytest.fixture(scope="module")
def converted(spark, legacy, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("converted") / "out")
    assert sorted(
        row.records for row in convert_arc(spark, legacy, output).collect()
    ) == [4, 7]
    assert read_warc(spark, output).count() == 11
    return read_converted(spark, output).orderBy("file", "position").collect()


def test_parses_headers_by_arc_version(spark, legacy):
    records = read_arc(spark, legacy).orderBy("file", "position").collect()
    assert [row.version for row in records] == [1] * 7 + [2] * 4
    assert [row.problem for row in records[:7]] == [
        None,
        None,
        None,
        None,
        "unreadable",
        None,
        "truncated",
    ]
    assert (records[1].url, records[1].status, records[1].payload) == (
        "http://a.example/with space",
        None,
        FORGED_HEADER_PAYLOAD,
    )
    assert (records[9].status, records[9].location, records[9].length) == (
        "302",
        "http://c.example/",
        len(HTTP_HEADER),
    )


def test_generates_warc_types_dates_and_record_ids(converted):
    headers = [row.headers for row in converted]
    assert [fields["WARC-Type"] for fields in headers] == (
        "warcinfo revisit resource response metadata response response warcinfo response revisit revisit".split()
    )
    assert [fields["WARC-Date"] for fields in headers[1:4]] == [
        "1996-11-04T14:21:03Z",
        "1970-01-01T00:00:00Z",
        "1996-11-04T14:22:00Z",
    ]
    record_ids = {uuid.UUID(fields["WARC-Record-ID"].strip("<>")) for fields in headers}
    assert len(record_ids) == 11 and {
        record_id.version for record_id in record_ids
    } == {5}
    assert headers[1]["WARC-Target-URI"] == "http://a.example/with%20space"
    assert "WARC-IP-Address" not in headers[2] and "WARC-Truncated" in headers[6]


def test_deduplication_keeps_payload_in_earliest_capture(converted):
    revisit, original = converted[1], converted[8]
    assert (revisit.http_headers, revisit.payload, original.payload) == (
        HTTP_HEADER,
        b"",
        FORGED_HEADER_PAYLOAD,
    )
    assert revisit.headers["WARC-Refers-To"] == original.headers["WARC-Record-ID"]
    assert (
        revisit.headers["WARC-Payload-Digest"]
        == original.headers["WARC-Payload-Digest"]
        == sha1(FORGED_HEADER_PAYLOAD)
    )
    assert converted[5].payload == LARGE_PAYLOAD
    assert all(
        row.headers["WARC-Block-Digest"] == sha1(row.http_headers + row.payload)
        for row in converted
    )


def test_deduplication_respects_precedence_and_min_bytes(
    spark, legacy, converted, tmp_path
):
    convert_arc(
        spark, legacy, str(tmp_path / "out"), precedence=F.col("version"), min_bytes=1
    )
    headers = [
        row.headers
        for row in read_converted(spark, str(tmp_path / "out"))
        .orderBy("file", "position")
        .collect()
    ]
    assert [
        index
        for index, fields in enumerate(headers)
        if fields["WARC-Type"] == "revisit"
    ] == [8]
    assert [fields["WARC-Record-ID"] for fields in headers] == [
        row.headers["WARC-Record-ID"] for row in converted
    ]
    with pytest.raises(FileExistsError):
        convert_arc(spark, legacy, str(tmp_path / "out"))


def test_rejects_corrupt_warc_file(tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(ValueError, match="damaged"):
        list(warc_records(str(tmp_path / "cut.warc")))


def test_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "none"), str(tmp_path / "out")).count() == 0
    )
    assert read_converted(spark, str(tmp_path / "out")).count() == 0
