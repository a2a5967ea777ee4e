"""Read plain or gzipped ARC and WARC files into DataFrames. Each task streams its files one record at a time."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankflow.llm.files import open_input_file
from rankflow.llm.tasks import CHUNK_BYTES, Batches, map_batches

# Record header fields for each ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: (
        "url",
        "ip",
        "date",
        "mime",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
ARC_RECORD_SCHEMA = (
    "file string, position long, version int, url string, ip string, date string, mime string, status string, "
    "checksum string, location string, length long, problem string, http_headers binary, payload binary"
)
WARC_RECORD_SCHEMA = "file string, position long, headers map<string, string>, http_headers binary, payload binary"

MAX_LINE_BYTES = 2**20
RECORDS_PER_BATCH = 2_000
_HTTP_HEADERS = re.compile(rb"HTTP/.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at ``path`` into one row per record, including version blocks.

    ``position`` is the record's index within its ``file``. Header fields that the ARC version does not define are
    null. Each block is read to its declared length, regardless of content, and split into ``http_headers`` and
    ``payload``. ``problem`` is ``truncated`` if the file ends mid-block. Consecutive malformed header lines produce
    one ``unreadable`` row, and parsing resumes at the next valid header. Empty files and directories produce no rows.
    """
    return _read_archives(spark, path, arc_records, ARC_RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record, with a ``headers`` map. Corrupt files raise an error."""
    return _read_archives(spark, path, warc_records, WARC_RECORD_SCHEMA)


def read_warc_files(files_df: DataFrame) -> DataFrame:
    """Read the WARC files listed in the ``path`` column of ``files_df``. See :func:`read_warc`."""
    return _parse_archives(files_df.select("path"), warc_records, WARC_RECORD_SCHEMA)


def arc_records(path: str) -> Iterator[dict]:
    """Yield the records of one ARC file. Each version block determines how subsequent headers are parsed."""
    with _open_archive(path) as stream:
        version, position, resyncing = 1, 0, False
        while line := stream.readline(MAX_LINE_BYTES):
            if line.isspace():
                continue
            if line.startswith(b"filedesc://"):
                version = 2 if _parse_arc_header(line, 2) else 1
            record = {"file": path, "position": position, "version": version}
            if header := _parse_arc_header(line, version):
                block = _read_block(stream, header["length"])
                problem = "truncated" if len(block) < header["length"] else None
                yield record | header | _split_http_block(block) | {"problem": problem}
            elif not resyncing:
                yield record | {"problem": "unreadable", "payload": line}
            position += bool(header) or not resyncing
            resyncing = not header


def warc_records(path: str) -> Iterator[dict]:
    """Yield the records of one WARC file."""
    with _open_archive(path) as stream:
        version_lines = (
            line
            for line in iter(lambda: stream.readline(MAX_LINE_BYTES), b"")
            if not line.isspace()
        )
        for position, version_line in enumerate(version_lines):
            headers, name = {}, ""
            while (
                line := stream.readline(MAX_LINE_BYTES)
                .decode(errors="replace")
                .rstrip("\r\n")
            ):
                if line[0] in " \t" and name:
                    headers[name] += f" {line.strip()}"
                else:
                    name, _, value = line.partition(":")
                    headers[name] = value.strip()
            length = {name.lower(): value for name, value in headers.items()}.get(
                "content-length", ""
            )
            block = _read_block(stream, int(length)) if length.isdecimal() else None
            if (
                not version_line.startswith(b"WARC/")
                or block is None
                or len(block) < int(length)
            ):
                raise ValueError(f"Record {position} of {path} is damaged")
            yield {
                "file": path,
                "position": position,
                "headers": headers,
            } | _split_http_block(block)


def _parse_arc_header(line: bytes, version: int) -> dict | None:
    """Parse a header line, or return None if invalid. Split from the right, as legacy crawlers left spaces in URLs."""
    field_names = ARC_FIELDS[version]
    fields = dict(
        zip(
            field_names,
            line.decode(errors="replace").rstrip().rsplit(" ", len(field_names) - 1),
        )
    )
    if re.fullmatch("[0-9]{1,18}", fields.get("length", "")) and re.fullmatch(
        "[0-9]{8,14}", fields["date"]
    ):
        return fields | {"length": int(fields["length"])}
    return None


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge up-front allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_http_block(block: bytes) -> dict[str, bytes]:
    header_end = match.end() if (match := _HTTP_HEADERS.match(block)) else 0
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


@contextmanager
def _open_archive(path: str) -> Iterator[io.BufferedIOBase]:
    with io.BufferedReader(open_input_file(path), 2**20) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2)[:2] == b"\x1f\x8b"
            else file
        )


def _read_archives(
    spark: SparkSession,
    path: str,
    read_records: Callable[[str], Iterable[dict]],
    schema: str,
) -> DataFrame:
    # Spark lists the files and partitions them by size. Selecting only the path avoids loading their contents.
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    return _parse_archives(
        files_df, lambda file_uri: read_records(unquote(file_uri)), schema
    )


def _parse_archives(
    files_df: DataFrame, read_records: Callable[[str], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for record in chain.from_iterable(map(read_records, paths)):
            records.append(record)
            buffered_bytes += len(record["payload"])
            if buffered_bytes >= CHUNK_BYTES or len(records) == RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(files_df, parse_partition, schema)
