"""Convert legacy ARC web archives to WARC 1.1 and deduplicate their payloads.

The ARC files are read twice. The first pass extracts headers and digests, which Spark uses to build the WARC
headers and find the first capture of each payload. The second pass rewrites each file with those headers. This way
only headers are shuffled, never payloads.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from base64 import b32encode
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.llm.archive_files import arc_records, read_arc, read_warc_files
from rankflow.llm.files import open_output_file
from rankflow.llm.tasks import Batches, map_batches
from rankflow.operators.joins import join_dimension
from rankflow.sources.filesystem import Location
from rankflow.sources.scratch import materialize
from rankflow.sources.sinks import require_paths_absent

MANIFEST_SCHEMA = "source string, name string, records long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_arc(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    *,
    precedence: Column | None = None,
    min_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Convert each ARC file at ``source_path`` to a gzipped WARC file in a new ``output_dir`` and return the manifest.

    Version blocks become ``warcinfo`` records, HTTP captures ``response`` records and other captures ``resource``
    records. Record IDs are name-based UUIDs of file and position, so they are stable across runs. Non-truncated
    responses with payloads of at least ``min_bytes`` are deduplicated: the first keeps its payload and duplicates
    become ``revisit`` records. Captures are ranked by ascending ``precedence`` (an expression over the columns of
    :func:`read_arc`), then by date, file and position.

    Empty payloads get no special handling, and large payloads are never truncated. Incomplete blocks are marked
    ``WARC-Truncated``, invalid dates default to the Unix epoch, and the first line of each unreadable run is kept in
    a ``metadata`` record. Read only the files listed in the manifest, as failed tasks may leave orphan files behind.
    """
    output_dir = Location(spark, output_dir).qualified()
    require_paths_absent(spark, output_dir)
    captures_df = materialize(
        _build_capture_metadata(read_arc(spark, source_path), precedence), "captures"
    )
    is_dedup_candidate = (
        (F.col("type") == "response")
        & ~F.col("truncated")
        & (F.col("payload_bytes") >= min_bytes)
    )
    first_capture = F.min_by(
        F.struct("id", "url", "date"),
        F.struct("precedence", "date", "file", "position"),
    )
    originals_df = (
        captures_df.filter(is_dedup_candidate)
        .groupBy("identity")
        .agg(first_capture.alias("original"))
    )
    is_revisit = is_dedup_candidate & (F.col("original.id") != F.col("id"))
    plan_cols = alias_columns(
        revisit=is_revisit, headers=_build_warc_headers(is_revisit)
    )
    plan_df = join_dimension(captures_df, originals_df, "identity").select(
        "file", "position", *plan_cols
    )

    # Header rows are small but expensive to process, so set the partition count to stop Spark from coalescing.
    num_partitions = max(captures_df.filter("position = 0").count(), 1)
    sorted_df = plan_df.repartitionByRange(num_partitions, "file").sortWithinPartitions(
        "file", "position"
    )
    map_batches(
        sorted_df,
        partial(_write_warc_files, f"{output_dir}/warc", level),
        MANIFEST_SCHEMA,
    ).write.parquet(f"{output_dir}/_manifest")
    return _read_manifest(spark, output_dir)


def read_converted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the WARC records written by :func:`convert_arc`, using one task per file."""
    manifest_df = _read_manifest(spark, output_dir)
    files_df = manifest_df.select(
        F.concat(
            F.lit(f"{Location(spark, output_dir).qualified()}/warc/"), "name"
        ).alias("path")
    )
    return read_warc_files(files_df.repartition(max(manifest_df.count(), 1)))


def _read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/_manifest")


def _build_capture_metadata(
    records_df: DataFrame, precedence: Column | None
) -> DataFrame:
    """Derive WARC metadata for each ARC record. The deduplication key is SHA-256, as SHA-1 collisions can be crafted."""
    timestamp = F.to_timestamp_ntz(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss"))
    is_valid_date = F.try_to_timestamp(
        F.concat(F.rpad("date", 14, "0"), F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    ).isNotNull()
    record_type = (
        F.when(F.col("problem") == "unreadable", "metadata")
        .when(F.col("url").startswith("filedesc://"), "warcinfo")
        .when(F.length("http_headers") > 0, "response")
        .otherwise("resource")
    )
    derived_cols = alias_columns(
        id=_record_id(F.concat_ws("#", "file", "position")),
        type=record_type,
        url=F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        date=F.when(
            is_valid_date, F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        ).otherwise(UNKNOWN_DATE),
        truncated=F.col("problem").eqNullSafe("truncated"),
        payload_bytes=F.length("payload"),
        identity=F.unhex(F.sha2("payload", 256)),
        precedence=F.lit(0) if precedence is None else precedence,
    )
    return records_df.select("file", "position", "ip", "mime", *derived_cols)


def _record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record ID."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digest, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _build_warc_headers(is_revisit: Column) -> Column:
    """Build the WARC header lines that do not depend on the block content. Fields with null values are omitted."""
    is_capture = F.col("type").isin("response", "resource")
    media_type = F.when(
        F.col("mime").rlike(r"^[\w.+-]+/[!-~]+\z"), F.col("mime")
    ).otherwise("application/octet-stream")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(
            is_capture & F.col("ip").rlike(r"^(?!0\.0\.0\.0)[\p{XDigit}.:]{3,}\z"),
            F.col("ip"),
        ),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.date")),
        "Content-Type": F.when(
            F.col("type") == "response", "application/http; msgtype=response"
        ).otherwise(media_type),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)


def _write_warc_files(folder: str, level: int, batches: Batches) -> Batches:
    """Zip each ARC file's records with their planned headers and write each record as a separate gzip member."""
    for source_path, plans in groupby(
        (plan for batch in batches for plan in batch.to_pylist()), itemgetter("file")
    ):
        filename = f"{posixpath.basename(source_path).partition('.')[0]}-{uuid.uuid4().hex[:12]}.warc.gz"
        with open_output_file(f"{folder}/{filename}") as file:
            for plan, record in zip(plans, arc_records(source_path), strict=True):
                file.write(
                    gzip.compress(_serialize_warc_record(plan, record), level, mtime=0)
                )
        yield pa.record_batch(
            {
                "source": [source_path],
                "name": [filename],
                "records": [record["position"] + 1],
            }
        )


def _serialize_warc_record(plan: dict, record: dict) -> bytes:
    block = record.get("http_headers", b"") + (
        b"" if plan["revisit"] else record["payload"]
    )
    header_lines = [
        plan["headers"].encode(),
        b"WARC-Block-Digest: sha1:" + b32encode(hashlib.sha1(block).digest()),
        b"WARC-Payload-Digest: sha1:"
        + b32encode(hashlib.sha1(record["payload"]).digest()),
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join([*header_lines, b"", block, b"", b""])
