"""Jobs that ingest raw CSV files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.activities import LABEL
from rankflow.functions.codes import platform_number, whole_number
from rankflow.functions.columns import ColumnOrName, alias_columns
from rankflow.functions.times import log_date, log_timestamp
from rankflow.operators.joins import salted_join, compute_salt_counts, union_with_tag
from rankflow.operators.profiling import profile_columns
from rankflow.sources.csv_files import (
    read_by_header,
    read_with_inference,
    split_malformed_rows,
)
from rankflow.sources.filesystem import Location
from rankflow.sources.schemas import LAYOUTS, PAGE_VIEWS_SCHEMA
from rankflow.sources.scratch import materialize
from rankflow.sources.sinks import require_paths_absent
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Source, Tables

FILES_PER_LOAD = 10_000
# Log times with a larger absolute value would overflow a timestamp.
MAX_LOG_TIME_MS = 9 * 10**15


def ingest_displays_with_quarantine(
    spark: SparkSession, *, files: str, output: str, multiline: bool = False
) -> DataFrame:
    """Load the display log into a typed table partitioned by UTC date, and quarantine malformed rows.

    Writes Parquet to ``accepted`` and ``quarantined`` under ``output``. Other jobs read the former as the
    table ``displays``; the latter holds each row's raw text and rejection reason. Returns all rows as read back
    from both, with their ``status``.
    """
    accepted_path = f"{output}/accepted"
    quarantine_path = f"{output}/quarantined"
    require_paths_absent(spark, accepted_path, quarantine_path)
    layout = replace(LAYOUTS["displays"], multiline=multiline)
    raw = materialize(
        read_by_header(spark, files, layout.as_text(), malformed_column="raw_line"),
        "display-lines",
    )
    id_cols = {name: whole_number(name) for name in ("display_id", "document_id")}
    ts_ms, platform = whole_number("ts_ms"), platform_number("platform")
    ts_ms = F.when(ts_ms.between(-MAX_LOG_TIME_MS, MAX_LOG_TIME_MS), ts_ms)
    rejection_rules = {
        "wrong number of fields": F.isnotnull("raw_line"),
        "display_id is not an integer": F.isnull(id_cols["display_id"]),
        "document_id is not an integer": F.isnull(id_cols["document_id"]),
        "timestamp is not a log time": F.isnull(ts_ms),
        "platform is not a number": F.isnull(platform),
    }
    valid, malformed = split_malformed_rows(raw, rejection_rules)

    def select_typed_columns(df: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
        common_cols = alias_columns(
            display_id=id_cols["display_id"],
            uuid="uuid",
            document_id=id_cols["document_id"],
        )
        return df.select(
            *common_cols,
            *alias_columns(
                shown_at=log_timestamp(ts_ms), geo_location="geo_location", **extra_cols
            ),
        )

    accepted = select_typed_columns(
        valid,
        ts_ms=ts_ms,
        platform="platform",
        platform_number=platform,
        display_date=log_date(ts_ms),
    )
    accepted.write.parquet(accepted_path, partitionBy="display_date")
    malformed.write.parquet(quarantine_path)
    loaded = spark.read.schema(accepted.schema).parquet(accepted_path)
    outputs = {
        "accepted": loaded.withColumn("platform", F.col("platform_number")),
        "quarantined": select_typed_columns(
            spark.read.schema(malformed.schema).parquet(quarantine_path),
            raw_platform="platform",
        ),
    }
    return union_with_tag(outputs, "status").select(
        "display_id",
        "uuid",
        "document_id",
        "shown_at",
        "platform",
        "geo_location",
        "status",
        "raw_platform",
    )


def ingest_page_views_by_header(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    multiline: bool = False,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Incrementally load new page view files into the stored table at ``output``, partitioned by UTC date.

    Columns are resolved by header name in each file. Each batch's rows and file names are committed
    atomically, so every file is loaded exactly once, even after a restart. Returns the full table, which other
    jobs read as ``page_views``.
    """
    table = StoredTable(
        spark, output, f"{PAGE_VIEWS_SCHEMA}, view_date date", partition_by="view_date"
    )
    loaded_files = {file for commit in table.commits for file in commit.notes["files"]}
    new_files = [
        file for file in Location(spark, files).data_files() if file not in loaded_files
    ]
    for start in range(0, len(new_files), files_per_load):
        batch_files = new_files[start : start + files_per_load]
        views = read_by_header(
            spark, batch_files, replace(LAYOUTS["page_views"], multiline=multiline)
        )
        table.append(
            views.withColumn("view_date", log_date("ts_ms")),
            len(table.commits),
            files=batch_files,
        )
    return table.read()


def ingest_search_files(spark: SparkSession, source: Source) -> DataFrame:
    """Union ``search_train`` and ``search_test`` (ISO-8859-1) and join the product descriptions (UTF-8)."""
    tables = Tables(spark, source)
    pairs = union_with_tag(
        {False: tables["search_train"], True: tables["search_test"]}, "is_test"
    )
    salt_counts = compute_salt_counts(pairs, "product_uid")
    return salted_join(
        pairs, tables["product_descriptions"], "product_uid", salt_counts, row_id="id"
    ).select(
        "id",
        "product_uid",
        "is_test",
        "product_title",
        "search_term",
        "relevance",
        "product_description",
    )


def ingest_activity_files(
    spark: SparkSession, source: Source, *, multiline: bool = False
) -> DataFrame:
    """Read the CSV inputs ``act_train``, ``act_test`` and ``people`` and profile all their columns.

    Types are inferred for columns not in the declared schema. Fails unless training and test have the same
    columns apart from ``outcome``.
    """
    tables, inputs = Tables(spark, source), {}
    for name in ("act_train", "act_test", "people"):
        if name not in tables:
            raise FileNotFoundError(f"There is no table {name} in {source}")
        inputs[name] = read_with_inference(
            spark, tables.path_of(name), replace(LAYOUTS[name], multiline=multiline)
        )
    mismatched_cols = set(inputs["act_train"].columns) ^ {
        *inputs["act_test"].columns,
        LABEL,
    }
    if mismatched_cols:
        raise ValueError(
            f"Training and test activities differ in the columns {sorted(mismatched_cols)}"
        )
    return profile_columns(inputs)
