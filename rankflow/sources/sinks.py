"""File sinks. Each writes a directory of part files in parallel and never overwrites an existing path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rankflow.functions.codes import pack_ids
from rankflow.functions.columns import ColumnOrName
from rankflow.reporting import LATER_VIEWS_NOTICE, uses_later_views
from rankflow.sources.filesystem import Location

NOTICE_FILE = "_USES_LATER_VIEWS"


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any output path already exists. Long-running jobs call this first to fail fast."""
    for path in filter(None, paths):
        if Location(spark, path).exists():
            raise FileExistsError(f"{path} already exists; choose a new output path")


def write_csv(
    df: DataFrame, path: str, header: bool = True, encoding: str = "UTF-8"
) -> None:
    """Write RFC 4180 CSV. Strings are preserved exactly, nulls become empty fields and arrays are space-separated."""
    require_paths_absent(df.sparkSession, path)
    packed_arrays = {
        column.name: pack_ids(column.name)
        for column in df.schema
        if isinstance(column.dataType, ArrayType)
    }
    df.withColumns(packed_arrays).write.csv(
        str(path),
        header=header,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    _write_notice_file(df, path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet."""
    require_paths_absent(df.sparkSession, path)
    df.write.parquet(str(path))
    _write_notice_file(df, path)


def write_lines(df: DataFrame, line_column: ColumnOrName, path: str) -> None:
    """Write one line of text per row, without a header."""
    require_paths_absent(df.sparkSession, path)
    df.select(line_column).write.text(str(path))
    _write_notice_file(df, path)


def write_ranked_lines(ranked_lists: DataFrame, path: str) -> None:
    """Write ranked lists as headerless lines in the format ``display_id,ad ad ad``."""
    write_lines(ranked_lists, F.concat_ws(",", "display_id", "ad_ids"), path)


def write_ranked_csv(ranked_lists: DataFrame, path: str) -> None:
    """Write ranked lists as CSV with the header ``display_id,ad_id``."""
    write_csv(ranked_lists.select("display_id", F.col("ad_ids").alias("ad_id")), path)


def _write_notice_file(df: DataFrame, path: str) -> None:
    if uses_later_views(df):
        (Location(df.sparkSession, path) / NOTICE_FILE).publish_line(LATER_VIEWS_NOTICE)
