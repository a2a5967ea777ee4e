"""CSV readers. Quoting follows RFC 4180, whitespace is preserved, and empty fields are read as null.

A value that cannot be parsed as its declared type fails the read. To quarantine such rows instead, read the
columns as strings and use :func:`split_malformed_rows`.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rankflow.sources.filesystem import Location, first_lines

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
GLOB_CHARACTER = re.compile(r"[\\*?{}\[\]]")
# Above this file count, headers are read on the executors instead of the driver.
MAX_DIRECT_HEADERS = 1_000
# Force one partition per file: small files are not combined and large files are not split.
TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
}


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a required column."""


@dataclass(frozen=True)
class CsvLayout:
    """Schema and format options for a CSV input.

    Attributes:
        schema: The columns to read and their types, as DDL.
        aliases: Alternative header names, as ``{header name: column}``.
        optional: Columns that are filled with null if missing from a file.
        row_id: The row identifier column. Lines where it is not an integer are skipped as non-data lines.
        encoding: The character encoding of the files.
        multiline: Whether quoted fields may contain line breaks. Multiline files are not splittable.
    """

    schema: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: Collection[str] = ()
    row_id: str | None = None
    encoding: str = "UTF-8"
    multiline: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return [declaration.split()[0] for declaration in self.schema.split(",")]

    @property
    def struct(self) -> StructType:
        """The parsed schema. Requires an active Spark session."""
        return StructType.fromDDL(self.schema)

    def as_text(self) -> CsvLayout:
        """Return a copy that reads every column as a string, so that the raw values can be validated."""
        return replace(
            self, schema=", ".join(f"{name} string" for name in self.columns)
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured for this layout that expects a header line."""
        return spark.read.options(
            header=True,
            escape='"',
            mode="FAILFAST",
            encoding=self.encoding,
            multiLine=self.multiline,
        )


def read_by_position(
    spark: SparkSession, path: str, layout: CsvLayout, header: bool = True
) -> DataFrame:
    """Read the columns in their declared order. With ``header``, the first line of every file is skipped."""
    return layout.reader(spark).csv(str(path), schema=layout.schema, header=header)


def read_by_header(
    spark: SparkSession,
    files: str | Sequence[str],
    layout: CsvLayout,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read the declared columns by header name from each file, ignoring any others.

    ``files`` is a list of files, or one file, directory or glob. Files with identical headers share one scan.
    If ``malformed_column`` is set, corrupt records are stored in that column instead of failing the read.
    """
    schema = layout.struct
    extra_fields = (
        [StructField(malformed_column, StringType())] if malformed_column else []
    )
    dfs = []
    for header, paths in _group_files_by_header(spark, files, layout).items():
        names = [layout.aliases.get(name, name) for name in header]
        missing = [
            name
            for name in schema.names
            if name not in names and name not in layout.optional
        ]
        if missing:
            column_labels = {
                column: f"{alias} (or {column})"
                for alias, column in layout.aliases.items()
            }
            missing_labels = ", ".join(
                column_labels.get(name, name) for name in missing
            )
            raise MissingColumnError(
                f"{paths[0]} lacks {missing_labels}; its header is {','.join(header)}"
            )
        fields = [
            (
                StructField(header[position], schema[name].dataType)
                if name in schema.names and names.index(name) == position
                else StructField(f"_ignored_{position}", StringType())
            )
            for position, name in enumerate(names)
        ]
        reader = layout.reader(spark).schema(StructType(fields + extra_fields))
        if malformed_column:
            reader = reader.options(
                mode="PERMISSIVE", columnNameOfCorruptRecord=malformed_column
            )
        df = reader.csv(paths).withColumnsRenamed(dict(layout.aliases))
        dfs.append(df.to(StructType(schema.fields + extra_fields)))
    if not dfs:
        return spark.createDataFrame(
            [], StructType(schema.fields + extra_fields)
        ).limit(0)
    return reduce(DataFrame.unionByName, dfs)


def read_with_inference(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read all columns, using declared types where available and inferring the rest.

    Schema inference takes an extra pass over the files, so it runs only if a column is undeclared.
    """
    fields_by_name = {column.name: column for column in layout.struct}
    files_by_header = _group_files_by_header(spark, path, layout)
    if len(files_by_header) != 1:
        raise ValueError(
            f"The files in {path} must share one header, but have {len(files_by_header)}"
        )
    [(header, files)] = files_by_header.items()
    names = [layout.aliases.get(name, name) for name in header]
    if not fields_by_name.keys() >= set(names):
        inferred_schema = layout.reader(spark).csv(files, inferSchema=True).schema
        fields_by_name = dict(zip(names, inferred_schema)) | fields_by_name
    schema = StructType(
        [
            StructField(raw_name, fields_by_name[name].dataType)
            for raw_name, name in zip(header, names)
        ]
    )
    return layout.reader(spark).csv(files, schema=schema).toDF(*names)


def split_malformed_rows(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and malformed rows. Malformed rows get a ``reason`` column naming their first error."""
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in error_conditions.items()]
    )
    return df.filter(reason.isNull()), df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )


def _group_files_by_header(
    spark: SparkSession, files: str | Sequence[str], layout: CsvLayout
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. Only the start of each file is read, so this costs about as much as a listing."""
    paths = (
        list(files)
        if isinstance(files, (list, tuple))
        else Location(spark, files).data_files()
    )
    files_by_header = defaultdict(list)
    for path, line in _read_header_lines(spark, paths, layout.encoding):
        if line is not None:
            header = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)]))
            files_by_header[tuple(header)].append(_escape_glob(path))
    return files_by_header


def _read_header_lines(
    spark: SparkSession, paths: list[str], encoding: str
) -> Iterable[tuple[str, str | None]]:
    """Return ``(path, first line)`` pairs. Executors are used only for encodings with an ASCII-compatible newline."""
    if len(paths) <= MAX_DIRECT_HEADERS or "\n".encode(encoding) != b"\n":
        return zip(paths, first_lines(spark, paths, encoding))
    isolated_session = spark.newSession()
    for name, value in TASK_PER_FILE_SETTINGS.items():
        isolated_session.conf.set(name, value)
    # Pass the original session's config as reader options to preserve its file system settings.
    lines = isolated_session.read.options(**spark.conf.getAll).text(
        [_escape_glob(path) for path in paths]
    )
    file_lines = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS line"
    )
    first_rows = file_lines.mapInArrow(
        lambda batches: (batch.slice(0, 1) for batch in islice(batches, 1)),
        file_lines.schema,
    )
    header_rows = first_rows.filter("file_block_start = 0").collect()
    return sorted(
        (unquote(uri), line.decode(encoding, "replace")) for uri, _, line in header_rows
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", path)
