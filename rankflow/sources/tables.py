"""Look up and read a job's input tables by name."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from os import PathLike
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.codes import whole_number
from rankflow.reporting import log
from rankflow.sources.csv_files import read_by_header, read_by_position
from rankflow.sources.filesystem import Location, input_files
from rankflow.sources.schemas import LAYOUTS
from rankflow.sources.stored_table import StoredTable

Source = str | PathLike | Mapping[str, str]

SUFFIXES = (".parquet", ".csv", ".csv.gz", "")

# Tables that may be split across several inputs. The available inputs are unioned by column name.
UNION_SOURCES = {
    "documents_tags": ("documents_topics", "documents_categories"),
    "search_pairs": ("search_train", "search_test"),
    "activities": ("act_train", "act_test"),
}
TAG_KINDS = {"documents_topics": "topic", "documents_categories": "category"}
# Key columns of stored tables that must be deduplicated to the latest row per key on read.
STORED_KEYS = {"ad_rates": ("ad_id",)}
# Precomputed substitutes for other tables. They may be stale, so they need an explicit path and are never auto-discovered.
PRECOMPUTED_TABLES = ("ad_rates", "landing_visitors", "visitor_sets", "top_categories")


class Tables:
    """Catalog of input tables with their declared schemas, accessed by name: ``tables["clicks_train"]``.

    ``source`` is a directory containing ``<table>.parquet`` or ``<table>.csv``, or a mapping from table names
    to paths. A path may point to a stored table, Parquet (partitioned or not) or CSV with a header. CSV
    columns are resolved by header name, except for tables in ``by_position``, which follow the schema order.
    """

    def __init__(
        self, spark: SparkSession, source: Source, by_position: Collection[str] = ()
    ) -> None:
        self.spark = spark
        self._source = source
        self._by_position = by_position
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return self.path_of(name) is not None

    def path_of(self, name: str) -> str | None:
        """Return the table's path, or ``None`` if it is not in the source."""
        if isinstance(self._source, Mapping):
            return str(self._source[name]) if name in self._source else None
        if name in PRECOMPUTED_TABLES:
            return None
        candidates = (
            Location(self.spark, f"{self._source}/{name}{suffix}")
            for suffix in SUFFIXES
        )
        return next(
            (str(candidate) for candidate in candidates if candidate.exists()), None
        )

    def files(self, name: str) -> dict[str, int]:
        """Return file sizes keyed by path relative to the table root. The key is empty for a single-file table."""
        if (path := self.path_of(name)) is None:
            raise FileNotFoundError(
                f"There is no table {name} in {self._source or 'the source'}"
            )
        root = Location(self.spark, path).plain_path()
        active_files = set(map(_uri_to_path, input_files(self[name])))
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        sizes = (
            (_uri_to_path(uri), size)
            for uri, size in listing.select("path", "length").collect()
        )
        return {
            file.removeprefix(root): size
            for file, size in sizes
            if file in active_files
        }

    def read_files(self, name: str, relative_paths: Collection[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files` without opening any others."""
        layout = LAYOUTS[name]
        path = self.path_of(name).rstrip("/")
        file_paths = [path + file for file in relative_paths]
        if not file_paths:
            return self[name].limit(0)
        if not file_paths[0].endswith(".parquet"):
            return self._read_csv(name, file_paths)
        options = {} if file_paths == [path] else {"basePath": path}
        return (
            self.spark.read.schema(layout.schema)
            .options(**options)
            .parquet(*file_paths)
            .selectExpr(layout.columns)
        )

    def register(self, *names: str) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _open(self, name: str) -> DataFrame:
        layout, path = LAYOUTS[name], self.path_of(name)
        if path is None:
            return self._stack_parts(name)
        if name in PRECOMPUTED_TABLES:
            log.info("Using the prepared table %s at %s", name, path)
        if StoredTable.exists(self.spark, path):
            return StoredTable(
                self.spark, path, layout.schema, STORED_KEYS.get(name, ())
            ).read()
        if path.endswith(".parquet") or (
            Location(self.spark, path).any_data_file() or ""
        ).endswith(".parquet"):
            return (
                self.spark.read.schema(layout.schema)
                .parquet(path)
                .selectExpr(layout.columns)
            )
        return self._read_csv(name, path)

    def _read_csv(self, name: str, path: str | list[str]) -> DataFrame:
        layout = LAYOUTS[name]
        read = read_by_position if name in self._by_position else read_by_header
        if id_column := layout.row_id:
            raw_df = read(self.spark, path, layout.as_text()).filter(
                F.isnotnull(whole_number(id_column))
            )
            return raw_df.select(
                [F.col(field.name).cast(field.dataType) for field in layout.struct]
            )
        return read(self.spark, path, layout)

    def _stack_parts(self, name: str) -> DataFrame:
        parts = [
            self._part(part).to(LAYOUTS[name].struct)
            for part in UNION_SOURCES.get(name, ())
            if part in self
        ]
        if not parts:
            raise FileNotFoundError(
                f"There is no table {name} in {self._source or 'the source'}"
            )
        return reduce(DataFrame.union, parts)

    def _part(self, name: str) -> DataFrame:
        if name not in TAG_KINDS:
            return self[name]
        kind = TAG_KINDS[name]
        return self[name].select(
            "document_id",
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("tag_id"),
            "confidence_level",
        )


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
