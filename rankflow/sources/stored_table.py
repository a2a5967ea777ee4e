"""A versioned Parquet table that persists between runs and is updated one named batch at a time."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankflow.sources.filesystem import Location, first_lines

COMMITS_FOLDER = "_commits"
MAX_UPSERT_FOLDERS = 16
VERSION_DIGITS = 10
# Every Nth commit record is a checkpoint of all earlier ones, so opening a table reads at most N files.
RECORDS_PER_SUMMARY = 64


@dataclass(frozen=True)
class Commit:
    """The commit record for one batch. ``complete`` means that its directory is a full snapshot of the table."""

    batch: str
    folder: str
    complete: bool
    notes: Mapping[str, object]


class StoredTable:
    """A table that applies each batch exactly once, even if a run is interrupted.

    Each batch is written to its own directory and becomes visible only once its record appears in ``_commits``.
    A run that fails before committing leaves an orphan directory that is never read, and already committed
    batches are skipped. Files are never overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._partition_by = partition_by
        self._records = Location(spark, f"{self.path}/{COMMITS_FOLDER}")
        self.commits = self._read_commits()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a stored table exists at ``path``."""
        return Location(spark, f"{path}/{COMMITS_FOLDER}").exists()

    def create(self) -> None:
        """Create the commit log before any data is written, so that readers do not treat the path as plain Parquet."""
        self._records.make_folder()

    def __contains__(self, batch_id: object) -> bool:
        return any(commit.batch == str(batch_id) for commit in self.commits)

    def live_commits(self) -> list[Commit]:
        """Return the commits from the latest full snapshot onward, or all commits if there is no snapshot."""
        return self.commits[
            max(
                (i for i, commit in enumerate(self.commits) if commit.complete),
                default=0,
            ) :
        ]

    def live_folders(self) -> list[str]:
        """Return the data directories of the current table version. Older ones are needed only for :meth:`history`."""
        return [commit.folder for commit in self.live_commits()]

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows. For a keyed table, return the latest row per key.

        ``keys_of`` filters the table to that DataFrame's keys first, which avoids deduplicating all other keys.
        """
        folders = self.live_folders()
        df = self._scan(folders)
        if keys_of is not None:
            df = df.join(keys_of.select(self.keys), self.keys, "left_semi")
        return (self._newest(df) if self.keys and len(folders) > 1 else df).select(
            self._columns.names
        )

    def history(self) -> DataFrame:
        """Return the rows of all committed batches, including superseded rows."""
        return self.written_by(*[commit.batch for commit in self.commits])

    def written_by(self, *batch_ids: object) -> DataFrame:
        """Return the rows written by the given batches."""
        requested_ids = set(map(str, batch_ids))
        folders = [
            commit.folder for commit in self.commits if commit.batch in requested_ids
        ]
        return self._scan(folders).select(self._columns.names)

    def append(self, rows: DataFrame, batch_id: object, **metadata: object) -> None:
        """Append rows. As in :meth:`replace` and :meth:`upsert`, ``metadata`` is stored in the commit's ``notes``."""
        self._commit(rows, batch_id, False, metadata)

    def replace(self, rows: DataFrame, batch_id: object, **metadata: object) -> None:
        """Replace the table's contents with ``rows``, which may be derived from :meth:`read`."""
        self._commit(rows, batch_id, True, metadata)

    def upsert(self, rows: DataFrame, batch_id: object, **metadata: object) -> None:
        """Update existing keys and insert new ones. ``rows`` must have one row per key.

        Only the changed rows are written, except when the table is periodically compacted to keep
        reads cheap.
        """
        if not self.keys:
            raise ValueError("Only a table with keys can be upserted into")
        if len(self.live_folders()) < MAX_UPSERT_FOLDERS:
            self.append(rows, batch_id, **metadata)
        else:
            updates = rows.to(self._columns).withColumn(
                "version", F.lit(self._next_version())
            )
            self.replace(
                self._newest(self._scan(self.live_folders()).unionByName(updates)),
                batch_id,
                **metadata,
            )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        # A per-column max_by on a numeric version lets Spark use hash aggregation instead of sort aggregation.
        version = F.substring("version", 1, VERSION_DIGITS).cast("bigint")
        latest_values = [
            F.max_by(name, version).alias(name)
            for name in self._columns.names
            if name not in self.keys
        ]
        return versioned_df.groupBy(self.keys).agg(*latest_values)

    def _record(self, number: int) -> Location:
        return self._records / f"{number:0{VERSION_DIGITS}}.json"

    def _read_commits(self) -> list[Commit]:
        """Load the commit log. Versions are contiguous, so exponential search finds the latest without a listing."""
        upper_bound = 1
        while self._record(upper_bound - 1).exists():
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda number: not self._record(number).exists(),
        )
        checkpoint_version = (
            max(count - 1, 0) // RECORDS_PER_SUMMARY * RECORDS_PER_SUMMARY
        )
        lines = first_lines(
            self.spark,
            [str(self._record(number)) for number in range(checkpoint_version, count)],
        )
        records = [json.loads(line) for line in lines]
        if checkpoint_version and not records[0].get("earlier"):
            # The log was written without checkpoints, so read the earlier records individually.
            records[:0] = map(
                json.loads,
                first_lines(
                    self.spark, map(str, map(self._record, range(checkpoint_version)))
                ),
            )
        return [
            Commit(**fields)
            for record in records
            for fields in [*record.pop("earlier", []), record]
        ]

    def _next_version(self) -> str:
        return str(len(self.commits)).zfill(VERSION_DIGITS)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._columns).limit(0)
        reader = self.spark.read.schema(f"{self._schema}, version string").option(
            "basePath", self.path
        )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _commit(
        self,
        rows: DataFrame,
        batch_id: object,
        is_snapshot: bool,
        metadata: Mapping[str, object],
    ) -> None:
        if batch_id in self:
            return
        if not self.commits:
            self.create()
        version = self._next_version()
        commit = Commit(
            str(batch_id),
            f"version={version}_{uuid.uuid4().hex[:8]}",
            is_snapshot,
            metadata,
        )
        rows.to(self._columns).write.parquet(
            f"{self.path}/{commit.folder}", partitionBy=self._partition_by
        )
        prior_commits = (
            []
            if len(self.commits) % RECORDS_PER_SUMMARY
            else [asdict(prior) for prior in self.commits]
        )
        self._record(len(self.commits)).publish_line(
            json.dumps(asdict(commit) | {"earlier": prior_commits})
        )
        self.commits.append(commit)
