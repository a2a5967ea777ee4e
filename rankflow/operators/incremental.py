"""Incremental ingestion of log files into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.joins import Keys, union_all
from rankflow.reporting import log
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Tables


class IngestionLog:
    """Tracks the log files ingested into a stored table, along with their summaries.

    A *delivery* is the set of new files found in one run. Its summary is committed with the file names and then
    merged one ``period`` at a time, so each file is read once and late-arriving rows form an additional batch.
    New files may be added to the log, and merged files may expire. If a file's size changes, the log is treated as
    rewritten and the table is rebuilt from the current files.
    """

    def __init__(self, table: StoredTable, schema: str) -> None:
        table.create()
        self._table = table
        self._summaries = StoredTable(
            table.spark, f"{table.path}/deliveries", schema, partition_by="period"
        )

    def batches(
        self,
        tables: Tables,
        log_names: list[str],
        summarise: Callable[[DataFrame, DataFrame], DataFrame],
        newest_first: bool = False,
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and DataFrame of each pending batch; the caller must commit it under that name.

        ``summarise`` receives the new rows of the first log in ``log_names`` and the previous summary. New files in any
        log trigger a delivery. Summary rows with a null period are not merged, only passed to the next summary.
        """
        yield from self._unmerged(newest_first)
        commits = self._summaries.live_commits()
        ingested_files = {
            name: {
                key: size
                for commit in commits
                for key, size in commit.notes[name].items()
            }
            for name in log_names
        }
        current_files = {name: tables.files(name) for name in log_names}
        if needs_rebuild := any(
            ingested_files[log_names[0]].get(key, size) != size
            for key, size in current_files[log_names[0]].items()
        ):
            log.warning(
                "Merged files of %s have changed, so %s is rebuilt.",
                log_names[0],
                self._table.path,
            )
            ingested_files, commits = dict.fromkeys(log_names, {}), []
        new_files = {
            name: dict(current_files[name].items() - ingested_files[name].items())
            for name in log_names
        }
        if any(new_files.values()):
            previous_df = self._summaries.written_by(
                *[commit.batch for commit in commits[-1:]]
            )
            save = self._summaries.replace if needs_rebuild else self._summaries.append
            save(
                summarise(
                    tables.read_files(log_names[0], new_files[log_names[0]]),
                    previous_df,
                ),
                len(self._summaries.commits),
                **new_files,
            )
            yield from self._unmerged(newest_first)

    def _unmerged(self, newest_first: bool) -> Iterator[tuple[str, DataFrame]]:
        for delivery in self._summaries.commits[-1:]:
            if delivery.complete:
                self._table.replace(
                    self._table.read().limit(0), f"{delivery.batch}/restart"
                )
            for period, batch_df in iter_periods(
                self._summaries.written_by(delivery.batch), newest_first
            ):
                if (batch_name := f"{delivery.batch}/{period}") not in self._table:
                    yield batch_name, batch_df


def iter_periods(
    df: DataFrame, newest_first: bool = False
) -> Iterator[tuple[object, DataFrame]]:
    """Yield each non-null ``period`` with its rows. Partition pruning applies if the data is partitioned by period."""
    for (period,) in sorted(
        df.select("period").dropna().distinct().collect(), reverse=newest_first
    ):
        yield period, df.filter(F.col("period") == period).drop("period")


def merge_rows(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Keys,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a batch with existing rows into one row per key. ``agg_funcs`` maps each column to its aggregation."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return union_all(existing_df, batch_df).groupBy(keys).agg(*agg_exprs)
