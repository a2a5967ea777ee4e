"""Match streams of displays and page views with unbounded lateness.

Without a watermark, a stream-stream join would hold the whole page view log in Spark's state store.
Instead, impressions and visits are stored in a Parquet event log partitioned by day. A batch recomputes only the
(user, page) keys it affects, each from its *horizon*: one window before the key's earliest event in the batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.functions.times import DAY_MS, period_number
from rankflow.operators.attribution import attribute_visits
from rankflow.operators.joins import (
    broadcast_if_small,
    semi_join,
    join_dimension,
    union_with_tag,
    union_all,
)
from rankflow.operators.shows import SHOW_KEYS, join_ads
from rankflow.operators.visits import VISITOR_KEYS, join_visits_in_window
from rankflow.sources.scratch import materialize
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Tables
from rankflow.streaming.runner import read_file_stream

EVENT_LOG_SCHEMA = "uuid string, landing_id bigint, ts_ms bigint, display_id bigint, ad_id bigint, day bigint"
IS_SHOW, IS_VISIT, IS_NEW = 1, 2, 4


def read_visit_events(
    spark: SparkSession,
    displays_path: str,
    views_path: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Union the display and page view streams. Displays have a ``display_id`` and page views a ``landing_id``."""
    displays = read_file_stream(
        spark, displays_path, "displays", files_per_batch
    ).select("uuid", "ts_ms", "display_id")
    views = read_file_stream(
        spark, views_path, "page_views", files_per_batch
    ).withColumnRenamed("document_id", "landing_id")
    return union_all(displays, views).filter(F.isnotnull("uuid"))


def _filter_match_candidates(events: DataFrame) -> DataFrame:
    """Filter events to the (user, page) keys that have an impression, a visit and an event flagged ``is_new``.

    Few keys have all three, and finding them shuffles only a hash and a three-bit mask per key. Hash collisions
    may retain extra events but never drop a candidate.
    """
    hashed = events.withColumn("visitor", F.xxhash64(*VISITOR_KEYS))
    flags = F.when(F.isnull("ad_id"), IS_VISIT).otherwise(IS_SHOW) + F.when(
        F.col("is_new"), IS_NEW
    ).otherwise(0)
    visitors = hashed.groupBy("visitor").agg(F.bit_or(flags).alias("traits"))
    candidates = materialize(
        visitors.filter(F.col("traits") == IS_SHOW | IS_VISIT | IS_NEW).drop("traits"),
        "visitors",
    )
    return join_dimension(
        hashed,
        broadcast_if_small(candidates, candidates.count()),
        "visitor",
        "left_semi",
    ).drop("visitor")


class _VisitTable(ABC):
    """Base class for stored tables that are incrementally updated from the event log."""

    def __init__(self, tables: Tables, table: StoredTable, window_ms: int) -> None:
        self.table, self._window_ms = table, window_ms
        self._log = StoredTable(
            tables.spark, f"{table.path}/events", EVENT_LOG_SCHEMA, partition_by="day"
        )
        candidates = join_ads(
            tables["clicks_test"].distinct(),
            tables["promoted_content"],
            "landing_id",
            how="inner",
        )
        self._candidates = materialize(candidates, "candidates")
        pages = materialize(
            self._candidates.select("landing_id").distinct(), "landing-pages"
        )
        self._pages = broadcast_if_small(pages, pages.count()).withColumn(
            "is_landing", F.lit(True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch from :func:`read_visit_events` to the event log and update the result table."""
        min_ts_ms, max_ts_ms = self._log_events(batch_df, batch_id)
        if min_ts_ms is None:
            return
        horizon = min_ts_ms - self._window_ms
        new_events = self._log.written_by(batch_id)
        prior_events = self._log.written_by(*self._batches_after(horizon)).filter(
            F.col("day") >= horizon // DAY_MS
        )
        events = materialize(
            _filter_match_candidates(
                union_with_tag({True: new_events, False: prior_events}, "is_new")
            ),
            "affected-events",
        )
        event_time = F.col("ts_ms")
        time_bounds = alias_columns(
            horizon=F.min(F.when(F.col("is_new"), event_time)) - self._window_ms,
            last_show=F.max(F.when(F.isnotnull("ad_id"), event_time)),
            last_visit=F.max(F.when(F.isnull("ad_id"), event_time)),
        )
        affected_keys = (
            events.groupBy(VISITOR_KEYS)
            .agg(*time_bounds)
            .filter("last_show > horizon AND last_visit > horizon")
        )
        affected_events = join_dimension(
            events.drop("is_new"),
            affected_keys.select(*VISITOR_KEYS, "horizon"),
            VISITOR_KEYS,
            "inner",
        )
        event_counts = (
            affected_events.filter("ts_ms > horizon")
            .groupBy(affected_events.columns)
            .count()
        )
        recent_events = materialize(event_counts, "paired-events")
        impressions = (
            recent_events.filter(F.isnotnull("ad_id"))
            .drop("count")
            .withColumnRenamed("ts_ms", "show_ts_ms")
        )
        visits = recent_events.filter(F.isnull("ad_id")).select(
            *VISITOR_KEYS, *alias_columns(visit_ts_ms="ts_ms", view_count="count")
        )
        write = self.table.upsert if self.table.keys else self.table.append
        write(
            self._changes(impressions, visits, horizon),
            batch_id,
            latest_ts_ms=max_ts_ms,
        )

    def _log_events(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Log the batch's impressions and visits, and return lower and upper bounds on their event times, if any."""
        flagged = join_dimension(batch_df, self._pages, "landing_id")
        # Spark does not push filters down into a micro-batch, so persist to avoid rescanning both streams on each use.
        filtered = flagged.filter("is_landing OR display_id IS NOT NULL").persist(
            StorageLevel.DISK_ONLY
        )
        try:
            min_ts_ms, max_ts_ms = filtered.agg(F.min("ts_ms"), F.max("ts_ms")).first()
            displays = (
                filtered.select("uuid", "ts_ms", "display_id").dropna().distinct()
            )
            impressions = join_dimension(
                self._candidates, displays, "display_id", "inner"
            )
            events = union_all(
                impressions, filtered.filter("is_landing").drop("is_landing")
            )
            self._log.append(
                events.withColumn("day", period_number("ts_ms", DAY_MS)).hint(
                    "rebalance", "day"
                ),
                batch_id,
            )
        finally:
            filtered.unpersist()
        return min_ts_ms, max_ts_ms

    def _batches_after(self, ts_ms: int) -> list[str]:
        return [
            commit.batch
            for commit in self.table.commits
            if commit.notes["latest_ts_ms"] > ts_ms
        ]

    @abstractmethod
    def _changes(
        self, impressions: DataFrame, visits: DataFrame, horizon: int
    ) -> DataFrame:
        """Return the rows to write for the given distinct impressions.

        Each impression has a per-key ``horizon`` column, which is never earlier than the ``horizon`` argument.
        """


class VisitMatches(_VisitTable):
    """Appends each pair of an impression and a distinct view timestamp in the following window exactly once."""

    def __init__(self, tables: Tables, path: str, window_ms: int) -> None:
        schema = "display_id bigint, ad_id bigint, visit_ts_ms bigint, delay_ms bigint"
        super().__init__(tables, StoredTable(tables.spark, path, schema), window_ms)

    def _changes(
        self, impressions: DataFrame, visits: DataFrame, horizon: int
    ) -> DataFrame:
        existing = self.table.written_by(*self._batches_after(horizon))
        return join_visits_in_window(impressions, visits, 0, self._window_ms).join(
            existing, [*SHOW_KEYS, "visit_ts_ms"], "left_anti"
        )


class VisitCredits(_VisitTable):
    """Tracks the view attributed to each impression. A batch upserts only the attributions that changed.

    An impression whose view is reattributed to a late-arriving impression keeps its row, with a null ``visit_ts_ms``.
    """

    def __init__(self, tables: Tables, path: str, window_ms: int) -> None:
        schema = "display_id bigint, ad_id bigint, show_ts_ms bigint, visit_ts_ms bigint, uuid string, landing_id bigint"
        super().__init__(
            tables,
            StoredTable(tables.spark, path, schema, [*SHOW_KEYS, "show_ts_ms"]),
            window_ms,
        )

    def current(self) -> DataFrame:
        """Return the impressions that currently have an attributed view."""
        return self.table.read().filter(F.isnotnull("visit_ts_ms")).drop(*VISITOR_KEYS)

    def _changes(
        self, impressions: DataFrame, visits: DataFrame, horizon: int
    ) -> DataFrame:
        impression_time = F.col("show_ts_ms")
        existing = self.table.read().filter(
            (impression_time > horizon - self._window_ms)
            & (F.col("visit_ts_ms") > horizon)
        )
        existing = join_dimension(
            existing,
            impressions.select(*VISITOR_KEYS, "horizon").distinct(),
            VISITOR_KEYS,
            "inner",
        )
        if self.table.commits:
            existing = materialize(existing, "held-credits")
        # Impressions at or before their horizon keep their attributions, so subtract those views from the available counts.
        deductions = existing.filter("show_ts_ms <= horizon").select(
            *VISITOR_KEYS, "visit_ts_ms", F.lit(-1).alias("view_count")
        )
        recomputed = attribute_visits(
            impressions, union_all(visits, deductions), self._window_ms
        )
        previous = semi_join(existing, impressions, SHOW_KEYS).withColumnRenamed(
            "visit_ts_ms", "held_ts_ms"
        )
        agg_exprs = alias_columns(
            visit_ts_ms=F.max("visit_ts_ms"), held_ts_ms=F.max("held_ts_ms")
        )
        attributions = (
            union_all(recomputed, previous)
            .groupBy(*self.table.keys, *VISITOR_KEYS)
            .agg(*agg_exprs)
        )
        return attributions.filter(
            ~F.col("visit_ts_ms").eqNullSafe(F.col("held_ts_ms"))
        )
