"""Match shows to the user's visits to the ad's landing page.

*Shows* have ``uuid``, ``landing_id`` and ``show_ts_ms`` (see ``shows.enrich_shows``). *Visits* have
``uuid``, ``landing_id``, ``visit_ts_ms`` and ``view_count``, the number of page views the row represents.
Bot traffic on a popular page can heavily skew either table, so work on each (user, page) key is always
partitioned by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, alias_columns
from rankflow.functions.times import HOUR_MS, period_number
from rankflow.operators.joins import (
    flag_matching_keys,
    semi_join,
    join_dimension,
    prefilter_by_keys,
    union_all,
)
from rankflow.operators.numbering import add_running_totals
from rankflow.operators.shows import SHOW_KEYS
from rankflow.sources.scratch import materialize

VISITOR_KEYS = ["uuid", "landing_id"]

# Tie-break order for events in the same millisecond, which makes both window bounds exclusive.
WINDOW_CLOSES, VISIT, WINDOW_OPENS = 0, 1, 2


def get_landing_visits(views: DataFrame, ads: DataFrame) -> DataFrame:
    """Convert page views with a non-null ``uuid`` to visits, dropping most non-landing pages before any shuffle."""
    visits = prefilter_by_keys(views.filter(F.isnotnull("uuid")), ads, "document_id")
    return visits.select(
        "uuid",
        *alias_columns(
            landing_id="document_id", visit_ts_ms="ts_ms", view_count=F.lit(1)
        ),
    )


def filter_to_shared_visitors(
    shows: DataFrame, visits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated shows and the visits whose (user, page) key appears in both tables.

    Few shows have a matching visit, so this greatly reduces the input to downstream operators. The visits
    table, by far the larger of the two, is scanned once.
    """
    matched_visits = materialize(
        semi_join(visits, shows, VISITOR_KEYS), "followed-visits"
    )
    return (
        materialize(
            semi_join(shows, matched_visits, VISITOR_KEYS).distinct(), "visited-shows"
        ),
        matched_visits,
    )


def count_visits(visits: DataFrame) -> DataFrame:
    """Sum ``view_count`` per user, page and timestamp, which bounds a key's row count in any time range."""
    return visits.groupBy(*VISITOR_KEYS, "visit_ts_ms").agg(
        F.sum("view_count").alias("view_count")
    )


def flag_visited(shows: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``visited``, true if the user viewed the landing page at any time. Timestamps are not required."""
    return flag_matching_keys(shows, visits, VISITOR_KEYS, "visited")


def index_visit_windows(
    shows: DataFrame,
    visits: DataFrame,
    start_offset_ms: int,
    end_offset_ms: int,
    weight: ColumnOrName,
) -> tuple[DataFrame, DataFrame]:
    """Index aggregated visits by user, page and time, and find the index range in each distinct show's window.

    A visit's ``number`` is the inclusive running total of ``weight``. Each show gets ``passed`` (the last index before
    its window), ``reached`` (the last index before the window ends) and ``turn`` (its own position in the same order).
    """
    if end_offset_ms <= start_offset_ms:
        raise ValueError("A window must end after it starts")
    bounds = F.expr(
        f"stack(2, {WINDOW_OPENS}, show_ts_ms + {start_offset_ms}, {WINDOW_CLOSES}, show_ts_ms + {end_offset_ms})"
    )
    events = union_all(
        shows.select("*", bounds.alias("kind", "time")),
        visits.select(
            "*", *alias_columns(kind=F.lit(VISIT), time="visit_ts_ms", weight=weight)
        ),
    )
    is_window_start = F.col("kind") == WINDOW_OPENS
    sort_keys = [*VISITOR_KEYS, "time", "kind", *SHOW_KEYS]
    totals = add_running_totals(
        events,
        [],
        sort_keys,
        number=F.coalesce("weight", F.lit(0)),
        turn=is_window_start.cast("int"),
    )
    agg_exprs = alias_columns(
        passed=F.min("number"),
        reached=F.max("number"),
        turn=F.max(F.when(is_window_start, F.col("turn"))),
    )
    windows = (
        totals.filter(F.col("kind") != VISIT).groupBy(shows.columns).agg(*agg_exprs)
    )
    return windows, totals.filter(F.col("kind") == VISIT).select(
        *visits.columns, "number"
    )


def join_visits_in_window(
    shows: DataFrame,
    visits: DataFrame,
    start_offset_ms: int = 0,
    end_offset_ms: int = HOUR_MS,
) -> DataFrame:
    """Join shows to visit timestamps whose ``delay_ms`` is strictly between the offsets, which may be negative.

    The range join runs as an equi-join on the visit indices in each window, so cost scales with input plus output size.
    """
    windows, indexed_visits = index_visit_windows(
        shows, count_visits(visits), start_offset_ms, end_offset_ms, F.lit(1)
    )
    visit_indices = F.explode(F.sequence(F.col("passed") + 1, "reached")).alias(
        "number"
    )
    exploded_shows = windows.filter("reached > passed").select(
        *shows.columns, visit_indices
    )
    pairs = join_dimension(
        exploded_shows, indexed_visits.drop(*VISITOR_KEYS), "number", "inner"
    ).drop("number")
    return pairs.withColumn("delay_ms", F.col("visit_ts_ms") - F.col("show_ts_ms"))


def with_next_visit_delay(shows: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``delay_ms``, the time to the first visit strictly after the show, or null if there is none."""
    windows, indexed_visits = index_visit_windows(
        shows, count_visits(visits), 0, 1, F.lit(1)
    )
    next_visits = join_dimension(
        windows.withColumn("number", F.col("passed") + 1),
        indexed_visits,
        [*VISITOR_KEYS, "number"],
    )
    return next_visits.select(
        *shows.columns, (F.col("visit_ts_ms") - F.col("show_ts_ms")).alias("delay_ms")
    )


def build_timelines(shows: DataFrame, visits: DataFrame) -> DataFrame:
    """Collect ``show_times`` and ``visit_times`` in ascending order for each user and landing page.

    Each hourly bucket is sorted separately and the sorted arrays are then concatenated. Each output row must
    still fit in memory; the other operators in this module never build a full timeline.
    """
    show_counts = shows.groupBy(*VISITOR_KEYS, "show_ts_ms").count()
    events = union_all(
        show_counts.select(
            *VISITOR_KEYS,
            *alias_columns(time="show_ts_ms", shows="count", views=F.lit(0)),
        ),
        count_visits(visits).select(
            *VISITOR_KEYS,
            *alias_columns(time="visit_ts_ms", shows=F.lit(0), views="view_count"),
        ),
    )
    hourly_events = events.groupBy(
        *VISITOR_KEYS, period_number("time", HOUR_MS).alias("hour")
    ).agg(
        F.sort_array(F.collect_list(F.struct("time", "shows", "views"))).alias(
            "moments"
        )
    )
    sorted_events = F.flatten(_collect_ordered("hour", "moments"))

    def expand_times(count_field: str) -> Column:
        return F.flatten(
            F.transform(
                sorted_events,
                lambda event: F.array_repeat(
                    event["time"], event[count_field].cast("int")
                ),
            )
        )

    return hourly_events.groupBy(VISITOR_KEYS).agg(
        *alias_columns(
            show_times=expand_times("shows"), visit_times=expand_times("views")
        )
    )


def build_visitor_chunks(views: DataFrame, prefix_length: int = 2) -> DataFrame:
    """Collect each document's distinct visitors as sorted, space-separated ``uuids``, one row per UUID ``prefix``.

    A longer prefix produces more, smaller rows, even for high-traffic pages.
    """
    visitors = F.sort_array(F.collect_set("uuid"))
    return (
        views.filter(F.col("uuid") != "")
        .groupBy("document_id", F.substring("uuid", 1, prefix_length).alias("prefix"))
        .agg(
            *alias_columns(
                visitor_count=F.size(visitors).cast("bigint"),
                uuids=F.array_join(visitors, " "),
            )
        )
    )


def concat_visitor_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate sorted visitor chunks into one row per document. The full list must fit in a single string."""
    agg_exprs = alias_columns(
        visitor_count=F.sum("visitor_count"),
        uuids=F.array_join(_collect_ordered("prefix", "uuids"), " "),
    )
    return chunks.groupBy("document_id").agg(*agg_exprs)


def explode_visitors(visitor_lists: DataFrame) -> DataFrame:
    """Explode full or chunked visitor lists into (``landing_id``, ``uuid``) pairs."""
    return visitor_lists.select(
        *alias_columns(landing_id="document_id", uuid=F.explode(F.split("uuids", " ")))
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
