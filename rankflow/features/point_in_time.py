"""Point-in-time features that use only events before each display, to prevent data leakage in training.

Impressions are shuffled once for all counts, by ad and *period*. Most ads have a single period. To reduce skew,
hot ads are split into several time periods, each starting from the cumulative totals of the earlier ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.operators.joins import join_dimension, union_all
from rankflow.operators.numbering import add_running_totals
from rankflow.operators.rates import is_click
from rankflow.operators.scoring import PAGE_AD_KEYS
from rankflow.operators.shows import join_ads
from rankflow.operators.visits import VISITOR_KEYS
from rankflow.sources.scratch import materialize

AD_PERIOD_KEYS = ["ad_id", "period"]
TASKS_PER_PARTITION = 4
MIN_SHOWS_PER_TASK = 50_000
MAX_SHOWS_PER_TASK = 1_000_000
PERIODS_PER_TASK = 2
MIN_LONG = -(2**63)


def with_click_history(shows: DataFrame, ads: DataFrame) -> DataFrame:
    """Deduplicate impressions and add ``landing_id`` and counts of strictly earlier rows, including duplicates.

    ``ad_shows`` and ``ad_clicks`` are counted per ad, and ``page_ad_shows`` and ``page_ad_clicks`` per page and ad.
    Counts are 0 if the key or timestamp is null. ``shows`` is scanned several times and should be materialized.
    """
    ad_counts_df = materialize(shows.groupBy("ad_id").count(), "shows-per-ad")
    row_count = ad_counts_df.agg(F.sum("count")).first()[0] or 0
    num_tasks = _choose_task_count(
        row_count, int(shows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    period_size = row_count // (num_tasks * PERIODS_PER_TASK) + 1
    hot_ad_counts = dict(
        ad_counts_df.filter(F.col("count") > period_size).dropna().collect()
    )
    is_hot_ad = F.col("ad_id").isin(list(hot_ad_counts))
    starts = _compute_period_boundaries(
        shows.filter(is_hot_ad), sum(hot_ad_counts.values()) // period_size + 1
    )
    bucketed_df = _with_period(shows, is_hot_ad, starts, num_tasks)
    history_df = bucketed_df.withColumn(
        "clicked", F.when(F.isnotnull("ts_ms"), F.col("clicked"))
    )

    # Carry prior page-ad totals into each period as a null-timestamp row, which sorts before its impressions.
    opening_totals_df = compute_prior_counts(
        history_df.filter(is_hot_ad), PAGE_AD_KEYS, "period"
    ).filter("show_count > 0")
    # An impression with enough duplicates to fill a period lands on a boundary. Pre-aggregate these to avoid task skew.
    is_boundary = F.coalesce(
        is_hot_ad & F.col("ts_ms").cast("double").isin(starts), F.lit(False)
    )
    boundary_counts_df = (
        bucketed_df.filter(is_boundary)
        .groupBy(bucketed_df.columns)
        .agg(*_labelled_counts("show_count", "click_count"))
    )
    partitioned_df = union_all(
        bucketed_df.filter(~is_boundary), boundary_counts_df, opening_totals_df
    ).repartition(num_tasks, *AD_PERIOD_KEYS)

    period_offsets_df = join_ads(
        compute_prior_counts(history_df, ["ad_id"], "period"), ads, "landing_id"
    )
    joined_df = join_dimension(
        _count_within_periods(partitioned_df, shows.columns),
        period_offsets_df,
        AD_PERIOD_KEYS,
    )
    total_exprs = (
        "ad_shows + zeroifnull(show_count) AS ad_shows",
        "ad_clicks + zeroifnull(click_count) AS ad_clicks",
    )
    return joined_df.selectExpr(
        *shows.columns, "landing_id", *total_exprs, "page_ad_shows", "page_ad_clicks"
    )


def compute_prior_counts(
    shows: DataFrame, keys: Sequence[str], time: str = "ts_ms"
) -> DataFrame:
    """Compute ``show_count`` and ``click_count`` over strictly earlier impressions for each key and ``time``.

    Rows with a null ``clicked`` receive counts but do not contribute to them. Hot keys are summed across several tasks.
    """
    counts_df = (
        shows.dropna(subset=time)
        .groupBy(*keys, time)
        .agg(*_labelled_counts("shows", "clicks"))
    )
    totals_df = add_running_totals(
        counts_df, keys, [time], all_shows="shows", all_clicks="clicks"
    )
    return totals_df.selectExpr(
        *keys,
        time,
        "all_shows - shows AS show_count",
        "all_clicks - clicks AS click_count",
    )


def flag_visited_before(shows: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``visited_before``: whether the user had viewed the landing page strictly before ``ts_ms``."""
    first_visits_df = visits.groupBy(VISITOR_KEYS).agg(
        F.min("visit_ts_ms").alias("first_visit")
    )
    visited_before = F.coalesce(F.col("first_visit") < F.col("ts_ms"), F.lit(False))
    return join_dimension(shows, first_visits_df, VISITOR_KEYS).select(
        *shows.columns, visited_before.alias("visited_before")
    )


def _labelled_counts(shows: str, clicks: str) -> list[Column]:
    return [F.count("clicked").alias(shows), F.count_if(is_click()).alias(clicks)]


def _choose_task_count(rows: int, shuffle_partitions: int) -> int:
    """Subdivide shuffle partitions unless they are small, because each task sorts twice and ad sizes are skewed."""
    target_tasks = min(
        TASKS_PER_PARTITION * shuffle_partitions, rows // MIN_SHOWS_PER_TASK
    )
    return max(shuffle_partitions, target_tasks, math.ceil(rows / MAX_SHOWS_PER_TASK))


def _compute_period_boundaries(shows: DataFrame, num_periods: int) -> list[float]:
    """Return approximate timestamp quantiles as period boundaries. They affect load balancing, never the counts."""
    starts = shows.approxQuantile(
        "ts_ms", [i / num_periods for i in range(num_periods)], 0.1 / num_periods
    )
    return sorted(set(starts)) or [0.0]


def _with_period(
    shows: DataFrame, is_hot_ad: Column, starts: list[float], num_tasks: int
) -> DataFrame:
    """Add ``period``. Rows with a null ad id or timestamp have no history and are salted across negative periods."""
    bucketed_df = Bucketizer(
        splits=[-math.inf, *starts, math.inf], inputCol="ts_ms", outputCol="period"
    ).transform(shows)
    period = (
        F.when(
            F.isnull("ad_id") | F.isnull("ts_ms"),
            F.pmod(F.hash("display_id"), F.lit(num_tasks)) - num_tasks,
        )
        .when(is_hot_ad, F.col("period").cast("int"))
        .otherwise(0)
    )
    return bucketed_df.withColumn("period", period)


def _count_within_periods(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Count earlier rows in each period, then deduplicate on ``identity``. Pre-aggregated rows add their counts."""
    increments = {
        "shows": F.coalesce("show_count", F.isnotnull("clicked").cast("int")),
        "clicks": F.coalesce("click_count", is_click().cast("int")),
    }

    def build_count_columns(
        prefix: str, keys: list[str], condition: Column
    ) -> dict[str, Column]:
        prior_window = (
            Window.partitionBy(keys)
            .orderBy("time")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            f"{prefix}_{metric}": F.sum(increment).over(prior_window)
            for metric, increment in increments.items()
        }
        return {
            column: F.zeroifnull(F.when(condition, total))
            for column, total in totals.items()
        }

    # Null out MIN_LONG: no timestamp precedes it, and the window bound would overflow.
    timestamped_df = rows.withColumn("time", F.nullif("ts_ms", F.lit(MIN_LONG)))
    has_history = F.isnotnull("ad_id") & F.isnotnull("time")
    page_ad_cols = build_count_columns(
        "page_ad",
        [*AD_PERIOD_KEYS, "document_id"],
        has_history & F.isnotnull("document_id"),
    )
    shows = timestamped_df.withColumns(page_ad_cols).filter(
        "ts_ms IS NOT NULL OR period < 0"
    )
    dedup_window = Window.partitionBy(AD_PERIOD_KEYS).orderBy("time", *identity)
    flagged_df = shows.withColumn(
        "is_copy", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
    )
    counts_df = flagged_df.withColumns(
        build_count_columns("ad", AD_PERIOD_KEYS, has_history)
    )
    return counts_df.filter("NOT is_copy").drop("show_count", "click_count")
