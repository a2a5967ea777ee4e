"""Landing-page visits and the shows (ad impressions) that led to them.

A show with a null user, or whose display or ad is missing from its table, matches no visit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.history import load_page_visitors
from rankflow.functions.columns import alias_columns
from rankflow.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    log_date,
    period_number,
)
from rankflow.operators.attribution import attribute_visits
from rankflow.operators.incremental import IngestionLog, merge_rows
from rankflow.operators.joins import (
    semi_join,
    join_dimension,
    prefilter_by_keys,
    union_with_tag,
    union_all,
)
from rankflow.operators.profiling import fill_missing_labels
from rankflow.operators.rates import click_counts, is_click
from rankflow.operators.shows import SHOW_KEYS, enrich_shows, join_ads, join_displays
from rankflow.operators.visits import (
    VISITOR_KEYS,
    count_visits,
    flag_visited,
    concat_visitor_chunks,
    get_landing_visits,
    filter_to_shared_visitors,
    build_timelines,
    build_visitor_chunks,
    join_visits_in_window,
    with_next_visit_delay,
)
from rankflow.reporting import report
from rankflow.sources.schemas import LANDING_VISITORS_SCHEMA
from rankflow.sources.scratch import materialize, scratch_path
from rankflow.sources.sinks import write_csv
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Source, Tables

VISITOR_TABLE_SCHEMA = f"{LANDING_VISITORS_SCHEMA}, view_count bigint, first_ts_ms bigint, last_ts_ms bigint"
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are almost exact.
REACH_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def _get_matching_shows_and_visits(
    tables: Tables, shows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    ads = tables["promoted_content"]
    return filter_to_shared_visitors(
        enrich_shows(shows, tables["displays"], ads),
        get_landing_visits(tables["page_views"], ads),
    )


def _union_all_shows(tables: Tables) -> DataFrame:
    return tables["clicks_train"].select(SHOW_KEYS).unionByName(tables["clicks_test"])


def _filter_landing_views(views: DataFrame, tables: Tables) -> DataFrame:
    return semi_join(
        views.filter(F.isnotnull("uuid")), tables["promoted_content"], "document_id"
    )


def flag_visited_shows(spark: SparkSession, source: Source) -> DataFrame:
    """Flag every show, labelled or not, whose user viewed the ad's landing page at any time."""
    tables = Tables(spark, source)
    shows = enrich_shows(
        _union_all_shows(tables).distinct(),
        tables["displays"],
        tables["promoted_content"],
    )
    return flag_visited(shows, load_page_visitors(tables)).select(
        *SHOW_KEYS, *VISITOR_KEYS, "visited"
    )


def visits_within_hour_of_show(
    spark: SparkSession, source: Source, *, after_ms: int = 0, before_ms: int = HOUR_MS
) -> DataFrame:
    """Join each test show to its user's visits to the landing page within a time window.

    Both bounds are exclusive and relative to the show. A negative ``after_ms`` starts the window before the show.
    """
    tables = Tables(spark, source)
    show_visits = join_visits_in_window(
        *_get_matching_shows_and_visits(tables, tables["clicks_test"]),
        after_ms,
        before_ms,
    )
    return show_visits.select(*SHOW_KEYS, "visit_ts_ms", "delay_ms", "view_count")


def attribute_visits_to_shows(
    spark: SparkSession, source: Source, *, window_ms: int = HOUR_MS
) -> DataFrame:
    """Attribute each landing-page view to at most one earlier show, with at most one view per show."""
    tables = Tables(spark, source)
    return attribute_visits(
        *_get_matching_shows_and_visits(tables, _union_all_shows(tables)), window_ms
    )


def show_visit_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """Build a timeline of test shows and visits for each user and landing page."""
    tables = Tables(spark, source)
    shows, visits = _get_matching_shows_and_visits(tables, tables["clicks_test"])
    report("Page views", lambda: {"matching_a_candidate": visits.count()})
    return build_timelines(shows, visits)


def visit_signal_against_clicks(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the click rates of labelled shows by when their user viewed the landing page.

    ``timing`` is the first matching category of within_hour, later, earlier and never.
    """
    tables = Tables(spark, source)
    shows = tables["clicks_train"]
    delay = F.col("delay_ms")
    timing = (
        F.when(delay < HOUR_MS, "within_hour")
        .when(delay >= HOUR_MS, "later")
        .otherwise("earlier")
    )
    visited = with_next_visit_delay(
        *_get_matching_shows_and_visits(tables, shows)
    ).select(*SHOW_KEYS, timing.alias("timing"))
    counts = click_counts(
        join_dimension(shows.distinct(), visited, SHOW_KEYS).fillna(
            {"timing": "never"}
        ),
        "timing",
    )
    summary = counts.agg(
        *alias_columns(
            timings=F.collect_list(F.struct(*counts.columns)),
            all_clicks=F.sum("click_count"),
        )
    )
    metrics = alias_columns(
        click_rate=F.try_divide("click_count", "show_count"),
        click_share=F.try_divide("click_count", "all_clicks"),
    )
    return summary.select(F.inline("timings"), "all_clicks").select(
        *counts.columns, *metrics
    )


def advertiser_attribution_report(
    spark: SparkSession, source: Source, *, window_ms: int = HOUR_MS
) -> DataFrame:
    """Aggregate shows, clicks, distinct users and attributed visits by advertiser and UTC date."""
    tables = Tables(spark, source)
    shows = tables["clicks_train"]
    enriched_shows = join_displays(
        shows.distinct(), tables["displays"], "uuid", show_ts_ms="ts_ms", how="inner"
    )
    attributions = attribute_visits(
        *_get_matching_shows_and_visits(tables, shows), window_ms
    )
    # Union the attributions with the shows to avoid a join; only show rows have a non-null ``clicked``.
    events = join_ads(
        union_all(enriched_shows, attributions),
        tables["promoted_content"],
        "advertiser_id",
        how="inner",
    )
    metrics = alias_columns(
        show_count=F.count("clicked"),
        click_count=F.count_if(is_click()),
        user_count=F.count_distinct("uuid"),
        attributed_shows=F.count("visit_ts_ms"),
        mean_delay_ms=F.avg(F.col("visit_ts_ms") - F.col("show_ts_ms")),
    )
    return events.groupBy(
        "advertiser_id", log_date("show_ts_ms").alias("display_date")
    ).agg(*metrics)


def attribution_window_sweep(
    spark: SparkSession, source: Source, *, minutes: Sequence[int] = (10, 60, 1440)
) -> DataFrame:
    """Evaluate one-to-one attribution against the click labels for several window lengths.

    ``precision`` is the fraction of attributed shows that were clicked, and ``recall`` the fraction of clicked
    shows that are attributed. The logs are filtered once and reused for all windows.
    """
    tables = Tables(spark, source)
    shows, visits = _get_matching_shows_and_visits(tables, tables["clicks_train"])
    visits = materialize(count_visits(visits), "visits")
    attributions = union_with_tag(
        {
            length: attribute_visits(shows, visits, length * MINUTE_MS)
            for length in minutes
        },
        "minutes",
    )
    counts = click_counts(
        attributions.join(shows.select(*SHOW_KEYS, "clicked"), SHOW_KEYS), "minutes"
    )
    total_clicks = (
        tables["clicks_train"].filter(is_click()).distinct().agg(F.count("*")).scalar()
    )
    metrics = alias_columns(
        credited_shows="show_count",
        credited_clicks="click_count",
        precision=F.try_divide("click_count", "show_count"),
        recall=F.try_divide("click_count", total_clicks),
    )
    return fill_missing_labels(
        counts, "minutes", minutes, ["show_count", "click_count"]
    ).select("minutes", *metrics)


def approx_visit_delay_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the delay from a clicked show to the next visit, to help size the attribution window."""
    tables = Tables(spark, source)
    shows = with_next_visit_delay(
        *_get_matching_shows_and_visits(
            tables, tables["clicks_train"].filter(is_click())
        )
    )
    quantiles = F.percentile_approx(
        "delay_ms", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    summary = shows.agg(
        *alias_columns(
            percent_level=F.lit(list(percents)),
            delay_count=F.count("delay_ms"),
            delay_ms=quantiles,
        )
    )
    return summary.select(
        "delay_count", F.inline(F.arrays_zip("percent_level", "delay_ms"))
    ).select(summary.columns)


def landing_page_visitor_sets(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    chunk_prefix: int | None = None,
) -> DataFrame:
    """Return the distinct visitors of each landing page as a sorted, space-separated list.

    A list is limited to about 140 million visitors. For higher-traffic pages, set ``chunk_prefix`` to get
    one row per page and uuid prefix of that length. If ``output`` is set, writes CSV with the header
    ``document_id,uuids``; the click model reads either form as the table ``visitor_sets``.
    """
    tables = Tables(spark, source)
    views = _filter_landing_views(tables["page_views"], tables)
    if chunk_prefix:
        visitor_sets = build_visitor_chunks(views, chunk_prefix).drop("prefix")
    else:
        visitor_sets = concat_visitor_chunks(build_visitor_chunks(views))
    if output:
        write_csv(visitor_sets.select("document_id", "uuids"), output)
    return visitor_sets


def approx_landing_page_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count each landing page's views and estimate its distinct visitors with fixed-size HyperLogLog sketches."""
    tables = Tables(spark, source)
    ads = tables["promoted_content"]
    views = prefilter_by_keys(
        tables["page_views"].filter(F.isnotnull("uuid")), ads, "document_id"
    )
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("uuid"), REACH_SKETCH_BITS)
    )
    metrics = alias_columns(
        view_count=F.count("*"), visitor_estimate=F.least(estimate, F.count("*"))
    )
    return semi_join(views.groupBy("document_id").agg(*metrics), ads, "document_id")


def merge_landing_page_visitors(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally merge new page-view files into the landing-page visitor table at ``output``.

    Weekly batches run newest first, so that a backfill is useful early, and each upserts only the affected keys.
    Every file is read once, and late-arriving views are merged into the existing rows. A page is tracked from the
    first run in which it is a landing page. Other jobs read the result as the table ``landing_visitors``.
    """
    tables = Tables(spark, source)
    merge_keys = ["document_id", "uuid"]
    visitor_table = StoredTable(
        spark,
        output or scratch_path(spark, "visitors"),
        VISITOR_TABLE_SCHEMA,
        keys=merge_keys,
    )

    def aggregate_weekly_views(new_views: DataFrame, previous: DataFrame) -> DataFrame:
        week = period_number("ts_ms", WEEK_MS).alias("period")
        metrics = alias_columns(
            view_count=F.count("*"),
            first_ts_ms=F.min("ts_ms"),
            last_ts_ms=F.max("ts_ms"),
        )
        return (
            _filter_landing_views(new_views, tables)
            .groupBy(*merge_keys, week)
            .agg(*metrics)
        )

    merge_rules = {"view_count": F.sum, "first_ts_ms": F.min, "last_ts_ms": F.max}
    ingestion_log = IngestionLog(
        visitor_table, f"{VISITOR_TABLE_SCHEMA}, period bigint"
    )
    for batch_id, batch in ingestion_log.batches(
        tables, ["page_views"], aggregate_weekly_views, newest_first=True
    ):
        visitor_table.upsert(
            merge_rows(
                visitor_table.read(keys_of=batch), batch, merge_keys, merge_rules
            ),
            batch_id,
        )
    return visitor_table.read()
