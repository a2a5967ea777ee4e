"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankflow.features import activities
from rankflow.operators import attribution, joins
from rankflow.operators.metrics import map_at_k
from rankflow.operators.scoring import score_by_rate
from rankflow.operators.visits import join_visits_in_window
from rankflow.plans.activities.jobs import activity_outcome_predictions
from rankflow.plans.coverage.jobs import ad_overlap_report
from rankflow.plans.enrichment.jobs import top_category_per_document
from rankflow.plans.evaluation.jobs import (
    click_rate_holdout_map,
    compare_ranking_policies,
)
from rankflow.plans.ranking.jobs import (
    rank_ads_by_attributed_visits,
    rank_ads_by_click_rate,
    top_ads_per_display,
)
from rankflow.plans.visits import jobs as visits
from rankflow.sources.tables import Tables
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def executed_plan(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def hot_shows(spark, many_partitions, configure):
    """Return impressions with a third of the rows on one ad, lowering AQE thresholds so the skew is detected."""
    aqe_limits = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure({f"spark.sql.adaptive.{name}": size for name, size in aqe_limits.items()})
    configure({"spark.sql.shuffle.partitions": "40"})
    ad_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000)
    return spark.range(0, 90_000, 1, 8).withColumns(
        {"ad_id": ad_id, "clicked": F.lit(1)}
    )


def test_hot_key_triggers_skew_join(hot_shows, executed_plan):
    assert "skew=true" in executed_plan(score_by_rate(hot_shows, hot_shows))


def test_hot_key_triggers_skew_join_before_grouping_by_join_key(
    hot_shows, executed_plan
):
    assert "skew=true" in executed_plan(
        score_by_rate(hot_shows, hot_shows).groupBy("ad_id").sum("id", "score")
    )


@pytest.mark.parametrize("salted_keys", [1, 100])
def test_salted_join_distributes_hot_key_and_matches_left_join(
    spark, hot_shows, configure, monkeypatch, salted_keys
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_keys)
    names_df = spark.range(4000).select(
        F.col("id").alias("ad_id"), F.hex("id").alias("name")
    )
    joined_df = joins.salted_join(
        hot_shows,
        names_df,
        "ad_id",
        joins.compute_salt_counts(hot_shows, "ad_id"),
        "id",
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert max(Counter(result["task"].to_pylist()).values()) < result.num_rows / 20
    assert_same_rows(
        result.drop_columns("task"), hot_shows.join(names_df, "ad_id", "left").toArrow()
    )


@pytest.mark.parametrize(
    ("value", "limit", "sent"),
    [("id", 20, True), ("id", 19, False), ("hex(id)", 20, False)],
)
def test_only_small_tables_are_broadcast(
    spark, many_partitions, monkeypatch, executed_plan, value, limit, sent
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    dimension_df = joins.broadcast_if_small(
        spark.range(10).selectExpr("id", f"{value} AS value"), rows=10
    )
    assert (
        "Broadcast"
        in executed_plan(joins.join_dimension(spark.range(100), dimension_df, "id"))
    ) == sent


def test_large_people_table_is_not_broadcast(
    spark, odd_tables, monkeypatch, executed_plan
):
    source_dfs = [Tables(spark, odd_tables)[name] for name in ("activities", "people")]
    expected = collect_sorted_rows(activities.build_model_inputs(*source_dfs))
    monkeypatch.setattr(activities, "MAX_BROADCAST_PEOPLE", 10)
    inputs_df = activities.build_model_inputs(*source_dfs)
    assert "Broadcast" not in executed_plan(inputs_df)
    assert collect_sorted_rows(inputs_df) == expected


def make_event_burst(spark, num_events, first_show_ms, first_view_ms):
    """Return impressions and page views for one user and landing page, each at 1 ms intervals."""
    events_df = spark.range(num_events).selectExpr(
        "*", "'robot' AS uuid", "1L AS landing_id"
    )
    impressions_df = events_df.selectExpr(
        "id AS display_id", "1L AS ad_id", "*", f"id + {first_show_ms} AS show_ts_ms"
    )
    return impressions_df.drop("id"), events_df.selectExpr(
        "*", f"id + {first_view_ms} AS visit_ts_ms", "1 AS view_count"
    )


def test_range_join_skips_visits_outside_window(spark):
    # A cross join of impressions and visits would require 90 billion comparisons.
    joined_df = join_visits_in_window(
        *make_event_burst(spark, 300_000, first_show_ms=300_000, first_view_ms=0)
    )
    assert joined_df.count() == 0


def test_attribution_splits_single_hour_burst_across_tasks(
    spark, many_partitions, monkeypatch, executed_plan
):
    monkeypatch.setattr(attribution, "SHOWS_PER_SLICE", 500)
    impressions_df, views_df = make_event_burst(
        spark, 30_000, first_show_ms=0, first_view_ms=5
    )
    attributed_df = attribution.attribute_visits(impressions_df, views_df)
    assert attributed_df.filter("visit_ts_ms = show_ts_ms + 5").count() == 30_000
    assert re.search(
        r"hashpartitioning\(uuid#\d+, landing_id#\w+, period#\w+, slice#",
        executed_plan(attributed_df),
    )
    range_counts_df = (
        spark.read.parquet(*attributed_df.inputFiles()).groupBy("_range").count()
    )
    assert max(size for _, size in range_counts_df.collect()) < 90_000 / 4


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (rank_ads_by_attributed_visits, "page_views", 1),
        (activity_outcome_predictions, "activities", 1),
        (click_rate_holdout_map, "clicks_train", 2),
        (compare_ranking_policies, "clicks_train", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(
    odd_tables, count_scans, reports, job, table, scans
):
    assert count_scans(job, odd_tables, table) == scans


def test_top_k_per_display_is_applied_before_shuffle(
    spark, small_tables, executed_plan
):
    history_df = Tables(spark, small_tables)["clicks_train"]
    for result_df in (
        top_ads_per_display(spark, small_tables),
        map_at_k(score_by_rate(history_df.distinct(), history_df)),
    ):
        assert "row_number(), 12, Partial" in executed_plan(result_df)


def test_ranking_uses_two_shuffles_and_no_python_udfs(
    spark, small_tables, executed_plan
):
    plan = executed_plan(rank_ads_by_click_rate(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_tables, executed_plan
):
    assert (
        executed_plan(ad_overlap_report(spark, small_tables)).count(
            "ReadSchema: struct<ad_id:bigint>"
        )
        == 2
    )
    assert "EqualTo(kind,category)" in executed_plan(
        top_category_per_document(spark, small_tables)
    )


@pytest.mark.parametrize(
    "job",
    [
        visits.flag_visited_shows,
        visits.attribute_visits_to_shows,
        visits.approx_landing_page_reach,
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, odd_tables, request, monkeypatch, executed_plan, job
):
    expected = collect_sorted_rows(job(spark, odd_tables))
    request.getfixturevalue("many_partitions")
    monkeypatch.setattr("rankflow.operators.joins.MAX_BROADCAST_KEYS", 0)
    result_df = job(spark, odd_tables)
    assert "Broadcast" not in executed_plan(result_df)
    assert collect_sorted_rows(result_df) == expected
