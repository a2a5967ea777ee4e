"""Tests that the approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rankflow.operators.overlap import estimate_overlap, build_theta_sketches
from rankflow.plans.coverage.jobs import approx_train_test_overlap
from rankflow.plans.visits.jobs import (
    approx_landing_page_reach,
    approx_visit_delay_quantiles,
)
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_overlap_estimates_are_exact_for_small_sets(spark, folder):
    def get_distinct_values(table, column):
        result = run_sql(
            f"SELECT {column} FROM {table} LEFT JOIN displays USING (display_id)",
            folder,
        )
        return set(result[0].to_pylist()) - {None}

    expected = []
    for entity, column in {
        "ad": "ad_id",
        "page": "document_id",
        "user": "uuid",
    }.items():
        train = get_distinct_values("clicks_train", column)
        test = get_distinct_values("clicks_test", column)
        expected.append(
            (entity, len(train), len(test), len(train | test), len(train & test))
        )
    assert collect_sorted_rows(approx_train_test_overlap(spark, folder)) == expected


def test_merged_sketches_of_large_sets_are_within_three_percent(spark):
    def build_sketch(subset, start, end):
        labels = {"entity": F.lit("user"), "subset": F.lit(subset)}
        return build_theta_sketches(
            spark.range(start, end).toDF("value").withColumns(labels)
        )

    daily_sketches_df = (
        build_sketch("train", 0, 400_000)
        .union(build_sketch("train", 300_000, 600_000))
        .union(build_sketch("test", 400_000, 700_000))
    )
    assert collect_sorted_rows(estimate_overlap(daily_sketches_df))[0][
        1:
    ] == pytest.approx((600_000, 300_000, 700_000, 200_000), rel=0.03)


def test_reach_is_within_five_percent(spark, folder):
    sql = """
        SELECT document_id, count(*) AS views, count(DISTINCT uuid) AS visitors
        FROM page_views SEMI JOIN promoted_content USING (document_id) WHERE uuid IS NOT NULL GROUP BY 1 ORDER BY 1"""
    assert collect_sorted_rows(approx_landing_page_reach(spark, folder)) == [
        (page["document_id"], page["views"], pytest.approx(page["visitors"], rel=0.05))
        for page in run_sql(sql, folder).to_pylist()
    ]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        SELECT min(v.ts_ms - d.ts_ms) FROM clicks_train JOIN displays d USING (display_id)
        JOIN promoted_content p USING (ad_id) JOIN page_views v ON v.uuid = d.uuid AND v.document_id = p.document_id
        WHERE clicked = 1 AND v.ts_ms > d.ts_ms GROUP BY display_id, ad_id ORDER BY 1"""
    delays = run_sql(sql, folder)[0].to_pylist()
    quantiles = collect_sorted_rows(approx_visit_delay_quantiles(spark, folder))
    assert [row[:2] for row in quantiles] == [
        (percentile, len(delays)) for percentile in (25, 50, 75, 90, 95, 99) if delays
    ]
    for percentile, count, delay in quantiles:
        ranks = range(bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1)
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )
