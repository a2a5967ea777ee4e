"""Tests for visit matching and attribution, checked against brute-force results."""

import random
from itertools import accumulate

import pytest

from rankflow.functions.times import HOUR_MS
from rankflow.operators import attribution
from rankflow.operators.attribution import attribute_visits
from rankflow.operators.numbering import add_running_totals
from rankflow.operators.visits import (
    filter_to_shared_visitors,
    explode_visitors,
    join_visits_in_window,
    with_next_visit_delay,
)
from rankflow.plans.click_model.features import hashed_click_features
from rankflow.plans.visits.jobs import landing_page_visitor_sets, show_visit_timelines
from rankflow.sources.tables import Tables
from tests.odd_rows import generate_edge_case_rows, write_tables
from tests.support import collect_sorted_rows, read_output_csv


def make_show_and_visit_dfs(spark, impressions, views):
    return (
        spark.createDataFrame(
            impressions,
            "display_id long, ad_id long, uuid string, landing_id long, show_ts_ms long",
        ),
        spark.createDataFrame(
            [(*view, 1) for view in views],
            "uuid string, landing_id long, visit_ts_ms long, view_count int",
        ),
    )


def generate_dense_timelines(step):
    """Generate impressions and page views with widely varying per-user ratios and many tied timestamps."""
    rng, impressions, views = random.Random(3), [], []
    for user in range(120):
        span = rng.choice([3, 15, 60])
        for _ in range(rng.choice([0, 1, 4, 30])):
            impressions.append(
                (
                    rng.randrange(50),
                    len(impressions),
                    f"u{user}",
                    1,
                    rng.randint(-span, span) * step,
                )
            )
        views += [
            (f"u{user}", 1, rng.randint(-span, span) * step)
            for _ in range(rng.choice([0, 1, 4, 30]))
        ]
    return impressions, views


def test_known_attributions(spark):
    cases = {
        "one each": ([100], [200], [(100, 200)]),
        "no show": ([], [200], []),
        "no view": ([100], [], []),
        "the earlier show wins": ([100, 110], [80, 120], [(100, 120)]),
        "both are served": (
            [1000, 3000],
            [10000, 30000],
            [(1000, 10000), (3000, 30000)],
        ),
        "both bounds are strict": ([100], [100, 100 + HOUR_MS], []),
        "a late view waits": ([0, 5000000], [5000100], [(5000000, 5000100)]),
        "repeated views count": ([1, 2, 3], [9, 9], [(1, 9), (2, 9)]),
        "taken across the hour": (
            [HOUR_MS - 1, HOUR_MS + 1],
            [HOUR_MS + 5],
            [(HOUR_MS - 1, HOUR_MS + 5)],
        ),
    }
    impressions = [
        (display_id, ts_ms, user, 1, ts_ms)
        for display_id, (user, case) in enumerate(cases.items())
        for ts_ms in case[0]
    ]
    views = [(user, 1, ts_ms) for user, case in cases.items() for ts_ms in case[1]]
    attributions_df = attribute_visits(
        *filter_to_shared_visitors(*make_show_and_visit_dfs(spark, impressions, views))
    ).select("uuid", "show_ts_ms", "visit_ts_ms")
    assert collect_sorted_rows(attributions_df) == sorted(
        (user, *expected_pair)
        for user, case in cases.items()
        for expected_pair in case[2]
    )


def test_running_totals_accumulate_per_key_across_partitions(spark, many_partitions):
    rows_per_key = {None: 30, "a": 3, "busy": 200, "z": 40}
    df = spark.createDataFrame(
        [(key, n) for key, size in rows_per_key.items() for n in range(size)],
        "key string, n int",
    )
    expected = [
        (key, n, total)
        for key, size in rows_per_key.items()
        for n, total in enumerate(accumulate(range(size)))
    ]
    assert (
        collect_sorted_rows(add_running_totals(df, ["key"], ["n"], total="n"))
        == expected
    )


@pytest.mark.parametrize(("after", "before"), [(0, 7), (-6, 6), (-20, -3)])
def test_join_supports_windows_after_around_or_before_impression(spark, after, before):
    impressions, views = generate_dense_timelines(step=1)
    expected = {
        (impression[1], view[2] - impression[4], views.count(view))
        for impression in impressions
        for view in views
        if view[:2] == impression[2:4] and after < view[2] - impression[4] < before
    }
    joined_df = join_visits_in_window(
        *make_show_and_visit_dfs(spark, impressions, views), after, before
    )
    assert collect_sorted_rows(
        joined_df.select("ad_id", "delay_ms", "view_count")
    ) == sorted(expected)


def test_next_visit_is_found_across_hour_boundaries(spark):
    impressions, views = generate_dense_timelines(step=HOUR_MS // 6)
    expected = [
        (
            ad_id,
            min(
                (
                    view[2] - ts_ms
                    for view in views
                    if view[0] == user and view[2] > ts_ms
                ),
                default=None,
            ),
        )
        for _, ad_id, user, _, ts_ms in impressions
    ]
    assert (
        collect_sorted_rows(
            with_next_visit_delay(
                *make_show_and_visit_dfs(spark, impressions, views)
            ).select("ad_id", "delay_ms")
        )
        == expected
    )


def test_timelines_report_matching_view_count(spark, odd_tables, reports):
    view_count = sum(
        len(row.visit_times)
        for row in show_visit_timelines(spark, odd_tables).collect()
    )
    assert f"matching_a_candidate={view_count}" in reports.text


@pytest.mark.parametrize("chunk_prefix", [None, 1])
def test_visitor_sets_of_any_size_round_trip_to_page_user_pairs(
    spark, tmp_path, chunk_prefix
):
    pairs = sorted((1, f"{n:x}") for n in range(60_000)) + [(2, 'a,"b')]
    tables = {
        "page_views": [(user, page, 0) for page, user in pairs]
        + [("other", 3, 0), (None, 1, 0)],
        "promoted_content": [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1)],
    }
    source = write_tables(tmp_path, tables)
    landing_page_visitor_sets(
        spark, source, output=tmp_path / "sets", chunk_prefix=chunk_prefix
    )
    assert (
        collect_sorted_rows(
            explode_visitors(
                Tables(spark, {"visitor_sets": tmp_path / "sets"})["visitor_sets"]
            )
        )
        == pairs
    )


def test_visitor_sets_and_page_views_produce_same_features(
    spark, small_tables, tmp_path
):
    landing_page_visitor_sets(spark, small_tables, output=tmp_path / "sets")
    assert read_output_csv(tmp_path / "sets")[0] == "document_id,uuids"
    source = {
        name: f"{small_tables}/{name}.parquet"
        for name in generate_edge_case_rows()
        if name != "page_views"
    }
    features_df = hashed_click_features(
        spark, source | {"visitor_sets": tmp_path / "sets"}
    )
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        hashed_click_features(spark, small_tables)
    )
