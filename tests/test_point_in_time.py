"""Tests for point-in-time features: correctness against a brute-force reference, shuffle volume and skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankflow.features import point_in_time
from rankflow.features.point_in_time import with_click_history
from rankflow.plans.click_model.features import point_in_time_click_features
from tests.odd_rows import write_tables
from tests.support import md5


def expected_features(tables):
    impressions = [("train", *row) for row in tables["clicks_train"]]
    impressions += [("test", *row, None) for row in tables["clicks_test"]]
    displays = {display[:4] for display in tables["displays"] if display[0] is not None}
    joined_rows = [
        (*row, *context)
        for row in impressions
        for context in [d[1:] for d in displays if d[0] == row[1]] or [[None] * 3]
    ]
    history = [
        (ad, page, ts_ms, clicked) for _, _, ad, clicked, _, page, ts_ms in joined_rows
    ]
    history = [row for row in history if None not in (row[0], *row[2:])]
    for subset, display, ad, clicked, user, page, ts_ms in set(joined_rows):
        ad_history = [
            row
            for row in history
            if ts_ms is not None and row[0] == ad and row[2] < ts_ms
        ]
        ad_page_history = [
            row for row in ad_history if page is not None and row[1] == page
        ]
        features = len(ad_history), sum(row[3] for row in ad_history) / (
            len(ad_history) + 10
        )
        features += len(ad_page_history), sum(row[3] for row in ad_page_history) / (
            len(ad_page_history) + 1
        )
        viewed_pages = {
            view[1]
            for view in tables["page_views"]
            if ts_ms is not None and view[0] == user and view[2] < ts_ms
        }
        for landing_id in [
            ad_row[1] for ad_row in tables["promoted_content"] if ad_row[0] == ad
        ] or [None]:
            yield subset, display, ad, clicked, ts_ms, *features, landing_id in viewed_pages


def test_features_match_reference_with_skew_ties_nulls_and_duplicates(
    spark, tmp_path, many_partitions
):
    rng = random.Random(0)

    def make_impression():
        return rng.choice([None, 7, 7, 7, *range(130)]), rng.choice(
            [None, 1, 1, 2, rng.randrange(40)]
        )

    users = [None, "a", "b", "c"]
    timestamps = [None, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, *range(-10, 30)]
    displays = [
        (
            display,
            rng.choice(users),
            rng.choice([None, 1, 2, 3]),
            rng.choice(timestamps),
            None,
            None,
        )
        for display in [*range(120), 3, 4, None]
    ]
    tables = {
        "clicks_train": [
            (*make_impression(), rng.choice([None, 0, 0, 1])) for _ in range(600)
        ]
        + [(200, 1, 1)] * 100,
        "clicks_test": [make_impression() for _ in range(200)] + [(200, 1)] * 50,
        "displays": [
            *displays,
            *displays[:20],
            (200, "a", 1, 5, None, None),
            (200, "b", 1, 5, None, None),
        ],
        "promoted_content": [(ad, 50 + ad % 3, 1, 1) for ad in [*range(30), 2, 9]]
        + [(1, 50, 1, 1)],
        "page_views": [
            (rng.choice(users[1:]), 50 + rng.randrange(3), rng.randrange(30))
            for _ in range(12)
        ],
    }
    features_df = point_in_time_click_features(spark, write_tables(tmp_path, tables))
    assert Counter(map(tuple, features_df.collect())) == Counter(
        expected_features(tables)
    )


def test_impressions_are_not_reshuffled_per_feature(
    spark, tmp_path, many_partitions, traffic
):
    rng = random.Random(0)
    impressions = [
        (display, ad, ad % 2)
        for display in range(10_000)
        for ad in rng.sample(range(500), 5)
    ]
    tables = {
        "clicks_train": impressions,
        "clicks_test": [],
        "displays": [
            (n, md5(n)[:14], rng.randrange(900), n * 977, None, None)
            for n in range(10_000)
        ],
        "promoted_content": [(ad, ad, 1, 1) for ad in range(500)],
        "page_views": [(md5(1)[:14], 1, 0)],
    }
    source_dir = write_tables(tmp_path, tables)
    metrics = traffic(lambda: point_in_time_click_features(spark, source_dir).toArrow())
    # Each impression is shuffled three times: by display, by ad and to join the user's visits.
    assert metrics["shuffled"] < 3 * 50 * len(impressions)


@pytest.mark.parametrize(
    "hot",
    [
        {"ad_id": 1},
        {"ad_id": None},
        {"ad_id": 1, "ts_ms": None},
        {"ad_id": 1, "display_id": 0, "ts_ms": 0},
    ],
    ids=["one ad", "no ad", "no time", "one show"],
)
def test_hot_key_does_not_cause_partition_skew(spark, configure, monkeypatch, hot):
    configure({"spark.sql.shuffle.partitions": "28"})
    defaults = {
        "display_id": F.col("id"),
        "ad_id": F.col("id") % 1000,
        "ts_ms": F.col("id"),
    }
    columns = defaults | {
        name: F.when(F.col("id") % 3 > 0, defaults[name]).otherwise(value)
        for name, value in hot.items()
    }
    impressions_df = (
        spark.range(30_000)
        .withColumns(columns | {"clicked": F.lit(1), "document_id": F.lit(5)})
        .drop("id")
    )
    captured_dfs = []
    original_fn = point_in_time._count_within_periods
    monkeypatch.setattr(
        point_in_time,
        "_count_within_periods",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    with_click_history(
        impressions_df, spark.range(1000).selectExpr("id AS ad_id", "id AS document_id")
    )
    assert (
        max(
            size
            for _, size in captured_dfs[0]
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 30_000 / 8
    )
