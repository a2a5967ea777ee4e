"""Tests for scoring policies, rankings and ranking metrics against hand-computed expected values."""

import random

import pytest
from pyspark.sql import functions as F

from rankflow.operators.metrics import (
    average_precision_at_k,
    evaluate_click_predictions,
    map_at_k,
)
from rankflow.operators.ranking import (
    build_ranked_lists,
    collect_ad_lists,
    explode_ad_lists,
)
from rankflow.operators.scoring import score_by_rate, score_tiered
from tests.support import collect_sorted_rows


@pytest.fixture
def history(spark):
    """Return click history with clicks/impressions of 2/10 for ad 1, 1/1 for ad 2 and 0/4 for ad 3."""
    return spark.createDataFrame(
        [(1, 1)] * 2 + [(1, 0)] * 8 + [(2, 1)] + [(3, 0)] * 4, "ad_id long, clicked int"
    )


@pytest.fixture
def candidates(spark):
    return spark.createDataFrame(
        [(7, ad) for ad in (4, 3, 2, 1)], "display_id long, ad_id long"
    )


def make_scored_shows(spark, *clicked_ranks_per_display):
    impressions = [
        (display_id, rank, 1 / (rank + 1), int(rank in clicked_ranks))
        for display_id, clicked_ranks in enumerate(clicked_ranks_per_display)
        for rank in range(1, 41)
    ]
    return spark.createDataFrame(
        impressions, "display_id long, ad_id long, score double, clicked int"
    )


def test_unclicked_and_unseen_ads_tie_at_zero(candidates, history):
    scored_df = score_by_rate(candidates, history)
    assert collect_sorted_rows(scored_df.select("ad_id", "score")) == [
        (1, 0.1),
        (2, 1 / 11),
        (3, 0.0),
        (4, 0.0),
    ]
    assert collect_sorted_rows(build_ranked_lists(scored_df.union(scored_df))) == [
        (7, "1 2 3 4")
    ]


def test_tiered_scoring_prioritizes_visited_then_unseen_ads(candidates, history):
    scored_df = score_tiered(candidates, history)
    assert collect_sorted_rows(scored_df.select("ad_id", "score")) == [
        (1, 0.1),
        (2, 1 / 11),
        (3, -4.0),
        (4, 0.2),
    ]
    assert collect_sorted_rows(
        build_ranked_lists(score_tiered(candidates, history, F.col("ad_id") == 3))
    ) == [(7, "3 4 1 2")]


def test_reranking_is_stable_and_idempotent(spark, history):
    def rerank(lists_df):
        return collect_ad_lists(score_by_rate(explode_ad_lists(lists_df), history))

    reranked_df = rerank(
        spark.createDataFrame(
            [(1, "4 2 3  4 1 "), (2, "")], "display_id long, ad_ids string"
        )
    )
    assert (
        collect_sorted_rows(reranked_df)
        == collect_sorted_rows(rerank(reranked_df))
        == [(1, "1 2 4 3 4"), (2, "")]
    )


def test_rank_12_cutoff_applies_to_map_but_not_mrr(spark):
    scored_df = make_scored_shows(spark, [1], [2], [13])
    assert collect_sorted_rows(map_at_k(scored_df)) == [(3, 0.5)]
    assert evaluate_click_predictions(scored_df).first().mrr == pytest.approx(41 / 78)


def test_average_precision_with_zero_multiple_and_more_than_k_clicks(spark):
    rows = collect_sorted_rows(
        average_precision_at_k(
            make_scored_shows(spark, [], [2, 3, 30], range(1, 21), range(12, 41))
        )
    )
    assert [precision for _, precision in rows] == pytest.approx(
        [0, (1 / 2 + 2 / 3) / 3, 1, 1 / 12 / 12]
    )
