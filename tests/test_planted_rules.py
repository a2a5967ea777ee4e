"""Tests that models learn a synthetic signal injected into the edge-case tables and generalize to holdout rows."""

import math

import pytest

from rankflow.plans.activities import jobs as activities
from rankflow.plans.search import jobs as search
from tests.odd_rows import TEXTS, generate_edge_case_rows, write_tables
from tests.support import md5, collect_sorted_rows

RELEVANT, IRRELEVANT = 3.0, 1.0


@pytest.fixture(scope="module")
def planted():
    """Return tables where advertiser determines clicks, title match sets relevance and category sets outcome."""
    tables = generate_edge_case_rows()
    clicked_ads = {
        ad for ad, _, _, advertiser in tables["promoted_content"] if advertiser == 1
    }
    titles = [f"{text or ''} Hinges" for text in TEXTS] + TEXTS
    pairs = [
        (pair_id, pair_id % 41, titles[pair_id % len(titles)]) for pair_id in range(600)
    ]
    return tables | {
        "clicks_train": [
            (display, ad, int(ad in clicked_ads))
            for display, ad, _ in tables["clicks_train"]
        ],
        "search_pairs": [
            (*pair, "hinged", RELEVANT if "Hinges" in (pair[2] or "") else IRRELEVANT)
            for pair in pairs
        ],
        "activities": [
            (*activity[:-1], int(activity[3] == "type 1"))
            for activity in tables["activities"]
        ],
    }


@pytest.fixture(scope="module")
def folder(planted, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), planted)


def test_random_forest_predicts_holdout_relevance_from_stem_matches(
    spark, planted, folder
):
    holdout_pdf = search.relevance_model_holdout(spark, folder, trees=50).toPandas()
    assert set(holdout_pdf.id) == {
        pair[0] for pair in planted["search_pairs"] if md5(pair[1]) < "33"
    }
    assert (holdout_pdf.predicted - holdout_pdf.relevance).abs().max() < 0.2
