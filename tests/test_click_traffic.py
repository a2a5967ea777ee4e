"""Tests for data transfer between tasks during click model training."""

import pytest
from rankflow.operators.metrics import evaluate_click_predictions
from tests.odd_rows import write_tables
from tests.support import collect_sorted_rows

BITS = 15


@pytest.fixture(scope="module")
def tagged_ads(tmp_path_factory):
    """Write a synthetic log of 8000 displays, each showing 5 of 300 ads, with 30 topics per landing page."""
    impressions = [
        (n, (n * n // 7 + 7 * pos) % 300, int(pos == n % 5))
        for n in range(8000)
        for pos in range(5)
    ]
    tables = {
        "clicks_train": impressions,
        "clicks_test": [],
        "displays": [
            (n, f"u{n % 97}", n % 89, n * 140_000, "1", f"C{n % 7}>S{n % 11}>{n % 3}")
            for n in range(8000)
        ],
        "promoted_content": [(ad, ad, ad // 3, ad // 9) for ad in range(300)],
        "documents_meta": [],
        "documents_tags": [
            (ad, "topic", (ad + n * (1 + ad // 3)) % 211, 0.9)
            for ad in range(300)
            for n in range(30)
        ],
        "page_views": [],
    }
    return write_tables(tmp_path_factory.mktemp("tagged"), tables)


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_partition_local_metrics_match_default_evaluation(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    scored_df = spark.range(200, numPartitions=1).selectExpr(
        "nullif(bigint(sqrt(id)), 3) AS display_id",
        "nullif(id % 11, 2) AS ad_id",
        "double(1 + id % 4) / 5 AS score",
        "if(id % 13 = 0, NULL, int(id % 9 = 0)) AS clicked",
    )
    assert collect_sorted_rows(evaluate_click_predictions(scored_df, in_runs=True))[
        0
    ] == pytest.approx(collect_sorted_rows(evaluate_click_predictions(scored_df))[0])
