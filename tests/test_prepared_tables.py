"""Tests that precomputed tables can replace raw logs as inputs to downstream jobs."""

import pytest

from rankflow.plans.enrichment.jobs import wide_click_table
from rankflow.plans.ingest.jobs import (
    ingest_displays_with_quarantine,
    ingest_page_views_by_header,
)
from rankflow.plans.ranking.jobs import rank_ads_by_click_rate, rank_ads_visited_first
from rankflow.plans.rates.jobs import merge_daily_click_counts
from rankflow.plans.visits.jobs import merge_landing_page_visitors
from rankflow.sources.tables import Tables
from rankflow.streaming.jobs import stream_ad_click_rates
from tests.odd_rows import generate_edge_case_rows, write_rows, write_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def without_logs(odd_tables):
    return {
        name: f"{odd_tables}/{name}.parquet"
        for name in ("clicks_test", "displays", "promoted_content")
    }


def test_ranking_from_merged_tables_matches_raw_logs(
    spark, odd_tables, without_logs, tmp_path
):
    merged_paths = {
        "ad_rates": tmp_path / "rates",
        "landing_visitors": tmp_path / "visitors",
    }
    merge_daily_click_counts(spark, odd_tables, output=merged_paths["ad_rates"])
    merge_landing_page_visitors(
        spark, odd_tables, output=merged_paths["landing_visitors"]
    )
    assert collect_sorted_rows(
        rank_ads_visited_first(spark, without_logs | merged_paths)
    ) == collect_sorted_rows(rank_ads_visited_first(spark, odd_tables))


@pytest.mark.parametrize("job", [rank_ads_visited_first, wide_click_table])
def test_stale_precomputed_tables_in_source_dir_are_ignored(
    spark, odd_tables, tmp_path, job
):
    stale_tables = {
        "ad_rates": [(1, 9, 9)],
        "landing_visitors": [],
        "visitor_sets": [],
        "top_categories": [(1, 77)],
    }
    assert collect_sorted_rows(
        job(spark, write_tables(tmp_path, generate_edge_case_rows() | stale_tables))
    ) == collect_sorted_rows(job(spark, odd_tables))


def test_only_latest_streamed_counts_per_ad_are_used(
    spark, odd_tables, without_logs, tmp_path
):
    for batch_id in range(2):
        write_rows(
            tmp_path / f"shows/{batch_id}.parquet",
            "clicks_train",
            generate_edge_case_rows()["clicks_train"][batch_id::2],
        )
    source = without_logs | {"ad_rates": tmp_path / "rates"}
    rates_df = stream_ad_click_rates(
        spark, shows=tmp_path / "shows", output=source["ad_rates"], files_per_batch=1
    )
    assert collect_sorted_rows(
        Tables(spark, source)["ad_rates"]
    ) == collect_sorted_rows(rates_df.drop("rate"))
    assert collect_sorted_rows(
        rank_ads_by_click_rate(spark, source)
    ) == collect_sorted_rows(rank_ads_by_click_rate(spark, odd_tables))


def test_ingested_tables_match_source_files(spark, tmp_path):
    header = "display_id,uuid,document_id,timestamp,platform,geo_location"
    (tmp_path / "displays.csv").write_text(
        f"{header}\n1,007,5,0,01,US\n2,,5,86400000,2,\n"
    )
    (tmp_path / "page_views.csv").write_text(
        "uuid,document_id,timestamp\n007,5,0\n007,5,0\n,6,86400000\n"
    )
    ingest_displays_with_quarantine(
        spark, files=tmp_path / "displays.csv", output=tmp_path / "shown"
    )
    ingest_page_views_by_header(
        spark, files=tmp_path / "page_views.csv", output=tmp_path / "viewed"
    )
    ingested_paths = {
        "displays": tmp_path / "shown/accepted",
        "page_views": tmp_path / "viewed",
    }
    for name in ingested_paths:
        assert collect_sorted_rows(
            Tables(spark, ingested_paths)[name]
        ) == collect_sorted_rows(Tables(spark, tmp_path)[name])
