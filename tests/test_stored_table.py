"""Tests for stored tables and the jobs that merge batches into them."""

import pytest

from rankflow.functions.times import DAY_MS
from rankflow.plans.rates.jobs import merge_daily_click_counts
from rankflow.plans.visits.jobs import merge_landing_page_visitors
from rankflow.sources import stored_table
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Tables
from tests.odd_rows import write_rows, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sql_file

SCHEMA = "key int, value string"
FIRST_DELIVERY = {
    "clicks_train": [(1, 10, 1), (2, 20, 0), (9, 20, 0)],
    "displays": [(1, "a", 5, 0, None, None)],
    "page_views": [("a", 7, 5), ("a", 7, 8 * DAY_MS)],
    "promoted_content": [(10, 7, 1, 1)],
}
# Late data: an impression for a merged day, a new undated one, the display for an earlier undated one, and page views.
LATE_DELIVERY = {
    "clicks_train": [(1, 30, 0), (3, 40, 1)],
    "displays": [(2, "a", 5, DAY_MS, None, None)],
    "page_views": [("a", 7, 1), ("b", 7, 2)],
}


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_UPSERT_FOLDERS", 2)
    table = StoredTable(spark, tmp_path, SCHEMA, ["key"])
    assert collect_sorted_rows(table.read()) == []
    for batch_id, changes in enumerate(
        [[(1, "a"), (2, "b")], [(2, "c"), (4, "d")], [(3, "e")], [(1, None)]]
    ):
        table.upsert(spark.createDataFrame(changes, SCHEMA), batch_id)
    reopened = StoredTable(spark, tmp_path, SCHEMA, ["key"])
    assert collect_sorted_rows(reopened.read()) == [
        (1, None),
        (2, "c"),
        (3, "e"),
        (4, "d"),
    ]
    assert len(reopened.live_folders()) == 2


def test_append_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, stop_at_commit
):
    batch_df = spark.createDataFrame([(1, "a")], SCHEMA)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        StoredTable(spark, tmp_path, SCHEMA).append(batch_df, "monday")
    assert collect_sorted_rows(StoredTable(spark, tmp_path, SCHEMA).read()) == []
    for _ in range(2):
        StoredTable(spark, tmp_path, SCHEMA).append(batch_df, "monday")
    assert collect_sorted_rows(StoredTable(spark, tmp_path, SCHEMA).read()) == [
        (1, "a")
    ]


def test_opening_a_table_reads_only_latest_commit_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "RECORDS_PER_SUMMARY", 3)
    for batch_id in range(8):
        StoredTable(spark, tmp_path, SCHEMA).append(
            spark.sql(f"SELECT {batch_id} AS key, 'a' AS value"), batch_id
        )
    for commit_file in sorted(tmp_path.glob("_commits/*.json"))[:6]:
        commit_file.write_text("spoilt for the test")
    assert collect_sorted_rows(StoredTable(spark, tmp_path, SCHEMA).read()) == [
        (batch_id, "a") for batch_id in range(8)
    ]


def test_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (StoredTable(spark, tmp_path, SCHEMA) for _ in range(2))
    writer.append(spark.createDataFrame([(1, "a")], SCHEMA), "monday")
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.createDataFrame([(2, "b")], SCHEMA), "tuesday")


@pytest.mark.parametrize("job", [merge_daily_click_counts, merge_landing_page_visitors])
def test_merge_resumes_after_interruption_and_skips_committed_batches(
    spark, odd_tables, tmp_path, stop_at_commit, job
):
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        job(spark, odd_tables, output=tmp_path)
    job(spark, odd_tables, output=tmp_path)
    files_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(
        job(spark, odd_tables, output=tmp_path).toArrow(),
        run_sql(sql_file(job).read_text(), odd_tables),
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun


@pytest.mark.parametrize("job", [merge_daily_click_counts, merge_landing_page_visitors])
def test_late_rows_are_merged_without_rereading_processed_files(spark, tmp_path, job):
    for index, delivery in enumerate([FIRST_DELIVERY, LATE_DELIVERY]):
        for folder in ("whole", "growing"):
            for name, records in delivery.items():
                write_rows(
                    tmp_path / folder / f"{name}.parquet" / f"file {index}.parquet",
                    name,
                    records,
                )
        merged_df = job(spark, tmp_path / "growing", output=tmp_path / "merged")
        # Corrupt the processed files so that any attempt to reread them fails.
        for file in [
            *tmp_path.glob("growing/clicks_train*/*"),
            *tmp_path.glob("growing/page_views*/*"),
        ]:
            file.write_bytes(bytes(file.stat().st_size))
        assert_same_rows(
            merged_df.toArrow(), run_sql(sql_file(job).read_text(), tmp_path / "whole")
        )


@pytest.mark.parametrize("job", [merge_daily_click_counts, merge_landing_page_visitors])
def test_input_overwritten_in_place_is_reprocessed(spark, tmp_path, job):
    job(spark, write_tables(tmp_path, FIRST_DELIVERY), output=tmp_path / "merged")
    updated_source = write_tables(
        tmp_path,
        {
            name: records + LATE_DELIVERY.get(name, [])
            for name, records in FIRST_DELIVERY.items()
        },
    )
    assert_same_rows(
        job(spark, updated_source, output=tmp_path / "merged").toArrow(),
        run_sql(sql_file(job).read_text(), updated_source),
    )


@pytest.mark.parametrize("commit", [1, 2], ids=["the delivery", "its first batch"])
def test_uncommitted_data_is_not_visible_to_other_jobs(
    spark, odd_tables, tmp_path, stop_at_commit, commit
):
    stop_at_commit(commit)
    with pytest.raises(InterruptedError):
        merge_daily_click_counts(spark, odd_tables, output=tmp_path)
    assert collect_sorted_rows(Tables(spark, {"ad_rates": tmp_path})["ad_rates"]) == []
