"""Tests for raw file ingestion."""

from datetime import date

import pytest

from rankflow.plans.ingest import jobs
from rankflow.sources.csv_files import MissingColumnError
from tests.support import collect_sorted_rows

# Synthetic log with deliberately malformed records.
DISPLAY_LOG = """\
display_id,uuid,document_id,timestamp,platform,geo_location
1,00123,5,0,1,US>CA
1,00123,5,0,1,US>CA
2,,5,86400000,03,
3,u,5,0,\\N,US
4,u,5,0,,US
five,u,5,0,1,US
6,u,5,soon,1,US
7,u,5
8,u,5,0,1,US,extra
"""


def test_display_records_are_accepted_or_quarantined_with_reason(spark, tmp_path):
    (tmp_path / "log.csv").write_text(DISPLAY_LOG)
    result_df = jobs.ingest_displays_with_quarantine(
        spark, files=tmp_path / "log.csv", output=tmp_path / "out"
    )
    accepted_df = result_df.filter("status = 'accepted'").select(
        "display_id", "uuid", "platform"
    )
    assert collect_sorted_rows(accepted_df) == [
        (1, "00123", 1),
        (1, "00123", 1),
        (2, None, 3),
    ]
    assert result_df.count() == len(DISPLAY_LOG.splitlines()) - 1
    partitions = sorted(
        path.name for path in (tmp_path / "out/accepted").glob("display_date=*")
    )
    assert partitions == ["display_date=2016-06-14", "display_date=2016-06-15"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantined")).select(
            "display_id", "reason"
        )
    ) == [
        ("3", "platform is not a number"),
        ("4", "platform is not a number"),
        ("6", "timestamp is not a log time"),
        ("7", "wrong number of fields"),
        ("8", "wrong number of fields"),
        ("five", "display_id is not an integer"),
    ]


def test_page_views_are_ingested_exactly_once_regardless_of_column_order(
    spark, tmp_path, stop_at_commit
):
    def ingest():
        files = tmp_path / "*.csv"
        output = tmp_path / "table"
        return jobs.ingest_page_views_by_header(
            spark, files=files, output=output, files_per_load=1
        )

    (tmp_path / "a.csv").write_text(
        "uuid,document_id,timestamp,platform\n1e5,1,0,1\n1e5,1,0,1\n"
    )
    (tmp_path / "b.csv").write_text(
        "platform,timestamp,uuid,document_id\n2,86400000,,7\n"
    )
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        ingest()
    expected = [
        (None, 7, 86400000, date(2016, 6, 15)),
        *[("1e5", 1, 0, date(2016, 6, 14))] * 2,
    ]
    assert collect_sorted_rows(ingest()) == collect_sorted_rows(ingest()) == expected
    assert list(tmp_path.glob("table/*/view_date=2016-06-14"))
    (tmp_path / "c.csv").write_text("uuid,document_id\nu,1\n")
    with pytest.raises(MissingColumnError, match="c.csv lacks timestamp"):
        ingest()


def test_search_files_are_decoded_and_unioned_by_name(spark, tmp_path):
    train_csv = (
        'id,product_uid,product_title,search_term,relevance\n1,10,"½"" Café",bolt,2.5\n'
    )
    (tmp_path / "search_train.csv").write_text(train_csv, encoding="latin-1")
    (tmp_path / "search_test.csv").write_text(
        "search_term,id,product_uid,product_title\n90°,2,11,\n", "latin-1"
    )
    (tmp_path / "product_descriptions.csv").write_text(
        'product_uid,product_description\n10,"🔧\nkit"\n', "utf-8"
    )
    assert collect_sorted_rows(jobs.ingest_search_files(spark, tmp_path)) == [
        (1, 10, False, '½" Café', "bolt", 2.5, "🔧\nkit"),
        (2, 11, True, None, "90°", None, None),
    ]


def test_activity_ingestion_profiles_files_and_rejects_mismatched_columns(
    spark, tmp_path
):
    (tmp_path / "act_train.csv").write_text(
        "activity_id,date,outcome\n01,2023-01-01,1\n1,2023-01-01,0\n"
    )
    (tmp_path / "act_test.csv").write_text("activity_id,date\n")
    (tmp_path / "people.csv").write_text("people_id,subscribed\n1,True\n2,\n")
    assert collect_sorted_rows(jobs.ingest_activity_files(spark, tmp_path)) == [
        ("act_test", "activity_date", "date", 0, 0, 0),
        ("act_test", "activity_id", "text", 0, 0, 0),
        ("act_train", "activity_date", "date", 2, 0, 1),
        ("act_train", "activity_id", "text", 2, 0, 2),
        ("act_train", "outcome", "integer", 2, 0, 2),
        ("people", "people_id", "text", 2, 0, 2),
        ("people", "subscribed", "boolean", 2, 1, 1),
    ]
    (tmp_path / "act_test.csv").write_text("activity_id\n")
    with pytest.raises(ValueError, match="activity_date"):
        jobs.ingest_activity_files(spark, tmp_path)
