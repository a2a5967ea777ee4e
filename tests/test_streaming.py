"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rankflow.functions.times import HOUR_MS, LOG_ORIGIN_MS
from rankflow.plans.ranking.jobs import rank_ads_by_click_rate
from rankflow.plans.rates.jobs import ad_click_rates
from rankflow.sources.filesystem import Location
from rankflow.sources.scratch import materialize
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Tables
from rankflow.streaming import jobs
from rankflow.streaming.runner import read_file_stream, run_stream
from rankflow.streaming.visits import VisitCredits, VisitMatches
from tests.odd_rows import generate_edge_case_rows, write_rows, write_tables
from tests.support import collect_sorted_rows

MONTH_SECONDS = 30 * 24 * 3600
WINDOW = 6


def write_stream_files(folder, table, records, files=3, first=0):
    """Split the records, in order, across Parquet files with modification times one month apart."""
    rows_per_file = -(-len(records) // files)
    for index in range(files):
        file = folder / f"{first + index}.parquet"
        write_rows(
            file, table, records[index * rows_per_file : (index + 1) * rows_per_file]
        )
        os.utime(file, ((first + index + 100) * MONTH_SECONDS,) * 2)
    return str(folder)


@pytest.fixture
def with_a_stop(stop_at_commit, tmp_path):
    """Return a runner that interrupts a job at a given commit, then reruns it to completion."""

    def run_with_restart(job, *args, commit=2, after=False, **kwargs):
        kwargs |= {"output": str(tmp_path / "output"), "files_per_batch": 1}
        stop_at_commit(commit, after)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(*args, **kwargs)
        return job(*args, **kwargs)

    return run_with_restart


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the record", "after the record"]
)
def test_click_rates_match_batch_job_after_restart(
    spark, odd_tables, tmp_path, with_a_stop, after
):
    impressions_path = write_stream_files(
        tmp_path / "shows", "clicks_train", generate_edge_case_rows()["clicks_train"]
    )
    rates_df = with_a_stop(
        jobs.stream_ad_click_rates, spark, shows=impressions_path, after=after
    )
    assert collect_sorted_rows(rates_df) == collect_sorted_rows(
        ad_click_rates(spark, odd_tables).select(rates_df.columns)
    )


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    for file_index in (0, -5):
        impressions_path = write_stream_files(
            tmp_path / "shows", "clicks_train", [(1, 1, 1)], files=1, first=file_index
        )
        rates_df = jobs.stream_ad_click_rates(
            spark, shows=impressions_path, output=str(tmp_path / "output")
        )
    assert rates_df.first().show_count == 2


def test_micro_batch_uses_aqe_and_cleans_up_scratch_tables(spark, tmp_path):
    impressions_path = write_stream_files(
        tmp_path / "shows", "clicks_train", [(1, 1, 1)], files=1
    )
    aqe_settings, scratch_files = [], []

    def inspect_batch(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        scratch_files.extend(materialize(batch_df, "counts").inputFiles())

    counts_df = (
        read_file_stream(spark, impressions_path, "clicks_train", 1)
        .groupBy("ad_id")
        .count()
    )
    run_stream(
        counts_df,
        StoredTable(spark, tmp_path / "output", "ad_id bigint"),
        inspect_batch,
        follow=False,
    )
    assert aqe_settings == ["true"]
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_displays_per_hour(spark, tmp_path, with_a_stop):
    displays = generate_edge_case_rows()["displays"]
    hourly_counts_df = with_a_stop(
        jobs.stream_displays_per_hour,
        spark,
        displays=write_stream_files(tmp_path / "log", "displays", displays),
    )
    expected = Counter(
        (display[3] + LOG_ORIGIN_MS) // HOUR_MS * 3600 for display in set(displays)
    )
    assert collect_sorted_rows(
        hourly_counts_df.withColumn("hour_start", F.unix_seconds("hour_start"))
    ) == sorted(expected.items())


def test_rankings_match_batch_job_after_restart(
    spark, odd_tables, tmp_path, with_a_stop
):
    candidates_path = write_stream_files(
        tmp_path / "candidates", "clicks_test", generate_edge_case_rows()["clicks_test"]
    )
    rankings_df = with_a_stop(
        jobs.stream_rank_candidates,
        spark,
        odd_tables,
        candidates=candidates_path,
        after=True,
    )
    assert collect_sorted_rows(rankings_df) == collect_sorted_rows(
        rank_ads_by_click_rate(spark, odd_tables)
    )


@pytest.fixture(
    params=[3, 15, 1000], ids=["nearly in order", "rather late", "in any order"]
)
def contested(request, tmp_path):
    """Return impressions with overlapping windows, page views, and job kwargs to stream both at the given lateness."""
    max_lateness = request.param
    rng = random.Random(max_lateness)
    users = [f"u{index}" for index in range(25)]
    impressions = [
        (display_id, 1, rng.choice(users), 9, rng.randrange(40))
        for display_id in range(500)
    ]
    views = [(rng.choice(users), 9, rng.randrange(40)) for _ in range(450)]
    displays = [
        (display_id, user, 5, ts_ms, None, None)
        for display_id, _, user, _, ts_ms in impressions + impressions[:100]
    ]
    displays.sort(key=lambda display: display[3] + rng.randrange(max_lateness))
    views_by_arrival = sorted(
        [*views, (None, 9, 5), ("u1", 8, 5)],
        key=lambda view: view[2] + rng.randrange(max_lateness),
    )
    static_tables = {
        "clicks_test": [impression[:2] for impression in impressions * 2] + [(1, 2)],
        "promoted_content": [(1, 9, 1, 1)],
    }
    job_kwargs = {
        "source": write_tables(tmp_path, static_tables),
        "displays": write_stream_files(tmp_path / "log", "displays", displays),
        "views": write_stream_files(tmp_path / "views", "page_views", views_by_arrival),
        "window_ms": WINDOW,
    }
    return impressions, views, job_kwargs


def test_visit_matches(spark, contested, with_a_stop):
    impressions, views, job_kwargs = contested
    candidate_matches = {
        (*impression[:2], view[2], view[2] - impression[4])
        for impression in impressions
        for view in views
        if view[0] == impression[2]
    }
    matches_df = with_a_stop(jobs.stream_visit_matches, spark, commit=4, **job_kwargs)
    assert collect_sorted_rows(matches_df) == sorted(
        match for match in candidate_matches if 0 < match[3] < WINDOW
    )


def test_visit_is_reattributed_to_late_impression_without_rewriting_other_rows(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        {"clicks_test": [(1, 1), (2, 1), (3, 1)], "promoted_content": [(1, 9, 1, 1)]},
    )
    displays = [
        (2, "a", 5, 20, None, None),
        (3, "b", 5, 20, None, None),
        (1, "a", 5, 10, None, None),
    ]
    stream_paths = {
        "displays": write_stream_files(tmp_path / "log", "displays", displays, files=2),
        "views": write_stream_files(
            tmp_path / "views", "page_views", [("a", 9, 30), ("b", 9, 30)], files=1
        ),
    }
    attributions_df = jobs.stream_visit_attribution(
        spark, source, output=tmp_path / "out", files_per_batch=1, **stream_paths
    )
    assert collect_sorted_rows(attributions_df) == [(1, 1, 10, 30), (3, 1, 20, 30)]
    second_batch_df = StoredTable(
        spark, tmp_path / "out", "display_id bigint, visit_ts_ms bigint"
    ).written_by(1)
    assert collect_sorted_rows(second_batch_df) == [(1, 30), (2, None)]


@pytest.mark.parametrize("kind", [VisitCredits, VisitMatches])
def test_unmatched_views_are_logged_without_extra_shuffles_or_writes(
    spark, tmp_path, traffic, kind
):
    source = write_tables(
        tmp_path, {"clicks_test": [(1, 1)], "promoted_content": [(1, 9, 1, 1)]}
    )
    processor = kind(Tables(spark, source), str(tmp_path / "out"), WINDOW)
    num_events = 20_000
    key_exprs = (
        "if(id = 0, 1L, NULL) AS display_id",
        "if(id = 0, NULL, 9L) AS landing_id",
    )
    events_df = spark.range(num_events).selectExpr(
        "sha2(string(id DIV 2 * id), 256) AS uuid", "id AS ts_ms", *key_exprs
    )
    io_metrics = traffic(lambda: processor.apply(events_df, 0))
    assert collect_sorted_rows(
        processor.table.read().select("display_id", "ad_id", "visit_ts_ms")
    ) == [(1, 1, 1)]
    # Appending to the event log shuffles and writes each 64-character user ID once.
    assert io_metrics["shuffled"] + io_metrics["wrote"] < 3.5 * 64 * num_events


def test_micro_batch_is_scanned_once_and_tolerates_duplicate_null_and_unmatched_rows(
    spark, tmp_path
):
    static_tables = {
        "clicks_test": [(display_id, 1) for display_id in (1, 2, 3, 4, None)],
        "promoted_content": [(1, 9, 1, 1)] * 2,
    }
    processor = VisitCredits(
        Tables(spark, write_tables(tmp_path, static_tables)),
        str(tmp_path / "out"),
        WINDOW,
    )
    display_events = [
        ("a", 11, 2, None),
        ("a", 11, 2, None),
        ("a", 12, 3, None),
        ("a", None, 4, None),
    ]
    view_events = [
        ("a", 13, None, 9),
        ("a", 13, None, 9),
        ("a", None, None, 9),
        ("a", 14, None, 8),
        ("a", 14, None, None),
    ]
    batches = [
        ([], []),
        ([("a", 0, 77, None)], []),
        (display_events + view_events, [(2, 1, 11, 13), (3, 1, 12, 13)]),
        ([("a", 10, 1, None), ("a", 11, 2, None)], [(1, 1, 10, 13), (2, 1, 11, 13)]),
    ]
    rows_read = spark.sparkContext.accumulator(0)
    initial_cached_rdds = set(spark.sparkContext._jsc.getPersistentRDDs())
    count_rows_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    for batch_id, (records, expected) in enumerate(batches):
        events_df = spark.createDataFrame(
            records, "uuid string, ts_ms long, display_id long, landing_id long"
        )
        rows_read.value = 0
        processor.apply(events_df.filter(count_rows_udf("uuid")), batch_id)
        assert collect_sorted_rows(processor.current()) == expected
        assert rows_read.value == len(records)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdds


def test_shuffle_partition_count_does_not_affect_trained_model(
    spark, odd_tables, tmp_path, many_partitions, configure
):
    impressions_path = write_stream_files(
        tmp_path / "shows",
        "clicks_train",
        generate_edge_case_rows()["clicks_train"],
        files=3,
    )
    results = []
    for num_partitions in ("4", "48"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        job_kwargs = {
            "shows": impressions_path,
            "output": tmp_path / num_partitions,
            "files_per_batch": 1,
        }
        results.append(
            jobs.stream_click_model_learning(spark, odd_tables, **job_kwargs)
        )
    assert collect_sorted_rows(results[0]) == collect_sorted_rows(results[1])


def test_restart_does_not_affect_trained_model(
    spark, odd_tables, tmp_path, with_a_stop
):
    impressions_path = write_stream_files(
        tmp_path / "shows", "clicks_train", generate_edge_case_rows()["clicks_train"]
    )
    uninterrupted_df = jobs.stream_click_model_learning(
        spark,
        odd_tables,
        shows=impressions_path,
        output=tmp_path / "o",
        files_per_batch=1,
    )
    assert collect_sorted_rows(
        with_a_stop(
            jobs.stream_click_model_learning,
            spark,
            odd_tables,
            shows=impressions_path,
            commit=4,
        )
    ) == collect_sorted_rows(uninterrupted_df)
