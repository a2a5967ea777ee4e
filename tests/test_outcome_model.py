"""Tests for outcome model AUC, early stopping and persistence."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from rankflow.operators import encoding
from rankflow.plans.activities import jobs
from tests.odd_rows import generate_edge_case_rows, write_tables
from tests.support import md5, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def labelled(medium_tables):
    sql = """
        SELECT activity_id, people_id, outcome, coalesce(char_38, 0) AS char_38
        FROM activities LEFT JOIN people USING (people_id) WHERE outcome IS NOT NULL"""
    return run_sql(sql, medium_tables).to_pandas()


def test_training_stops_at_max_rounds(spark, odd_tables):
    assert [
        row[0]
        for row in collect_sorted_rows(
            jobs.outcome_model_early_stopping(spark, odd_tables, max_rounds=3)
        )
    ] == [1, 2, 3]


@pytest.mark.parametrize(("outcome", "probability"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_training_is_skipped_without_both_classes(
    spark, tmp_path, outcome, probability
):
    tables = generate_edge_case_rows()
    activities = [(*activity[:-1], outcome) for activity in tables["activities"][:5]]
    source_dir = write_tables(
        tmp_path, {"activities": activities, "people": tables["people"]}
    )
    assert (
        collect_sorted_rows(jobs.outcome_model_early_stopping(spark, source_dir)) == []
    )
    predictions = collect_sorted_rows(
        jobs.activity_outcome_predictions(spark, source_dir)
    )
    assert [row[-1] for row in predictions] == pytest.approx([probability] * 5)
