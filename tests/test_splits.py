"""Tests for holdout splits and global row indexing."""

import pytest
from pyspark.sql import functions as F

from rankflow.operators import splits
from rankflow.operators.numbering import add_row_index
from rankflow.plans.splits.jobs import split_by_display
from tests.odd_rows import generate_edge_case_rows
from tests.support import md5, collect_sorted_rows


def held_out(df, fraction, seed=None):
    return {
        row.id
        for row in df.filter(
            splits.holdout_by_hash_rank(df, "id", fraction, seed)
        ).collect()
    }


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.009, 0), (0.29, 29), (1, 100)])
def test_holdout_contains_exactly_the_keys_with_lowest_hashes(spark, share, size):
    assert held_out(spark.range(100), share) == set(sorted(range(100), key=md5)[:size])


def test_hash_cutoff_is_found_across_multiple_histogram_levels(spark, monkeypatch):
    monkeypatch.setattr(splits, "HISTOGRAM_DIGITS", 1)
    assert held_out(spark.range(9000), 1 / 3) == set(
        sorted(range(9000), key=md5)[:3000]
    )


def test_random_split_depends_only_on_seed_and_distinct_keys(spark):
    keys_df = spark.range(200)
    duplicated_df = keys_df.union(keys_df.filter("id < 50")).repartition(5)
    assert (
        held_out(keys_df, 0.1, seed=1)
        == held_out(duplicated_df, 0.1, seed=1)
        != held_out(keys_df, 0.1, seed=2)
    )


def test_split_job_preserves_rows_and_assigns_each_display_to_one_subset(
    spark, odd_tables
):
    impressions = collect_sorted_rows(split_by_display(spark, odd_tables))
    assert [row[:3] for row in impressions] == sorted(
        generate_edge_case_rows()["clicks_train"]
    )
    train_ids, valid_ids = (
        {row[0] for row in impressions if row[3] == subset}
        for subset in ("train", "valid")
    )
    assert train_ids.isdisjoint(valid_ids)
    assert len(valid_ids) == len(train_ids | valid_ids) // 10


def test_holdout_fraction_above_one_is_rejected(spark):
    with pytest.raises(ValueError, match="share"):
        held_out(spark.range(3), 1.5)


def test_row_index_is_contiguous_when_duplicate_keys_span_partitions(
    spark, many_partitions
):
    keys_df = spark.range(0, 3000, 1, 6).select(
        F.when(F.col("id") % 3 == 0, 40).otherwise(F.col("id") % 97).alias("key")
    )
    indexed_rows = collect_sorted_rows(
        add_row_index(keys_df, ["key"], "number").select("number", "key")
    )
    assert indexed_rows == [
        (index, key) for index, (key,) in enumerate(collect_sorted_rows(keys_df))
    ]
