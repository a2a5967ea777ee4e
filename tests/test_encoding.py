"""Tests for rare-category pooling and one-hot encoding."""

import pytest

from rankflow.features.activities import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ActivityEncoder,
    build_model_inputs,
)
from rankflow.operators import encoding
from rankflow.operators.encoding import (
    POOLED_CODE,
    Vocabulary,
    pool_rare_categories,
    get_common_features,
)
from rankflow.plans.activities.jobs import one_hot_with_training_vocabulary
from rankflow.sources.tables import Tables
from tests.odd_rows import generate_edge_case_rows, write_tables
from tests.support import collect_sorted_rows


def make_codes_df(spark, *codes):
    return spark.createDataFrame(list(enumerate(codes)), "id int, codes array<int>")


def test_common_features_are_shared_columns_excluding_ids():
    assert get_common_features(
        ["id", "b", "a", "label"], ["a", "id", "b", "extra"], ["id"]
    ) == ["b", "a"]


def test_rare_categories_are_pooled_per_column(spark):
    pooled_df = pool_rare_categories(
        make_codes_df(spark, [1, 3], [2, 3], [2, 3], [1, 3], [3, 1])
    )
    assert [codes for _, codes in collect_sorted_rows(pooled_df)] == [
        [1, 3],
        [2, 3],
        [2, 3],
        [1, 3],
        [POOLED_CODE, POOLED_CODE],
    ]


@pytest.mark.parametrize(
    "max_listed", [0, 2, 100], ids=["all joined", "one joined", "none joined"]
)
def test_join_and_inline_lookup_give_same_feature_indices(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(encoding, "MAX_LISTED_CODES", max_listed)
    fitted_vocabulary = Vocabulary.fit(
        make_codes_df(spark, [10, 0], [10, 0], [9, 0], [9, 0], [5, 0]), min_count=2
    )
    vocabulary = Vocabulary(fitted_vocabulary.entries)
    test_df = make_codes_df(spark, [9, 0], [10, 9], [5, 0])
    assert collect_sorted_rows(
        vocabulary.with_slots(test_df).select("id", "slots")
    ) == [(0, [0, 3]), (1, [1, None]), (2, [None, 3])]
    assert vocabulary.with_slots(test_df, pool_unknown=True).filter(
        "id = 2"
    ).first().slots == [2, 3]


def test_saved_vocabulary_encodes_subset_consistently(spark, odd_tables, tmp_path):
    vocabulary_path = str(tmp_path / "vocabulary")
    encoded_rows = collect_sorted_rows(
        one_hot_with_training_vocabulary(
            spark, odd_tables, save_vocabulary=vocabulary_path
        )
    )
    tables = generate_edge_case_rows()
    subset_dir = write_tables(
        tmp_path, {"activities": tables["activities"][:1], "people": tables["people"]}
    )
    assert (
        collect_sorted_rows(
            one_hot_with_training_vocabulary(
                spark, subset_dir, vocabulary=vocabulary_path
            )
        )
        == encoded_rows[:1]
    )


def test_category_indices_stay_unique_above_lookup_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_LISTED_CODES", 12)
    tables = Tables(spark, odd_tables)
    inputs_df = build_model_inputs(tables["activities"], tables["people"])
    encoder = ActivityEncoder.fit(inputs_df, pooled=False)
    encoded_rows = (
        encoder.apply(inputs_df)
        .join(inputs_df, "activity_id")
        .select("codes", "slots")
        .collect()
    )
    pairs = {
        pair
        for codes, slots in encoded_rows
        for pair in zip(enumerate(codes), slots[-len(CATEGORICAL_FEATURES) :])
    }
    assert [slot for _, slot in sorted(pairs)] == list(
        range(len(NUMERIC_FEATURES), encoder.size)
    )
