"""Tests for the cutting-stock solver against brute force, and packed sequences against their source documents."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankflow.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from rankflow.llm.inputs import BYTE_BPE_FILE, read_table, get_vocabulary_path
from rankflow.llm.jobs import pack_pieces
from rankflow.llm.packing import pack_documents, assign_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, token_ids
from tests.support import collect_sorted_rows

VOCABULARY = get_vocabulary_path(BYTE_BPE_FILE)
COUNTS = st.sampled_from([0, 0, 1, 3, 40, 10**9])
HISTOGRAMS = st.lists(COUNTS, min_size=1, max_size=40).map(
    lambda counts: np.array([0, *counts])
)


@given(HISTOGRAMS)
@settings(max_examples=80, deadline=None)
def test_plan_covers_each_piece_once_and_is_near_lower_bound(histogram):
    plan = plan_patterns(histogram)
    assert np.array_equal(
        sum((pattern * count for pattern, count in plan), 0 * histogram), histogram
    )
    assert all(
        pattern @ np.arange(len(histogram)) < len(histogram) for pattern, _ in plan
    )
    if plan:
        lower_bound = solve_relaxation(histogram).lower_bound
        assert (
            lower_bound * (1 - 1e-9)
            <= sum(count for _, count in plan)
            <= lower_bound * 1.001 + len(histogram)
        )


def test_column_generation_improves_greedy_solution_to_known_optimum():
    histogram = np.zeros(101, np.int64)
    histogram[[45, 36, 31, 14]] = 97, 610, 395, 211
    assert solve_relaxation(histogram, max_pricings=0).uses.sum() > 453
    assert solve_relaxation(histogram).uses.sum() == pytest.approx(452.25)


def test_knapsack_finds_highest_value_patterns():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.1, -0.2, 0.27, 0.44])
    feasible_patterns = [
        pattern for pattern in product(range(9), repeat=4) if lengths @ pattern <= 25
    ]
    best_values = [
        max(prices @ pattern for pattern in feasible_patterns if pattern[item])
        for item in range(4)
    ]
    assert find_best_patterns(lengths, prices, 25) @ prices == pytest.approx(
        best_values
    )


def test_pieces_cover_documents_and_fill_sequences(spark, medium_tables):
    pieces = (
        pack_pieces(spark, medium_tables).orderBy("sequence_id", "offset").collect()
    )
    expected = [
        (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
        for doc_id, text in read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
        for ids in [np.array(token_ids(text), "<u4")]
        for start in range(0, len(ids), 1024)
        for piece in [ids[start : start + 1024]]
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_packs_all_edge_case_rows_into_padded_sequences(spark, many_partitions):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 20_000), *["a common text"] * 300]
    doc_ids = [None, *range(1, 9), *[77] * 300]
    actual = Counter()
    for sequence in pack_documents(
        documents(spark, texts, doc_ids), VOCABULARY, capacity=48, pad_id=9
    ).collect():
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert tokens[n_tokens:] == [9] * (
            0 if n_tokens.bit_count() == 1 else 48 - n_tokens
        )
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], n_tokens]
        ):
            actual[doc_id, tuple(tokens[start:end])] += 1
    encoded = zip(doc_ids, map(token_ids, texts))
    assert actual == Counter(
        (doc_id, tuple(ids[i : i + 48]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 48)
    )


def test_sequence_assignment_is_independent_of_partitioning_and_extra_columns(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0L AS start", "id % 7 * 9 + 1 AS length", "1 AS rank"
    )
    assert collect_sorted_rows(assign_sequences(pieces, 64)) == collect_sorted_rows(
        assign_sequences(pieces.repartition(7), 64)
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no place"):
        assign_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0L AS start", "65L AS length"),
            64,
        )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).count() == 0
