"""Tests for BPE merge dropout using SentencePiece, a naive reference implementation and round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rankflow.llm.arrays import mix64
from rankflow.llm.inputs import SENTENCEPIECE_MODEL_FILE, get_vocabulary_path
from rankflow.llm.merge_dropout import (
    ID_BITS,
    Segmentation,
    decode_documents,
    encode_documents,
    load_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_sorted_rows

MODEL = get_vocabulary_path(SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)
TEXTS = [
    *(text for text in EDGE_CASE_TEXTS if text and "▁" not in text),
    "internationalisation" * 9,
    generate_prose(0, 400),
]


def segment(texts, dropout, key=7):
    return Segmentation(
        load_pieces(MODEL), texts, np.full(len(texts), key), dropout
    ).ids()


def reference_segment(text, dropout, key):
    """Tokenize by repeatedly merging the highest-scoring adjacent pair not skipped by hash-based dropout."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while True:
        candidates = []
        for index, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = REFERENCE_TOKENIZER.piece_to_id(left + right)
            if (
                piece_id
                and int(
                    mix64(np.array([key + (start << ID_BITS) + piece_id], np.uint64))[0]
                )
                >> 32
                >= dropout * 2**32
            ):
                candidates.append(
                    (
                        -REFERENCE_TOKENIZER.get_score(piece_id),
                        index,
                        (start, left + right),
                    )
                )
        if not candidates:
            return [REFERENCE_TOKENIZER.piece_to_id(symbol) for _, symbol in symbols]
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]


def test_zero_dropout_matches_sentencepiece():
    assert segment(TEXTS, 0).to_pylist() == REFERENCE_TOKENIZER.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_short_and_long_runs_match_reference_implementation(dropout):
    texts = [
        "the quick brown fox     jumps over unbelievable obstacles",
        "internationalisation" * 4,
        "aaaaaaa",
    ]
    assert segment(texts, dropout).to_pylist() == [
        reference_segment(text, dropout, 7) for text in texts
    ]


@given(st.lists(st.text(max_size=80), min_size=1, max_size=5), st.floats(0, 1))
@settings(max_examples=60, deadline=None)
def test_arbitrary_text_round_trips(texts, dropout):
    assert load_pieces(MODEL).decode(segment(texts, dropout)).to_pylist() == texts


def test_higher_dropout_produces_more_tokens():
    counts = [
        len(segment([generate_prose(1, 500)], dropout)[0])
        for dropout in (0, 0.1, 0.5, 1)
    ]
    assert counts == sorted(set(counts))


def test_edge_case_rows_round_trip_through_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 200_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 50, 50, None]
    encoded = encode_documents(documents(spark, texts, doc_ids), MODEL, verify=True)
    assert encoded.filter("lossless").count() == len(texts)
    assert collect_sorted_rows(decode_documents(encoded, MODEL)) == [
        (None, "no id"),
        *zip(doc_ids[:-1], (text or "" for text in texts)),
    ]


def test_encoding_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    docs = documents(spark, [generate_prose(3)] * 6)
    baseline = collect_sorted_rows(encode_documents(docs, MODEL))
    assert len({tuple(ids) for _, ids in baseline}) == 6
    assert baseline == collect_sorted_rows(encode_documents(docs.repartition(5), MODEL))
    assert baseline != collect_sorted_rows(encode_documents(docs, MODEL, seed=1))


def test_decoding_skips_special_and_invalid_token_ids(spark):
    ids = [
        1,
        None,
        -4,
        10**6,
        *REFERENCE_TOKENIZER.encode("word"),
        REFERENCE_TOKENIZER.piece_to_id("<0xFF>"),
        2,
    ]
    encoded = spark.createDataFrame(
        [(0, ids), (1, None)], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_documents(encoded, MODEL)) == [
        (0, "word�"),
        (1, ""),
    ]


def test_empty_input(spark):
    assert encode_documents(documents(spark, []), MODEL).count() == 0
