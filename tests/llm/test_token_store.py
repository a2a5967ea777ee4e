"""Tests for token ids against the reference tokenizer, and for token store round trips."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from rankflow.llm.inputs import BYTE_BPE_FILE, get_vocabulary_path
from rankflow.llm.token_store import read_token_store, write_token_store
from rankflow.llm.tokenizer import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, token_ids

VOCABULARY = get_vocabulary_path(BYTE_BPE_FILE)
ENCODER = TextEncoder(VOCABULARY)
FRAGMENTS = [
    *" \n\t\r \u0085 　\x1c'sa1.<é漢🙂",
    "  ",
    "'ll",
    "word",
    ".\n",
    "×",
    "<|endoftext|>",
]


def read(spark, path, doc_ids=None):
    rows = read_token_store(spark, str(path), doc_ids).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


def expected_store(sorted_docs):
    start = 0
    for doc_id, text in sorted_docs:
        ids = token_ids(text)
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.fixture(scope="module")
def short_texts(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    texts = [generate_prose(seed, 25) for seed in range(800)]
    write_token_store(
        documents(spark, texts),
        str(path),
        VOCABULARY,
        dictionary_bytes=8_192,
        sample_documents=400,
    )
    return path, texts


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=600, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts), 0)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        token_ids(text) for text in texts
    ]


def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, many_partitions):
    sorted_docs = [
        (None, "no id"),
        (-3, "a"),
        (-3, "b"),
        (-3, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, generate_prose(1, 100_000)),
    ]
    doc_ids, texts = zip(*reversed(sorted_docs))
    write_token_store(
        documents(spark, texts, doc_ids), str(tmp_path / "store"), VOCABULARY
    )
    assert len(list((tmp_path / "store" / "data").iterdir())) > 1
    assert read(spark, tmp_path / "store") == list(expected_store(sorted_docs))


def test_index_lookup_by_doc_id_ignores_orphan_files(spark, short_texts):
    path, texts = short_texts
    (path / "data" / "0000000-lostattempt.zst").write_bytes(b"half a frame")
    expected = list(expected_store(enumerate(texts)))
    assert read(spark, path, [5, 613, 9_999]) == [expected[5], expected[613]]


def test_dictionary_improves_compression_of_short_documents(short_texts):
    path, texts = short_texts
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_bytes = sum(
        len(compressor.compress(np.array(token_ids(text), "<u2").tobytes()))
        for text in texts
    )
    assert (
        sum(file.stat().st_size for file in (path / "data").iterdir())
        < 0.8 * baseline_bytes
    )


def test_existing_store_is_not_overwritten(spark, short_texts):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["new"]), str(short_texts[0]), VOCABULARY)


def test_supports_32_bit_token_ids_and_rejects_mismatched_dictionary(spark, tmp_path):
    write_token_store(
        documents(spark, ["word"]), str(tmp_path / "store"), VOCABULARY, end_id=70_000
    )
    assert read(spark, tmp_path / "store") == [
        (0, 0, 2, [token_ids("word")[0], 70_000])
    ]
    (tmp_path / "store" / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read(spark, tmp_path / "store")


def test_empty_input(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path / "store"), VOCABULARY)
    assert read(spark, tmp_path / "store") == []
