"""Tests for chunking Arrow text batches and releasing native memory."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankflow.llm.memory import release_native_memory
from rankflow.llm.tasks import chunk_batches, map_batches


def make_record_batches(text_batches):
    return (
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    )


@given(
    st.lists(st.lists(st.text("ab", max_size=30), max_size=6), max_size=6),
    st.integers(1, 80),
)
@settings(deadline=None)
def test_chunks_preserve_rows_and_exceed_target_size_by_at_most_one_text(
    text_batches, target_size
):
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches(make_record_batches(text_batches), target_size)
    ]
    assert sum(chunks, []) == sum(text_batches, [])
    assert all(texts and len("".join(texts[:-1])) < target_size for texts in chunks)


def test_small_batches_are_coalesced():
    assert [
        chunk.num_rows
        for chunk in chunk_batches(make_record_batches([["x" * 100]] * 9), 400)
    ] == [4, 4, 1]


def test_workers_use_system_allocator(spark):
    def get_allocator_name(batches):
        return (
            pa.record_batch({"name": [pa.default_memory_pool().backend_name]})
            for _ in batches
        )

    assert (
        map_batches(spark.range(1), get_allocator_name, "name string").first().name
        == "system"
    )


def test_releases_native_memory_on_supported_jvms(spark):
    java = spark._jvm.java.lang
    version = java.Runtime.version()
    is_supported = java.System.getProperty("os.name") == "Linux" and (
        version.feature(),
        version.update(),
    ) >= (17, 9)
    assert release_native_memory(spark) or not is_supported
