"""Tests for shared-posting detection against a plain Python count of distinct owners per signature."""

import random
from collections import defaultdict

import numpy as np
import pytest

from rankflow.llm import sieve
from rankflow.llm.arrays import mix64
from rankflow.llm.sieve import Postings, find_shared_postings
from tests.support import collect_sorted_rows


def run_sieve(spark, records, sort_column="id"):
    """Find shared postings in texts of integers, using each value's hash as its signature and twice the value as its tag."""

    def build_postings(chunk):
        pairs = [
            (row["id"], int(word))
            for row in chunk.to_pylist()
            for word in row["text"].split()
        ]
        owners, words = np.array(pairs).T
        return Postings(
            mix64(words.astype(np.uint64)), owners, 2 * words.astype(np.int32)
        )

    df = spark.createDataFrame(
        records, "part int, id long, text string"
    ).repartitionById(8, "part")
    return find_shared_postings(
        df.sortWithinPartitions(sort_column).drop("part"),
        build_postings,
        expected=2_000,
    )


@pytest.fixture(
    params=[(20, [1]), (5, [5, 1]), (3, [9, 3, 1])],
    ids=["one hop", "two hops", "three hops"],
)
def twenty_buckets(request, monkeypatch):
    fan_out, expected_widths = request.param
    monkeypatch.setattr(sieve, "POSTINGS_PER_BUCKET", 101)
    monkeypatch.setattr(sieve, "MAX_FAN_OUT", fan_out)
    assert sieve._range_widths(20) == expected_widths


def test_returns_exactly_the_shared_postings(spark, twenty_buckets):
    rng = random.Random(0)
    records = [
        (owner % 8, owner, " ".join(map(str, [1, *rng.sample(range(9, 4_000), 9)])))
        for owner in range(200)
    ]
    # Owner 500 appears in every partition. It shares word 2 with one other owner, while word 3 is unique to it.
    records += [*((partition, 500, "2 3") for partition in range(8)), (7, 501, "2")]
    owners_by_tag = defaultdict(set)
    for _, owner, text in records:
        for word in text.split():
            owners_by_tag[2 * int(word)].add(owner)
    expected = sorted(
        (owner, tag)
        for tag, owners in owners_by_tag.items()
        if len(owners) > 1
        for owner in owners
    )
    assert (
        collect_sorted_rows(run_sieve(spark, records).select("owner", "tag").distinct())
        == expected
    )


def test_shuffle_payload_is_independent_of_input_order(spark, monkeypatch):
    outputs = []
    original_map_batches = sieve.map_batches
    monkeypatch.setattr(
        sieve,
        "map_batches",
        lambda *args: outputs.append(original_map_batches(*args)) or outputs[-1],
    )
    records = [(0, owner, f"{900 - owner} 1") for owner in range(30)]
    for sort_column in ("id", "text"):
        run_sieve(spark, records, sort_column)
    assert collect_sorted_rows(outputs[0]) == collect_sorted_rows(outputs[1])
