"""Tests for feature crosses: MD5 hash indices of all feature pairs, computed only where needed."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from rankflow.functions import pairs
from tests.support import md5


@pytest.mark.parametrize("bits", [20, 31])
def test_batched_pair_hashing_matches_md5_reference(monkeypatch, bits):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", 20)
    monkeypatch.setattr(pairs, "PAIRS_PER_BATCH", 100)
    rng = random.Random(bits)
    rows = [
        [rng.randrange(2 ** rng.randrange(32)) for _ in range(size % 10)]
        for size in range(100)
    ]
    expected = [
        sorted(int(md5(f"{a}_{b}")[:8], 16) % 2**bits for a, b in combinations(row, 2))
        for row in rows
    ]
    batches = [pa.array(batch, pa.list_(pa.int32())) for batch in (rows, [], [None])]
    assert pa.chunked_array(pairs.hash_pairs(batches, bits)).to_pylist() == [
        *expected,
        None,
    ]
