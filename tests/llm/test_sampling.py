"""Tests for bounded hash sampling against a full sort and limit."""

import pytest
from pyspark.sql import functions as F

from rankflow.llm.sampling import sample_by_hash


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 400)]
)
def test_hash_threshold_does_not_change_sample(spark, count, size):
    df = spark.range(count)
    hash_col = F.xxhash64("id")
    assert (
        sample_by_hash(df, hash_col, size, count).collect()
        == df.orderBy(hash_col).limit(size).collect()
    )
