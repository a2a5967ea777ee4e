"""Deterministic fixed-size sampling that is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, hash_col: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest 64-bit ``hash_col``, in hash order.

    ``row_count`` is the number of rows in ``df``. A plain top-k would send ``sample_size`` rows from every partition to
    one task. Since hashes are uniform, a threshold first filters the input to about twice the sample size. This can
    only produce an undersized sample if most rows have duplicate hashes.
    """
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    return (
        df.filter(hash_col <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
        .orderBy(hash_col)
        .limit(sample_size)
    )
