"""Train/validation splits.

A holdout is a predicate that is true for validation rows. It depends only on the row's key, so it
needs no join, keeps each group in one split and is deterministic across task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, as_column
from rankflow.functions.hashing import digest
from rankflow.functions.times import DAY_MS
from rankflow.sources.scratch import materialize

# Default end of the training period, in log time.
CUTOFF_MS = 11 * DAY_MS
# Digests below this bound cover 0x33 / 0x100 of all keys (about 20%).
HOLDOUT_DIGEST_BOUND = "33"
DIGEST_DIGITS = 32
# Using three hex digits per pass limits each histogram to 4096 buckets.
HISTOGRAM_DIGITS = 3


def holdout_by_hash_rank(
    df: DataFrame, key: str, share: float, seed: int | None = None
) -> Column:
    """Hold out exactly ``floor(share * n)`` of the ``n`` distinct keys: those with the lowest MD5 digests."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    digests = materialize(
        df.select(key).dropna().distinct().select(digest(key, seed).alias("digest")),
        "digests",
    )
    buckets = _count_by_prefix(digests, "", HISTOGRAM_DIGITS)
    holdout_count = math.floor(
        Fraction(share).limit_denominator() * sum(size for _, size in buckets)
    )
    cutoff_digest = (
        _find_nth_digest(digests, buckets, holdout_count) if holdout_count else ""
    )
    return F.isnotnull(key) & (digest(key, seed) <= cutoff_digest)


def _find_nth_digest(digests: DataFrame, buckets: list[Row], rank: int) -> str:
    """Find the digest at ``rank`` without a global sort by recursively splitting its bucket on longer prefixes."""
    for prefix, size in buckets:
        if rank <= size:
            break
        rank -= size
    if len(prefix) == DIGEST_DIGITS:
        return prefix
    prefix_length = (
        DIGEST_DIGITS
        if size <= 16**HISTOGRAM_DIGITS
        else len(prefix) + HISTOGRAM_DIGITS
    )
    return _find_nth_digest(
        digests, _count_by_prefix(digests, prefix, prefix_length), rank
    )


def _count_by_prefix(
    digests: DataFrame, parent_prefix: str, prefix_length: int
) -> list[Row]:
    matching_digests = digests.filter(F.col("digest").startswith(parent_prefix))
    return sorted(
        matching_digests.groupBy(F.substring("digest", 1, prefix_length))
        .count()
        .collect()
    )


def holdout_by_hash_threshold(
    key: ColumnOrName, threshold: str = HOLDOUT_DIGEST_BOUND
) -> Column:
    """Hold out keys whose MD5 hex digest sorts below ``threshold``. A key is always assigned to the same split."""
    return digest(key) < threshold


def after(time: ColumnOrName, cutoff: int) -> Column:
    """Hold out rows strictly after the cutoff. Rows with a null timestamp stay in the training set."""
    return F.isnotnull(time) & (as_column(time) > cutoff)


def holdout_every_nth(sequence_col: ColumnOrName, n: int) -> Column:
    """Hold out the rows numbered 0, n, 2n and so on."""
    return as_column(sequence_col) % n == 0


def split(df: DataFrame, held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and validation DataFrames."""
    return df.filter(~held_out), df.filter(held_out)


def subset_name(held_out: Column) -> Column:
    """Label held-out rows ``valid`` and all other rows ``train``."""
    return F.when(held_out, "valid").otherwise("train")
