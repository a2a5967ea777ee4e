"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from rankflow.operators.partitioning import clear_output_partitioning

Keys = str | Sequence[str]

# Broadcasting this many 64-bit keys takes roughly 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
# Only the most frequent keys are salted; any other key holds less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def as_list(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension table, allowing Spark to broadcast it or split skewed partitions.

    This works under Spark's default settings, even when adjacent steps group by the join key.
    """
    return clear_output_partitioning(
        fact_df.join(clear_output_partitioning(dim_df), as_list(keys), how)
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if all columns are fixed-width and ``rows``, a row count upper bound, is small enough."""
    is_fixed_width = all(
        isinstance(field.dataType, (NumericType, BooleanType)) for field in df.schema
    )
    return (
        F.broadcast(df)
        if is_fixed_width and rows * len(df.columns) <= MAX_BROADCAST_KEYS
        else df
    )


def compute_salt_counts(fact_df: DataFrame, key: str) -> DataFrame:
    """Return the hot keys, each with a number of ``salts`` proportional to its row count."""
    hot_keys_df = (
        fact_df.groupBy(key)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
    )
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return F.broadcast(
        hot_keys_df.limit(MAX_SALTED_KEYS).select(key, num_salts.alias("salts"))
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    salt_counts_df: DataFrame,
    row_id: str,
) -> DataFrame:
    """Left join facts to a dimension with large rows, salting keys according to :func:`compute_salt_counts`.

    Adaptive execution detects skew from a join's input size in bytes, so it misses a key with many small rows that
    each match one long text. Such a key's fact rows are spread across salts, and its dimension row is replicated.
    """
    num_salts = F.coalesce("salts", F.lit(1))
    salted_fact_df = fact_df.join(salt_counts_df, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(row_id), num_salts)
    )
    replicated_dim_df = dim_df.join(salt_counts_df, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_dimension(
        salted_fact_df.drop("salts"), replicated_dim_df.drop("salts"), [key, "salt"]
    ).drop("salt")


def semi_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join_dimension(df, other.select(keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, including rows with null keys."""
    return join_dimension(df, other.select(keys).distinct(), keys, "left_anti")


def flag_matching_keys(
    df: DataFrame, other: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``other``."""
    keys_df = other.select(keys).distinct().withColumn(flag_col, F.lit(True))
    return join_dimension(df, keys_df, keys).withColumn(flag_col, F.isnotnull(flag_col))


def prefilter_by_keys(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Prefilter with a broadcast semi join on key hashes, or return ``df`` unchanged if ``other`` is too large.

    This is only an optimisation: unmatched keys may remain, but rows with the same key are kept or dropped together.
    Only a 64-bit hash per key is broadcast, so the row count of ``other`` bounds the size regardless of key type.
    """
    if other.count() > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*as_list(keys))
    key_hashes_df = F.broadcast(other.select(key_hash.alias("fingerprint")))
    return df.join(key_hashes_df, key_hash == F.col("fingerprint"), "left_semi")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join on ``key``, adding ``suffixes`` to the non-key columns present on both sides."""
    common_cols = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in common_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return join_dimension(left, right, key)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames as in :func:`union_all`, recording each row's source key from ``dfs`` in the column ``tag``."""
    return union_all(*[df.withColumn(tag, F.lit(name)) for name, df in dfs.items()])
