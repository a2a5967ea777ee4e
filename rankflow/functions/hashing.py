"""Feature hashing.

MD5 is used because it is available in every engine and language, so a serving system can compute the same
feature indices (slots) without Spark.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions import pairs
from rankflow.functions.columns import ColumnOrName, as_column

DEFAULT_BITS = 20
MAX_BITS = 31

# Pickle the pair hashing module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pairs)


def composite_key(
    first: ColumnOrName, *others: ColumnOrName, separator: str = "_"
) -> Column:
    """Concatenate the columns as strings, joined by ``separator``. Return null if any of them is null."""
    parts = [as_column(first).cast("string")]
    for column in others:
        parts += [F.lit(separator), as_column(column).cast("string")]
    return F.concat(*parts)


def digest(value: ColumnOrName, seed: int | None = None) -> Column:
    """Return the MD5 hex digest of a value cast to string. Each seed gives an independent ordering of the values."""
    return F.md5(
        composite_key(value) if seed is None else composite_key(F.lit(seed), value)
    )


def feature_token(name: str, value: ColumnOrName) -> Column:
    """Build a ``name_value`` token, or return null if the value is null or empty."""
    text = as_column(value).cast("string")
    return F.when(text != "", F.concat(F.lit(f"{name}_"), text))


def hash_slot(text: ColumnOrName, bits: int = DEFAULT_BITS) -> Column:
    """Hash text to a feature index: the first 8 hex digits of its MD5 digest, modulo ``2 ** bits``."""
    _validate_bits(bits)
    return (
        F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 2**bits
    ).cast("int")


def hash_values(
    features: Mapping[str, ColumnOrName], bits: int = DEFAULT_BITS
) -> Column:
    """Hash named features into an array of indices, skipping null and empty values."""
    # Unlike array_compact, removing a sentinel value keeps the hashing in Spark's generated code.
    slots = [
        F.coalesce(hash_slot(feature_token(name, value), bits), F.lit(-1))
        for name, value in features.items()
    ]
    return F.array_remove(F.array(*slots).cast("array<int>"), -1)


def hash_list(name: str, values: ColumnOrName, bits: int = DEFAULT_BITS) -> Column:
    """Hash each array element to a feature index, keeping duplicates. Return an empty array for null input."""
    slots = F.transform(
        values, lambda value: hash_slot(feature_token(name, value), bits)
    )
    return F.coalesce(F.array_compact(slots), F.array())


def cross_slots(slots: ColumnOrName, bits: int = DEFAULT_BITS) -> Column:
    """Compute a row's pairwise feature crosses by hashing ``a_b`` for every ``a`` that precedes ``b``."""
    _validate_bits(bits)

    @F.arrow_udf("array<int>")
    def cross(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return pairs.hash_pairs(batches, bits)

    return cross(slots)


def _validate_bits(bits: int) -> None:
    if not 0 < bits <= MAX_BITS:
        raise ValueError(f"bits must be between 1 and {MAX_BITS}, not {bits}")
