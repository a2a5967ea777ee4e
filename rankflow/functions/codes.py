"""Parse and format numbers and id lists stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, as_column


def _extract_number(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, rf"\A{pattern}\z", 1).try_cast(data_type)


def platform_number(platform: ColumnOrName) -> Column:
    """Parse a string of 1 to 9 ASCII digits as an integer. Return null for any other input."""
    return _extract_number(platform, "([0-9]{1,9})", "int")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal 64-bit integer. Return null if it is invalid or has surrounding whitespace."""
    return _extract_number(text, "([+-]?[0-9]+)", "bigint")


def category_code(category: ColumnOrName) -> Column:
    """Extract the numeric code from a category such as ``type 7`` or ``group 7``. Return 0 if null or malformed."""
    return F.coalesce(
        _extract_number(category, "[A-Za-z]+ ([0-9]{1,9})", "int"), F.lit(0)
    )


def pack_ids(ids: ColumnOrName, separator: str = " ") -> Column:
    """Join an array of ids into a delimited string."""
    return F.array_join(as_column(ids).cast("array<string>"), separator)


def unpack_ids(packed_ids: ColumnOrName) -> Column:
    """Parse whitespace-delimited ids into an array, dropping tokens that are not 64-bit integers."""
    tokens = F.regexp_extract_all(packed_ids, F.lit(r"(?U)(?<!\S)[+-]?[0-9]+(?!\S)"), 0)
    return F.array_compact(tokens.try_cast("array<bigint>"))
