"""Parse locations in ``country>state>market`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName

GEO_LEVELS = ("country", "state", "market")


def geo_parts(geo: ColumnOrName) -> dict[str, Column]:
    """Split a location into three columns keyed by level. Missing levels are empty strings; extras are dropped."""
    parts = F.split(geo, ">")
    return {
        level: F.coalesce(F.get(parts, index), F.lit(""))
        for index, level in enumerate(GEO_LEVELS)
    }


def country_code(geo: ColumnOrName) -> Column:
    """Return the first two characters of the location, or null for null input."""
    return F.substring(geo, 1, 2)
