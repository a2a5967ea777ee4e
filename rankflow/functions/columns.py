"""Small helpers for building expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as report labels. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
