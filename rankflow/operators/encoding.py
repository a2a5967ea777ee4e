"""Rare-category pooling and one-hot encoding.

Each row stores its categories in ``codes``, an integer array with one entry per categorical column. The
vocabulary is a DataFrame so that it scales with the data: low-cardinality columns are looked up in a map literal,
and high-cardinality columns use a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.columns import nested_literal, alias_columns
from rankflow.operators.joins import join_dimension
from rankflow.operators.numbering import add_row_index
from rankflow.sources.scratch import materialize

# Sentinel code shared by all rare values of a column.
POOLED_CODE = 9999999
MIN_OCCURRENCES = 2
# Spark map lookups are linear scans, so a join is faster above this cardinality.
MAX_LISTED_CODES = 1_000


def get_common_features(
    train: Sequence[str], test: Sequence[str], ids: Sequence[str]
) -> list[str]:
    """Return the columns in both ``train`` and ``test``, in ``train`` order, excluding ``ids``."""
    return [name for name in train if name in test and name not in ids]


def pool_rare_categories(df: DataFrame, min_count: int = MIN_OCCURRENCES) -> DataFrame:
    """In each column, replace codes that occur in fewer than ``min_count`` rows with ``POOLED_CODE``."""
    frequent_df = (
        _count_codes(df)
        .filter(F.col("count") >= min_count)
        .select("position", "code", *alias_columns(value="code"))
    )
    mapped_df = CodeTable(materialize(frequent_df, "common-codes")).with_values(
        df, "kept"
    )
    return mapped_df.withColumn(
        "codes", F.transform("kept", lambda code: F.nvl(code, F.lit(POOLED_CODE)))
    ).drop("kept")


class CodeTable:
    """Lookup table that maps a column ``position`` and category ``code`` to a ``value``."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries
        cardinalities = dict(entries.groupBy("position").count().collect())
        self.size = sum(cardinalities.values())
        self._joined = sorted(
            position
            for position, count in cardinalities.items()
            if count > MAX_LISTED_CODES
        )
        self._listed = [{} for _ in range(max(cardinalities, default=-1) + 1)]
        for entry in entries.filter(~F.col("position").isin(self._joined)).collect():
            self._listed[entry.position][entry.code] = entry.value

    def with_values(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column ``name`` with the value for each of the row's ``codes``, or null for unknown codes."""
        value_type = dict(self._entries.dtypes)["value"]
        code_maps = nested_literal(
            self._listed, f"array<map<string, {value_type}>>"
        ).cast(f"array<map<int, {value_type}>>")
        mapped_df = df.withColumn(
            name, F.zip_with("codes", code_maps, lambda code, code_map: code_map[code])
        )
        for position in self._joined:
            mapped_df = self._join_column(mapped_df, name, position)
        return mapped_df

    def _join_column(self, df: DataFrame, name: str, position: int) -> DataFrame:
        lookup_df = self._entries.filter(F.col("position") == position).select(
            "code", "value"
        )
        joined_df = join_dimension(
            df.withColumn("code", F.col("codes")[position]), lookup_df, "code"
        )
        updated_values = F.transform(
            name,
            lambda existing, index: F.when(index == position, F.col("value")).otherwise(
                existing
            ),
        )
        return joined_df.withColumn(name, updated_values).select(df.columns)


class Vocabulary:
    """Lookup table that maps a column ``position`` and category ``code`` to a one-hot index (``slot``)."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries
        self._slots = CodeTable(entries.withColumnRenamed("slot", "value"))
        self.size = self._slots.size

    @classmethod
    def fit(cls, df: DataFrame, min_count: int = 1) -> Vocabulary:
        """Assign zero-based slots by column and then by code, pooling codes seen fewer than ``min_count`` times."""
        code = F.when(F.col("count") < min_count, POOLED_CODE).otherwise(F.col("code"))
        codes_df = _count_codes(df).select("position", code.alias("code")).distinct()
        return cls(
            add_row_index(codes_df, ["position", "code"], "slot").withColumn(
                "slot", F.col("slot").cast("int")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(
            spark.read.schema("position int, code int, slot int").parquet(str(path))
        )

    def save(self, path: str) -> None:
        self.entries.write.parquet(str(path))

    def with_slots(self, df: DataFrame, pool_unknown: bool = False) -> DataFrame:
        """Add ``slots``, one per code. Unknown codes map to null, or to the column's pooled slot if ``pool_unknown``."""
        encoded_df = self._slots.with_values(df, "slots")
        if not pool_unknown:
            return encoded_df
        pooled_slots = dict(
            self.entries.filter(F.col("code") == POOLED_CODE)
            .select("position", "slot")
            .collect()
        )
        fallbacks = nested_literal(
            [
                pooled_slots.get(position)
                for position in range(max(pooled_slots, default=-1) + 1)
            ],
            "array<int>",
        )
        return encoded_df.withColumn("slots", F.zip_with("slots", fallbacks, F.nvl))


def _count_codes(df: DataFrame) -> DataFrame:
    # A non-outer posexplode would evaluate the codes a second time to check for an empty array.
    return (
        df.select(F.posexplode_outer("codes").alias("position", "code"))
        .groupBy("position", "code")
        .count()
    )
