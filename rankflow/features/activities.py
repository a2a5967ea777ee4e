"""Numeric features built from the activities and people tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from rankflow.functions.codes import category_code
from rankflow.functions.columns import alias_columns
from rankflow.functions.times import calendar_parts
from rankflow.operators.encoding import MIN_OCCURRENCES, Vocabulary, get_common_features
from rankflow.operators.joins import join_with_suffixes, join_dimension
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.schemas import LAYOUTS

ID_COLUMNS = ["activity_id", "people_id"]
LABEL = "outcome"
# This activity column's cardinality is too high for it to be a useful feature.
EXCLUDED_COLUMN = "char_10"
# Spark's size estimate counts an array as one element, so it would otherwise broadcast millions of people rows.
MAX_BROADCAST_PEOPLE = 100_000

_COMMON_FEATURES = get_common_features(
    LAYOUTS["act_train"].columns, LAYOUTS["act_test"].columns, ID_COLUMNS
)
ACTIVITY_CATEGORICAL_COLUMNS = [
    name for name in _COMMON_FEATURES if name not in ("activity_date", EXCLUDED_COLUMN)
]
PERSON_CATEGORICAL_COLUMNS = [f"char_{i}" for i in range(2, 10)]
PERSON_NUMERIC_COLUMNS = [f"char_{i}" for i in range(10, 39)]

# Elements of the ``codes`` array, named after their columns in the encoded table.
CATEGORICAL_FEATURES = [
    "group_1",
    *(
        f"{name}_x" if name.startswith("char_") else name
        for name in ACTIVITY_CATEGORICAL_COLUMNS
    ),
    *(f"{name}_y" for name in PERSON_CATEGORICAL_COLUMNS),
]
# Feature vectors start with the activity's date parts, then the person's char_1, numeric columns and date parts.
CALENDAR_FEATURES = ["year", "month", "day", "isweekend"]
NUMERIC_FEATURES = [
    *(f"{part}_x" for part in CALENDAR_FEATURES),
    "char_1_y",
    *PERSON_NUMERIC_COLUMNS,
    *(f"{part}_y" for part in CALENDAR_FEATURES),
]


def encode_activities(activities: DataFrame, people: DataFrame) -> DataFrame:
    """Encode each feature as a numeric column and join activities to people.

    Unmatched activities get null person features. Shared column names are suffixed ``_x`` (activity) and ``_y`` (person).
    """
    activities_df = repartition_if_small(
        activities.select(
            *ID_COLUMNS, LABEL, *ACTIVITY_CATEGORICAL_COLUMNS, "activity_date"
        ),
        "activity_id",
    )
    encoded_df = join_with_suffixes(
        _encode_columns(activities_df, "activity_date"),
        _encode_columns(repartition_if_small(people, "people_id"), "person_date"),
        "people_id",
    )
    return encoded_df.selectExpr("activity_id", "* EXCEPT (activity_id)")


def _encode_columns(df: DataFrame, date: str) -> DataFrame:
    encoded_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType) and field.name not in ID_COLUMNS:
            encoded_cols[field.name] = category_code(field.name)
        elif isinstance(field.dataType, BooleanType):
            encoded_cols[field.name] = F.col(field.name).cast("int")
    return df.withColumns(encoded_cols | calendar_parts(date)).drop(date)


def build_model_inputs(activities: DataFrame, people: DataFrame) -> DataFrame:
    """Encode the features as arrays: categorical ``codes``, and non-zero ``numbers`` with their vector indices.

    Person features default to zero for unmatched activities. Arrays keep the rows narrow; the code that Spark
    generates for sixty computed columns is too large for the JVM to compile.
    """
    person_values = F.array(
        category_code("char_1"),
        *[F.expr(f"int({name})") for name in PERSON_NUMERIC_COLUMNS],
        *calendar_parts("person_date").values(),
    )
    person_features_df = repartition_if_small(people, "people_id").select(
        "people_id",
        *alias_columns(
            group=category_code("group_1"),
            person_codes=_category_codes(PERSON_CATEGORICAL_COLUMNS),
        ),
        *alias_columns(
            person_slots=_non_zero_slots(person_values, len(CALENDAR_FEATURES)),
            person_numbers=person_values,
        ),
    )
    if people.count() > MAX_BROADCAST_PEOPLE:
        person_features_df = person_features_df.hint("merge")
    date_parts = F.array(*calendar_parts("activity_date").values())
    empty_array = F.array()
    default_codes = F.array_repeat(F.lit(0), len(PERSON_CATEGORICAL_COLUMNS))
    feature_cols = alias_columns(
        codes=F.concat(
            F.array(F.nvl("group", F.lit(0))),
            _category_codes(ACTIVITY_CATEGORICAL_COLUMNS),
            F.nvl("person_codes", default_codes),
        ),
        number_slots=F.concat(
            _non_zero_slots(date_parts, 0), F.nvl("person_slots", empty_array)
        ),
        numbers=F.array_remove(
            F.concat(date_parts, F.nvl("person_numbers", empty_array)), 0
        ),
    )
    return join_dimension(
        repartition_if_small(activities, "activity_id"), person_features_df, "people_id"
    ).select(*ID_COLUMNS, LABEL, *feature_cols)


def _category_codes(columns: Sequence[str]) -> Column:
    return F.transform(F.array(*columns), category_code)


def _non_zero_slots(numbers: Column, first: int) -> Column:
    return F.array_compact(
        F.transform(numbers, lambda value, index: F.when(value != 0, first + index))
    )


@dataclass(frozen=True)
class ActivityEncoder:
    """Encodes :func:`build_model_inputs` output as sparse vectors: numeric features, then one-hot categoricals.

    If ``pooled`` is set, rare and unseen categories share one index per column; otherwise they are omitted.
    """

    vocabulary: Vocabulary
    pooled: bool

    @classmethod
    def fit(cls, inputs: DataFrame, pooled: bool) -> ActivityEncoder:
        return cls(Vocabulary.fit(inputs, MIN_OCCURRENCES if pooled else 1), pooled)

    @property
    def size(self) -> int:
        return len(NUMERIC_FEATURES) + self.vocabulary.size

    def widest_category(self, slots: str) -> Column:
        """Return the vector's active index for the highest-cardinality column, or -1 if there is none."""
        block_aggs = alias_columns(
            codes=F.count("*"), first=F.min("slot") + len(NUMERIC_FEATURES)
        )
        block = (
            self.vocabulary.entries.groupBy("position")
            .agg(*block_aggs)
            .orderBy(F.desc("codes"), "first")
            .first()
        )
        block_slots = F.filter(
            slots,
            lambda slot: slot.between(
                block["first"], block["first"] + block["codes"] - 1
            ),
        )
        return F.coalesce(F.get(block_slots, 0), F.lit(-1))

    def apply(self, inputs: DataFrame) -> DataFrame:
        """Return the ids, label and sparse vector, stored as ascending indices (``slots``) and ``slot_values``."""
        one_hot_slots = F.transform(
            F.array_compact("slots"), lambda slot: slot + len(NUMERIC_FEATURES)
        )
        vector_cols = alias_columns(
            slots=F.concat("number_slots", "ones"),
            slot_values=F.concat(
                "numbers", F.array_repeat(F.lit(1), F.size("ones"))
            ).cast("array<double>"),
        )
        return (
            self.vocabulary.with_slots(inputs, self.pooled)
            .withColumn("ones", one_hot_slots)
            .select(*ID_COLUMNS, LABEL, *vector_cols)
        )
