"""Column profiling and filter funnel reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from rankflow.functions.columns import create_literal_df, alias_columns
from rankflow.operators.joins import union_with_tag
from rankflow.operators.rates import is_click


def fill_missing_labels(
    report: DataFrame,
    label_col: str,
    labels: Sequence[object],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one report row per label. Missing labels get 0 in ``count_cols`` and null in other metrics."""
    schema = f"{label_col} {report.schema[label_col].dataType.simpleString()}"
    labels_df = create_literal_df(
        report.sparkSession, [{label_col: label} for label in labels], schema
    )
    return labels_df.join(report, label_col, "left").fillna(0, list(count_cols))


def profile_columns(files: Mapping[str, DataFrame]) -> DataFrame:
    """Return the value type and the row, null and distinct counts for each column of each file.

    Columns are unpivoted so that any number of them can share one aggregation by (column, value).
    """
    unpivoted = union_with_tag(
        {
            file_index: _unpivot_columns(df)
            for file_index, df in enumerate(files.values())
        },
        "file",
    )
    value_counts = unpivoted.groupBy("file", "position", "value").count()
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(F.isnull("value"), F.col("count"))),
        "distinct_values": F.count("value"),
    }
    column_metadata = [
        dict(
            file=file_index,
            position=position,
            file_name=name,
            column_name=field.name,
            value_kind=_get_type_name(field.dataType),
        )
        for file_index, (name, df) in enumerate(files.items())
        for position, field in enumerate(df.schema)
    ]
    schema = "file int, position int, file_name string, column_name string, value_kind string"
    column_stats = value_counts.groupBy("file", "position").agg(
        *alias_columns(**metrics)
    )
    profile = create_literal_df(
        value_counts.sparkSession, column_metadata, schema
    ).join(column_stats, ["file", "position"], "left")
    return profile.drop("file", "position").fillna(0)


def _unpivot_columns(df: DataFrame) -> DataFrame:
    names = [f"column_{position}" for position in range(len(df.columns))]
    cast_exprs = ", ".join(f"string({name})" for name in names)
    return df.toDF(*names).selectExpr(
        f"posexplode(array({cast_exprs})) AS (position, value)"
    )


def _get_type_name(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    return "integer" if isinstance(data_type, IntegralType) else data_type.typeName()


def build_funnel_report(shows: DataFrame, filters: Sequence[Column]) -> DataFrame:
    """Count the rows, displays and clicks remaining after each successive filter. Stage 1 is unfiltered."""
    stages = list(accumulate(filters, Column.__and__, initial=F.lit(True)))
    per_display = shows.groupBy("display_id").agg(
        F.array(*[F.count_if(condition) for condition in stages]).alias("rows"),
        F.array(*[F.count_if(condition & is_click()) for condition in stages]).alias(
            "clicks"
        ),
    )

    def sum_stage(count_col: str, index: int) -> Column:
        return F.coalesce(F.sum(F.col(count_col)[index]), F.lit(0))

    def summarize_stage(index: int) -> Column:
        metrics = alias_columns(
            stage=F.lit(index + 1),
            row_count=sum_stage("rows", index),
            display_count=F.count_if(F.col("rows")[index] > 0),
            click_count=sum_stage("clicks", index),
            rows_lost=sum_stage("rows", max(index - 1, 0)) - sum_stage("rows", index),
        )
        return F.struct(*metrics)

    return per_display.select(
        F.inline(F.array(*map(summarize_stage, range(len(stages)))))
    )
