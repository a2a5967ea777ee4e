"""Filter and aggregate document tags (topics and categories)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns

MIN_CONFIDENCE = 0.5


def filter_by_confidence(
    tags: DataFrame, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep tags whose confidence is strictly above the threshold."""
    return tags.filter(F.col("confidence_level") > threshold)


def collect_tag_lists(tags: DataFrame, keep_duplicates: bool = True) -> DataFrame:
    """Collect each document's ``topics`` and ``categories`` in ascending order, optionally keeping duplicates.

    Duplicates are counted first and expanded at the end, so only distinct tags are shuffled and sorted.
    """
    occurrences = F.count("*").cast("int") if keep_duplicates else F.lit(1)
    tag_counts = tags.groupBy("document_id", "kind", "tag_id").agg(
        occurrences.alias("rows")
    )

    def collect_tags(kind: str) -> Column:
        distinct_tags = F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("tag_id", "rows")))
        )
        return F.flatten(
            F.transform(
                distinct_tags, lambda tag: F.array_repeat(tag["tag_id"], tag["rows"])
            )
        )

    return tag_counts.groupBy("document_id").agg(
        *alias_columns(
            topics=collect_tags("topic"), categories=collect_tags("category")
        )
    )


def get_top_category(tags: DataFrame) -> DataFrame:
    """Return the ``category_id`` with the highest ``confidence_level`` per document, breaking ties by lowest ID."""
    top_tag = F.min(
        F.struct(
            (-F.col("confidence_level")).alias("doubt"), "tag_id", "confidence_level"
        )
    )
    agg_exprs = alias_columns(
        category_id=top_tag["tag_id"], confidence_level=top_tag["confidence_level"]
    )
    return (
        tags.filter(F.col("kind") == "category").groupBy("document_id").agg(*agg_exprs)
    )
