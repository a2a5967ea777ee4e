"""Text match features between search queries and product titles and descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.functions.text import split_words, stem_words, count_matching_words
from rankflow.operators.joins import salted_join, compute_salt_counts
from rankflow.operators.partitioning import repartition_if_small

MATCH_FEATURES = ["len_of_query", "word_in_title", "word_in_description"]


def build_match_features(
    pairs: DataFrame, descriptions: DataFrame, stem: bool = True
) -> DataFrame:
    """Replace each query-product pair's text with the query word count and title and description match counts.

    Null text is treated as empty. Each description is normalised once, before the join to its product's queries.
    """

    def normalise_text(column: str) -> Column:
        return stem_words(column)["stemmed"] if stem else F.lower(column)

    passthrough_cols = [
        name for name in pairs.columns if name not in ("search_term", "product_title")
    ]
    queries_df = repartition_if_small(pairs, "id").select(
        *passthrough_cols,
        *alias_columns(
            words=split_words(normalise_text("search_term")),
            title=normalise_text("product_title"),
        ),
    )
    product_text_df = repartition_if_small(descriptions, "product_uid").select(
        "product_uid", normalise_text("product_description").alias("text")
    )
    feature_cols = alias_columns(
        len_of_query=F.size("words"),
        word_in_title=count_matching_words("words", "title"),
        word_in_description=count_matching_words("words", "text"),
    )
    salt_counts = compute_salt_counts(pairs, "product_uid")
    return salted_join(
        queries_df, product_text_df, "product_uid", salt_counts, row_id="id"
    ).select(*passthrough_cols, *feature_cols)
