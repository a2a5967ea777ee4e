"""Search relevance jobs: text preprocessing, feature extraction and prediction.

Text is lower-cased and tokenized on Unicode whitespace, with punctuation left attached. Stemming uses the English
Snowball (Porter2) stemmer. Null or missing text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.search import MATCH_FEATURES, build_match_features
from rankflow.functions.columns import alias_columns
from rankflow.functions.text import stem_words
from rankflow.models.relevance import NUM_TREES, RelevanceModel
from rankflow.operators.metrics import rmse
from rankflow.operators.partitioning import repartition_if_small
from rankflow.operators.splits import holdout_by_hash_threshold, split
from rankflow.reporting import report
from rankflow.sources.scratch import materialize
from rankflow.sources.sinks import require_paths_absent, write_csv
from rankflow.sources.tables import Source, Tables


def stem_product_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Stem the full text of each product description and count its words."""
    descriptions = repartition_if_small(
        Tables(spark, source)["product_descriptions"], "product_uid"
    )
    return descriptions.withColumn("words", stem_words("product_description")).select(
        "product_uid", "words.*"
    )


def search_match_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count each query's stems and how many of them occur in the stemmed title and description."""
    tables = Tables(spark, source)
    features = build_match_features(
        tables["search_pairs"], tables["product_descriptions"]
    )
    return features.select("id", "relevance", *MATCH_FEATURES)


def search_word_overlap_unstemmed(spark: SparkSession, source: Source) -> DataFrame:
    """Count each query's words and how many occur unstemmed in the title and description. Language-agnostic."""
    tables = Tables(spark, source)
    features = build_match_features(
        tables["search_pairs"], tables["product_descriptions"], stem=False
    )
    return features.select("id", *MATCH_FEATURES)


def search_relevance_predictions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    seed: int = 0,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train a model on the labelled query-product pairs and predict relevance for all pairs.

    Writes the predictions for the unlabelled pairs as CSV with the header ``id,relevance``.
    """
    require_paths_absent(spark, output)
    features = materialize(search_match_features(spark, source), "search-features")
    model = RelevanceModel.fit(features.dropna(subset="relevance"), seed, trees)
    predictions = model.predict(features).select(
        "id", F.isnull("relevance").alias("is_test"), "predicted"
    )
    if output:
        write_csv(
            predictions.filter("is_test").select(
                "id", *alias_columns(relevance="predicted")
            ),
            output,
        )
    return predictions


def relevance_model_holdout(
    spark: SparkSession, source: Source, *, seed: int = 0, trees: int = NUM_TREES
) -> DataFrame:
    """Predict relevance for the labelled pairs in a 20% product holdout, with the training mean as a baseline.

    Reports the root mean squared error of the model and the baseline.
    """
    tables = Tables(spark, source)
    labelled = build_match_features(
        tables["search_pairs"].dropna(subset="relevance"),
        tables["product_descriptions"],
    )
    train, holdout = split(
        materialize(labelled, "search-features"),
        holdout_by_hash_threshold("product_uid"),
    )
    model = RelevanceModel.fit(train, seed, trees)
    baseline = F.lit(model.mean).cast("double").alias("baseline")
    predictions = model.predict(holdout).select(
        "id", "relevance", baseline, "predicted"
    )
    metrics = alias_columns(
        baseline=rmse("relevance", "baseline"), model=rmse("relevance", "predicted")
    )
    report("Held-out RMSE", lambda: predictions.agg(*metrics).first().asDict())
    return predictions
