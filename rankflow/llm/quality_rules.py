"""Filter out documents that are statistical outliers for their language and source, using only DataFrame operations.

Two base rules apply first: a text needs at least 50 words, and at most half of them may be in repeated n-grams. The
remaining documents are converted to feature vectors and rejected if they are far from their cohort's robust estimate.
The acceptable range is therefore learned per cohort: many symbols may be normal for code but not for prose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    squared_distance,
)
from rankflow.llm.text_statistics import text_statistics
from rankflow.operators.joins import broadcast_if_small, join_dimension
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.scratch import materialize

# Maps each feature expression to its minimum standard deviation within a cohort. Square roots stabilize the variance
# of proportions, and length uses the inverse square root so that no text is an outlier merely for being long.
FEATURES = {
    "1 / sqrt(n_words)": 0.03,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    ``coverage`` is the fraction of normally distributed documents to keep, and ``support`` is the fraction to fit on.
    A source with fewer than ``min_cohort`` distinct feature vectors in a language is pooled with that language's other
    small sources. If the pool is also too small, only the base rules apply to it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.99999
    support: float = 0.75
    min_cohort: int = 20


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for each document.

    Null or empty text has no words and fails the base rules; long texts are not truncated. A null ``lang`` or
    ``source`` is treated as a regular value. Duplicates all get the same result but count once in the estimates, so
    that a large group of them cannot dominate the fit. The distance is null if there is no estimate or a base rule
    failed. Empty input produces an empty result, and other columns are ignored.
    """
    evaluated = _apply_rules(
        docs.select("doc_id", "text", "lang", "source"), "doc_id", rules
    )
    return evaluated.select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, preserving all columns.

    Each row is stored with its statistics, so no text is shuffled unless there are too many cohorts to broadcast.
    """
    return _apply_rules(docs, "*", rules).filter("kept").select("row.*")


def _hash_columns(*names: str) -> Column:
    """Hash the given columns. JSON encoding distinguishes nulls from strings and preserves their position."""
    return F.xxhash64(
        F.to_json(F.array(*[F.col(name).cast("string") for name in names]))
    )


def _apply_rules(
    docs: DataFrame, passthrough_cols: str, rules: QualityRules
) -> DataFrame:
    """Compute each document's counts and pass/fail flags, keeping ``passthrough_cols`` in the ``row`` struct."""
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
    feature_cols = {
        f"x{i}": F.when(~base_failed, F.expr(feature))
        for i, feature in enumerate(FEATURES)
    }
    keys = alias_columns(
        row=F.struct(passthrough_cols),
        cohort=_hash_columns("lang", "source"),
        pool=_hash_columns("lang"),
    )
    doc_stats = repartition_if_small(docs).select(
        *keys, F.inline(F.array(text_statistics(F.col("text"))))
    )
    doc_features = materialize(
        doc_stats.withColumns({"base_failed": base_failed, **feature_cols}),
        "statistics",
        bulky=True,
    )

    def select_distinct_points(df: DataFrame) -> DataFrame:
        return df.filter("NOT base_failed").select("cohort", *feature_cols).distinct()

    cohort_sizes = select_distinct_points(doc_features).groupBy("cohort").count()
    large_cohorts = materialize(
        cohort_sizes.filter(F.col("count") >= rules.min_cohort), "cohorts"
    )
    with_cohort_size = join_dimension(
        doc_features, broadcast_if_small(large_cohorts, large_cohorts.count()), "cohort"
    )
    pooled = with_cohort_size.withColumn(
        "cohort", F.when(F.isnull("count"), F.col("pool")).otherwise(F.col("cohort"))
    )
    points = materialize(select_distinct_points(pooled), "points")
    estimates = fit_estimates(
        points, list(FEATURES.values()), rules.support, min_points=rules.min_cohort
    )

    max_distance = chi_square_quantile(rules.coverage, len(FEATURES)) ** 0.5
    scored = join_dimension(pooled, estimates, "cohort").withColumn(
        "distance", F.sqrt(squared_distance(len(FEATURES)))
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
    )
