"""The search relevance model: a random forest of shallow regression trees over word-match counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.features.search import MATCH_FEATURES
from rankflow.functions.maths import clip
from rankflow.operators.joins import join_dimension
from rankflow.operators.partitioning import estimate_num_partitions

# Averaging 45 forests of 15 trees is equivalent to a single forest of all their trees.
NUM_TREES = 45 * 15
MAX_DEPTH = 6
SUBSAMPLING_RATE = 0.1

# Each pair gets a sample weight per tree, so even a few thousand pairs justify a separate task.
MIN_PARTITION_PAIRS = 1_500
MAX_PARTITION_PAIRS = 50_000


class _ForestModel(RandomForestRegressionModel):
    """A forest without Python wrappers for its trees, which PySpark would spend seconds building."""

    trees = None


class _ForestRegressor(RandomForestRegressor):
    """Performance optimisation only: if PySpark stops calling ``_create_model``, ``fit`` returns the standard model."""

    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class RelevanceModel:
    """A fitted forest with the min, mean and max training label. All fields are ``None`` for an empty training set."""

    forest: RandomForestRegressionModel | None
    lowest: float | None
    mean: float | None
    highest: float | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, seed: int, num_trees: int = NUM_TREES
    ) -> RelevanceModel:
        """Fit on all pairs with ``id``, ``relevance`` and the match features; each tree draws its own sample."""
        exact_mean = F.sum(F.col("relevance").cast("decimal(38, 18)")).cast(
            "double"
        ) / F.count("*")
        stats_df = labelled_df.agg(
            F.count("*"), F.min("relevance"), exact_mean, F.max("relevance")
        )
        num_rows, min_label, mean_label, max_label = stats_df.first()
        if not num_rows:
            return cls(None, None, None, None)
        # Sampling depends on partitioning and row order, so make both deterministic for reproducible results per seed.
        num_partitions = estimate_num_partitions(
            num_rows, MIN_PARTITION_PAIRS, MAX_PARTITION_PAIRS
        )
        train_df = labelled_df.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        regressor = _ForestRegressor(
            numTrees=num_trees,
            maxDepth=MAX_DEPTH,
            subsamplingRate=SUBSAMPLING_RATE,
            featureSubsetStrategy="all",
            seed=seed,
        )
        # Mean-centre the labels, because a tree with an empty sample predicts zero.
        forest = regressor.fit(
            _with_feature_vector(train_df).withColumn(
                "label", F.col("relevance") - mean_label
            )
        )
        return cls(forest, min_label, mean_label, max_label)

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, scoring each distinct feature vector only once."""
        if self.forest is None:
            return pairs_df.withColumn("predicted", F.lit(None).cast("double"))
        predictions_df = self.forest.transform(
            _with_feature_vector(pairs_df.select(MATCH_FEATURES).distinct())
        )
        predicted = clip(
            F.col("prediction") + self.mean, self.lowest, self.highest
        ).alias("predicted")
        return join_dimension(
            pairs_df, predictions_df.select(*MATCH_FEATURES, predicted), MATCH_FEATURES
        )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*MATCH_FEATURES)))
