"""The outcome model: logistic regression on encoded activities."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.features.activities import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ActivityEncoder,
)
from rankflow.functions.columns import nested_literal, alias_columns
from rankflow.functions.maths import sigmoid
from rankflow.models.descent import descending, can_collect_weights
from rankflow.models.linear import slot_table
from rankflow.operators.encoding import POOLED_CODE, CodeTable
from rankflow.operators.joins import join_dimension
from rankflow.sources.scratch import materialize, scratch_path

BIAS = "bias"
MAX_ROUNDS = 300
# L2 regularisation strength: objective = sum(log loss) + PENALTY * sum(weight ** 2) / 2.
PENALTY = 3.0
# Convergence threshold on the relative decrease of the objective.
TOLERANCE = 1e-4
# For smaller partitions, the task scheduling overhead of each training round outweighs the computation.
MIN_PARTITION_ROWS = 25_000


@dataclass(frozen=True)
class OutcomeModel:
    """Logistic regression model stored as a table with a ``feature``, ``code`` and ``weight`` per ``slot``.

    The table also serves as the vocabulary. ``code`` is the category code, or null for numeric features and the bias.
    """

    weights: DataFrame

    @classmethod
    def fit(
        cls,
        encoder: ActivityEncoder,
        labelled_df: DataFrame,
        penalty: float = PENALTY,
        max_rounds: int = MAX_ROUNDS,
    ) -> OutcomeModel:
        """Fit on labelled model inputs. An empty training set gives a model that always predicts 0.5.

        MLlib collects one value per weight to the driver in every training round. If there are too many weights for
        that, the same objective is minimised with the weights stored in a table.
        """
        num_rows, num_positives = labelled_df.agg(
            F.count("*"), F.count_if(F.col(LABEL) == 1)
        ).first()
        if not num_rows:
            return cls.from_weights(encoder, np.zeros(encoder.size + 1))
        if (
            0 < num_positives < num_rows
            and max_rounds
            and not can_collect_weights(encoder)
        ):
            with descending(
                encoder, materialize(encoder.apply(labelled_df), "activity-vectors")
            ) as solver:
                *_, weights = islice(solver.steps(penalty, TOLERANCE), max_rounds)
            return cls.from_weights(encoder, weights)
        estimator = LogisticRegression(
            family="binomial",
            maxIter=max_rounds,
            regParam=penalty / num_rows,
            standardization=False,
            tol=TOLERANCE,
        )
        train_df = _to_mllib_df(encoder.apply(labelled_df), encoder.size)
        model = estimator.fit(
            train_df.coalesce(math.ceil(num_rows / MIN_PARTITION_ROWS))
        )
        return cls.from_weights(
            encoder, np.append(model.coefficients.toArray(), model.intercept)
        )

    @classmethod
    def from_weights(
        cls, encoder: ActivityEncoder, weights: np.ndarray | DataFrame
    ) -> OutcomeModel:
        """Build a model from one weight per slot of the encoder's vectors, followed by the bias.

        ``weights`` is either an array or a DataFrame of ``slot`` and ``weight`` in which missing slots default to zero.
        """
        vocabulary_df = encoder.vocabulary.entries
        slot = F.col("slot")
        if isinstance(weights, DataFrame):
            slots_df = vocabulary_df.sparkSession.range(encoder.size + 1).select(
                F.col("id").cast("int").alias("slot")
            )
            weights_df = slots_df.join(
                weights.select("slot", "weight"), "slot", "left"
            ).fillna(0.0, "weight")
        else:
            weights_df = slot_table(
                vocabulary_df.sparkSession, np.arange(len(weights)), weight=weights
            )
        joined_df = weights_df.join(
            vocabulary_df.withColumn("slot", slot + len(NUMERIC_FEATURES)),
            "slot",
            "left",
        )
        numeric_names, categorical_names = (
            nested_literal(names, "array<string>")
            for names in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        feature = F.coalesce(
            F.get(numeric_names, slot),
            F.get(categorical_names, "position"),
            F.lit(BIAS),
        )
        columns = alias_columns(
            slot=slot.cast("bigint"),
            feature=feature,
            code=F.col("code").cast("bigint"),
            weight="weight",
        )
        return cls(materialize(joined_df.select(columns), "outcome-model"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a positive outcome to model inputs. Codes without a weight are ignored."""
        weights = nested_literal(
            [self._numeric.get(name, 0.0) for name in NUMERIC_FEATURES], "array<double>"
        )
        numeric_terms = F.zip_with(
            "number_slots", "numbers", lambda slot, value: weights[slot] * value
        )
        terms = F.concat(numeric_terms, F.array_compact("category_weights"))
        margin = F.aggregate(
            terms, F.lit(self._numeric.get(BIAS, 0.0)), lambda acc, term: acc + term
        )
        weighted_df = self._categories.with_values(df, "category_weights")
        return weighted_df.select(*df.columns, sigmoid(margin).alias("probability"))

    def unpooled(self, df: DataFrame) -> OutcomeModel:
        """Return a model with an explicit row for each code in ``df`` that is only covered by a pooled weight."""
        feature_names = nested_literal(CATEGORICAL_FEATURES, "array<string>")
        codes_df = df.select(F.posexplode("codes").alias("position", "code")).distinct()
        codes_df = codes_df.select(
            F.get(feature_names, "position").alias("feature"), "code"
        )
        pooled_df = self.weights.filter(F.col("code") == POOLED_CODE).select(
            "feature", "weight"
        )
        rare_df = join_dimension(
            codes_df.join(self.weights, ["feature", "code"], "left_anti"),
            pooled_df,
            "feature",
            "inner",
        )
        # Generate ids above the vector's slot range that cannot collide across features.
        slot = F.shiftleft(
            F.array_position(feature_names, F.col("feature")), 32
        ) + F.col("code")
        return OutcomeModel(
            materialize(
                self.weights.unionByName(rare_df.withColumn("slot", slot)),
                "outcome-model",
            )
        )

    @cached_property
    def _numeric(self) -> dict[str, float]:
        numeric_df = self.weights.filter(F.col("feature").isin(BIAS, *NUMERIC_FEATURES))
        return dict(numeric_df.groupBy("feature").sum("weight").collect())

    @cached_property
    def _categories(self) -> CodeTable:
        position = (
            F.array_position(
                nested_literal(CATEGORICAL_FEATURES, "array<string>"), F.col("feature")
            )
            - 1
        ).alias("position")
        categorical_df = (
            self.weights.select(position, F.col("code").try_cast("int"), "weight")
            .filter("position >= 0")
            .dropna()
        )
        return CodeTable(
            categorical_df.groupBy("position", "code").agg(
                F.sum("weight").alias("value")
            )
        )


def _to_mllib_df(vectors_df: DataFrame, num_features: int) -> DataFrame:
    """Convert to MLlib sparse vectors via LIBSVM text, the only conversion that needs no Python workers."""
    entries = F.zip_with(
        "slots",
        "slot_values",
        lambda slot, value: F.concat_ws(":", slot + 1, value.cast("int")),
    )
    path = scratch_path(vectors_df.sparkSession, "training-vectors")
    vectors_df.select(F.concat_ws(" ", LABEL, entries)).write.text(path)
    return (
        vectors_df.sparkSession.read.format("libsvm")
        .option("numFeatures", num_features)
        .load(path)
    )
