"""Predict each activity's conversion probability. Activities without an ``outcome`` form the test set."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.activities import (
    CATEGORICAL_FEATURES,
    ID_COLUMNS,
    LABEL,
    ActivityEncoder,
    encode_activities,
    build_model_inputs,
)
from rankflow.functions.codes import category_code
from rankflow.functions.columns import create_literal_df, alias_columns
from rankflow.models.early_stopping import PATIENCE, fit_with_early_stopping
from rankflow.models.outcome import MAX_ROUNDS, PENALTY, OutcomeModel
from rankflow.operators.encoding import (
    MIN_OCCURRENCES,
    Vocabulary,
    pool_rare_categories,
)
from rankflow.operators.joins import join_dimension
from rankflow.operators.metrics import roc_auc
from rankflow.operators.splits import holdout_by_hash_threshold, split
from rankflow.reporting import report
from rankflow.sources.scratch import materialize
from rankflow.sources.sinks import require_paths_absent, write_csv, write_parquet
from rankflow.sources.tables import Source, Tables

ALL_CATEGORIES = -1


def code_activities_with_people(spark: SparkSession, source: Source) -> DataFrame:
    """Join activities to people and encode them as a numeric table of category codes, attributes and date parts."""
    tables = Tables(spark, source)
    return encode_activities(tables["activities"], tables["people"])


def collapse_rare_categories(
    spark: SparkSession, source: Source, *, min_count: int = MIN_OCCURRENCES
) -> DataFrame:
    """Pool the codes in each categorical column that occur in fewer than ``min_count`` activities."""
    pooled = pool_rare_categories(
        _materialize_inputs(_load_model_inputs(Tables(spark, source))), min_count
    )
    return pooled.selectExpr(
        "activity_id",
        *[
            f"codes[{index}] AS {name}"
            for index, name in enumerate(CATEGORICAL_FEATURES)
        ],
    )


def one_hot_with_training_vocabulary(
    spark: SparkSession,
    source: Source,
    *,
    vocabulary: str | None = None,
    save_vocabulary: str | None = None,
) -> DataFrame:
    """One-hot encode all activities with a vocabulary fitted on labelled rows, counting out-of-vocabulary values.

    A vocabulary written to ``save_vocabulary`` can be passed as ``vocabulary`` to encode other activities.
    """
    inputs = _materialize_inputs(_load_model_inputs(Tables(spark, source)))
    fitted_vocab = (
        Vocabulary.load(spark, vocabulary)
        if vocabulary
        else Vocabulary.fit(_filter_labelled(inputs))
    )
    if save_vocabulary:
        fitted_vocab.save(save_vocabulary)
    slots = F.array_compact("slots")
    vector_cols = alias_columns(
        vector_size=F.lit(fitted_vocab.size),
        slots=slots,
        unknown_count=len(CATEGORICAL_FEATURES) - F.size(slots),
    )
    return fitted_vocab.with_slots(inputs).select("activity_id", *vector_cols)


def activity_feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Build the outcome model's sparse vectors: 38 numeric features, then 19 one-hot blocks with rare codes pooled."""
    inputs = _materialize_inputs(_load_model_inputs(Tables(spark, source)))
    encoder = ActivityEncoder.fit(inputs, pooled=True)
    vector_size = F.lit(encoder.size).alias("vector_size")
    return encoder.apply(inputs).select(
        "activity_id", LABEL, vector_size, "slots", "slot_values"
    )


def activity_outcome_predictions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    model: str | None = None,
    penalty: float = PENALTY,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train on the labelled activities and predict the probability of a positive outcome for every activity.

    Reports the table sizes and the training AUC. Writes the test predictions to ``output`` as CSV with
    the header ``activity_id,outcome``, and the model to ``model``.
    """
    require_paths_absent(spark, output, model)
    tables = Tables(spark, source)
    inputs = _materialize_inputs(_load_model_inputs(tables))
    encoder = ActivityEncoder.fit(inputs, pooled=True)
    report("Sizes", lambda: _get_dataset_sizes(tables, inputs, encoder))
    fitted_model = OutcomeModel.fit(
        encoder, _filter_labelled(inputs), penalty, max_rounds
    ).unpooled(inputs)
    report(
        "AUC",
        lambda: {"training": _compute_auc(fitted_model, _filter_labelled(inputs))},
    )
    if model:
        write_parquet(fitted_model.weights, model)
    return _predict(fitted_model, inputs, output)


def score_with_saved_outcome_model(
    spark: SparkSession,
    source: Source,
    *,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every activity with a saved model, without retraining.

    Loads the model from the ``model`` path if given, otherwise from the ``outcome_model`` table. Writes the test
    predictions to ``output`` as CSV with the header ``activity_id,outcome``.
    """
    weights = Tables(spark, {"outcome_model": model} if model else source)[
        "outcome_model"
    ]
    return _predict(
        OutcomeModel(weights), _load_model_inputs(Tables(spark, source)), output
    )


def outcome_model_holdout_by_person(
    spark: SparkSession, source: Source, *, penalty: float = PENALTY
) -> DataFrame:
    """Hold out about 20% of people and score their labelled activities with a model trained on the rest.

    The vocabulary is also fitted on the training split only. Reports the training and holdout AUC.
    """
    train, valid = split(
        _materialize_inputs(
            _filter_labelled(_load_model_inputs(Tables(spark, source)))
        ),
        holdout_by_hash_threshold("people_id"),
    )
    encoder = ActivityEncoder.fit(train, pooled=False)
    fitted_model = OutcomeModel.fit(encoder, train, penalty)
    report(
        "AUC",
        lambda: {
            "training": _compute_auc(fitted_model, train),
            "held_out": _compute_auc(fitted_model, valid),
        },
    )
    return fitted_model.score(valid).select(*ID_COLUMNS, LABEL, "probability")


def outcome_model_early_stopping(
    spark: SparkSession,
    source: Source,
    *,
    model: str | None = None,
    penalty: float = PENALTY,
    patience: int = PATIENCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train until the training AUC has not improved for ``patience`` rounds, returning one row per round.

    Saves the best model to ``model`` for use with :func:`score_with_saved_outcome_model`.
    """
    require_paths_absent(spark, model)
    inputs = _materialize_inputs(
        _filter_labelled(_load_model_inputs(Tables(spark, source)))
    )
    encoder = ActivityEncoder.fit(inputs, pooled=False)
    vectors = materialize(encoder.apply(inputs), "activity-vectors")
    best_model, history = fit_with_early_stopping(
        encoder, vectors, penalty, patience, max_rounds
    )
    if best_model and model:
        write_parquet(best_model.weights, model)
    return create_literal_df(
        spark,
        map(asdict, history),
        "round_number int, train_rows bigint, auc double, best_round int",
    )


def outcome_auc_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact AUC of the person's score (``char_38``) as an outcome predictor, per activity category.

    The row with ``category_code`` -1 holds the AUC across all categories.
    """
    tables = Tables(spark, source)
    scores = tables["people"].select("people_id", "char_38")
    activities = join_dimension(
        _filter_labelled(tables["activities"]), scores, "people_id", "inner"
    )
    group_codes = F.explode(
        F.array(category_code("activity_category"), F.lit(ALL_CATEGORIES))
    )
    return roc_auc(
        activities.withColumn("category_code", group_codes),
        LABEL,
        "char_38",
        by=["category_code"],
    )


def _load_model_inputs(tables: Tables) -> DataFrame:
    return build_model_inputs(tables["activities"], tables["people"])


def _materialize_inputs(inputs: DataFrame) -> DataFrame:
    """Materialize the inputs so that decoding and joins are not recomputed on each pass."""
    return materialize(inputs, "activity-inputs")


def _filter_labelled(activities: DataFrame) -> DataFrame:
    return activities.filter(F.isnotnull(LABEL))


def _predict(model: OutcomeModel, inputs: DataFrame, output: str | None) -> DataFrame:
    predictions = model.score(inputs).select(
        "activity_id", F.isnull(LABEL).alias("is_test"), "probability"
    )
    if output:
        write_csv(
            predictions.filter("is_test").select(
                "activity_id", *alias_columns(outcome="probability")
            ),
            output,
        )
    return predictions


def _compute_auc(model: OutcomeModel, inputs: DataFrame) -> float | None:
    return roc_auc(model.score(inputs), LABEL, "probability").first().auc


def _get_dataset_sizes(
    tables: Tables, inputs: DataFrame, encoder: ActivityEncoder
) -> dict[str, int]:
    row_count, labelled_count = inputs.agg(F.count("*"), F.count(LABEL)).first()
    return {
        "training_activities": labelled_count,
        "test_activities": row_count - labelled_count,
        "people": tables["people"].count(),
        "feature_rows": row_count,
        "feature_columns": encoder.size,
    }
