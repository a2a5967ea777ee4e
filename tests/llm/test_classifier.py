"""Tests for the quality classifier, including holdout accuracy. The corrupted texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankflow.llm.classifier import HashedFeatures, ClassifierConfig, fit_classifier
from rankflow.llm.inputs import read_table
from rankflow.llm.jobs import held_out, quality_classifier, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"
SMALL_SETTINGS = ClassifierConfig(buckets=2**14, shard_examples=40)


def text_of(number):
    return (
        generate_prose(number)
        if number % 4
        else generate_prose(number).upper().replace(" ", "?! ")
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    labels += [(None, 1), (1, 1), (120, None), (121, 7), (122, 0), (999, 0)]
    docs = documents(
        spark,
        [*map(text_of, range(122)), None, text_of(1), "no id"],
        [*range(123), 1, None],
    )
    return fit_classifier(docs, table(spark, labels, LABELS_SCHEMA), SMALL_SETTINGS)


def test_holdout_accuracy_meets_per_class_thresholds(spark, medium_tables):
    scored = score_quality(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    accuracy = dict(
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert accuracy[1] >= 0.97 and accuracy[0] >= 0.85


def test_holdout_labels_do_not_leak_into_training(spark, small_tables):
    docs, labels = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    baseline = quality_classifier(docs, labels)
    retrained = quality_classifier(docs.repartition(3), flipped_labels)
    assert np.array_equal(baseline.embeddings, retrained.embeddings)


def test_scores_match_softmax_of_mean_embeddings(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(500), generate_prose(501, 50_000)]
    expected = []
    for text in texts:
        [(buckets, weights)] = HashedFeatures(
            pa.array([text or ""]), SMALL_SETTINGS
        ).bags()
        exp_logits = np.exp(model.output @ (weights @ model.embeddings[buckets]))
        expected.append(exp_logits[1] / exp_logits.sum())
    assert [
        score for _, score in collect_sorted_rows(model.score(documents(spark, texts)))
    ] == pytest.approx(expected, abs=1e-4)


def test_scores_long_text_without_truncation(spark, model):
    prefix = generate_prose(600, 3_000)
    [(_, clean_score), (_, corrupted_score)] = collect_sorted_rows(
        model.score(documents(spark, [prefix, prefix + text_of(604) * 200]))
    )
    assert corrupted_score < 0.3 < clean_score


def test_filter_scores_rows_independently_and_preserves_columns(spark, model):
    clean, corrupted = text_of(701), text_of(700)
    docs = documents(
        spark, [clean, corrupted, clean, corrupted, clean], [1, 1, None, None, 1]
    )
    filtered = model.filter(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered.select("doc_id", "text", "score")) == [
        (doc_id, clean, "extra") for doc_id in (None, 1, 1)
    ]


def test_empty_training_set_gives_uniform_probabilities(spark):
    model = fit_classifier(
        documents(spark, []), table(spark, [], LABELS_SCHEMA), SMALL_SETTINGS
    )
    assert collect_sorted_rows(model.score(documents(spark, ["text", None]))) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert model.score(documents(spark, [])).count() == 0
