"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

A text's features are its word unigrams and bigrams, the character n-grams of its words and one end-of-text token.
Each is hashed to a row of an embedding table. The rows are mean-pooled, and a softmax layer maps the result to
the probabilities of labels 0 and 1. Both layers are trained with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    to_bytes_list,
    mix64,
    parent_indices,
)
from rankflow.llm.tasks import (
    chunk_batches,
    select_id_and_text,
    prepare_workers,
    returning_memory,
)
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.scratch import materialize

THRESHOLD = 0.3
# Two embedding rows are reserved: one for the end-of-text token and one for all bigrams that repeat a word.
END_MARK, DOUBLED_WORD, RESERVED = 0, 1, 2
MAX_TABLE_BYTES = 64 * 2**20
CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Training samples up to ``max_examples`` labelled documents, taking those with the lowest ID hashes, and partitions
    them into shards of about ``shard_examples``. Each epoch runs about that many SGD steps per shard, then averages
    the weights across shards.
    """

    buckets: int = 2**17
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 12_000
    shard_examples: int = 2_000
    epochs: int = 4
    learning_rate: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if 4 * self.buckets * self.dimensions > MAX_TABLE_BYTES:
            raise ValueError(
                f"The embedding table is sent to every executor and must fit in {MAX_TABLE_BYTES} bytes"
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text classifier with one embedding per hash bucket and one output weight vector per label."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 based only on the document's full text.

        Null or empty texts are scored on the end-of-text token alone. Each input row produces one output row, and
        other columns are ignored.
        """
        return repartition_if_small(select_id_and_text(docs_df)).select(
            "doc_id", self._score(docs_df.sparkSession).alias("score")
        )

    def filter(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs_df`` that score at least ``threshold``, preserving all columns."""
        return repartition_if_small(docs_df).filter(
            self._score(docs_df.sparkSession) >= threshold
        )

    def _score(self, spark: SparkSession) -> Column:
        # Both layers are linear, so each bucket's contribution to the logit difference reduces to a scalar weight.
        broadcast_weights = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        settings = self.settings

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = chunk_batches([pa.record_batch({"text": texts})], CHUNK_BYTES)
            with returning_memory():
                margins = np.concatenate(
                    [
                        HashedFeatures(chunk["text"], settings).average(
                            broadcast_weights.value
                        )
                        for chunk in chunks
                    ]
                )
            return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

        prepare_workers(spark)
        return predict_proba(F.coalesce("text", F.lit("")))


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ClassifierConfig = ClassifierConfig(),
) -> QualityClassifier:
    """Train a classifier on the full texts of ``docs_df``, using ``labels_df`` (``doc_id`` and a 0 or 1 ``label``).

    Null IDs, invalid labels and labels with no matching document are ignored. Duplicate IDs are deduplicated by
    taking the maximum label and maximum text. If the training set is empty, every text scores 0.5.
    """
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df)
    valid_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    id_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    sampled_labels_df = (
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(settings.max_examples)
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    train_df = materialize(sample_df, "quality-examples")
    num_shards = -(-train_df.count() // settings.shard_examples)

    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output_weights = np.random.default_rng(settings.seed).normal(
        0, settings.dimensions**-0.5, (2, settings.dimensions)
    )
    model = QualityClassifier(settings, embeddings, output_weights.astype(np.float32))
    prepare_workers(spark)
    for epoch in range(settings.epochs if num_shards else 0):
        sharded_df = train_df.withColumn(
            "shard", F.pmod(id_hash, F.lit(num_shards)).cast("int")
        ).repartitionById(num_shards, "shard")
        model = _train_epoch(sharded_df, model, epoch)
    return model


def _train_epoch(
    train_df: DataFrame, model: QualityClassifier, epoch: int
) -> QualityClassifier:
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(model)

    def train(shard: pa.Table) -> pa.Table:
        with returning_memory():
            return pa.table(
                {
                    "weights": [
                        _train_shard(
                            broadcast_model.value, shard.sort_by("doc_id"), epoch
                        ).tobytes()
                    ]
                }
            )

    def average_weights(results: pa.Table) -> pa.Table:
        # Sum in a fixed order to keep floating-point rounding deterministic.
        total = sum(
            np.frombuffer(weights, np.float32)
            for weights in sorted(to_bytes_list(results["weights"]))
        )
        return pa.table({"weights": [(total / results.num_rows).tobytes()]})

    shard_weights_df = train_df.groupBy("shard").applyInArrow(train, "weights binary")
    [(weights,)] = (
        shard_weights_df.groupBy()
        .applyInArrow(average_weights, "weights binary")
        .collect()
    )
    broadcast_model.destroy()
    mean_weights = np.frombuffer(weights, np.float32)
    return QualityClassifier(
        model.settings,
        *np.split(mean_weights.reshape(-1, model.settings.dimensions), [-2]),
    )


def _train_shard(model: QualityClassifier, shard: pa.Table, epoch: int) -> np.ndarray:
    """Run one SGD epoch on a shard, one document per step. Return the embeddings stacked above the output weights."""
    settings = model.settings
    embeddings = model.embeddings.copy()
    output_weights = model.output.copy()
    text_chunks = (
        chunk["text"] for chunk in chunk_batches(shard.to_batches(), CHUNK_BYTES)
    )
    feature_bags = [
        bag for texts in text_chunks for bag in HashedFeatures(texts, settings).bags()
    ]
    labels = shard["label"].to_numpy()
    num_steps = max(settings.shard_examples, len(feature_bags))
    shuffled_indices = np.resize(
        np.random.default_rng([settings.seed, epoch]).permutation(len(feature_bags)),
        num_steps,
    )
    for step, example_index in enumerate(shuffled_indices):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / num_steps) / settings.epochs
        )
        buckets, freqs = feature_bags[example_index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = freqs @ bucket_embeddings
        logits = output_weights @ hidden
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[labels[example_index]] -= 1
        # Scale the update so that its effect on the mean embedding is independent of text length.
        embeddings[buckets] = bucket_embeddings - np.outer(
            freqs * (learning_rate / (freqs @ freqs)), grad_logits @ output_weights
        )
        output_weights -= np.outer(
            grad_logits, hidden * (learning_rate / (1 + hidden @ hidden))
        )
    return np.vstack([embeddings, output_weights])


class HashedFeatures:
    """Feature hash buckets for a batch of texts. Character n-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: ClassifierConfig) -> None:
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (mix64(hashes) % np.uint64(settings.buckets - RESERVED)).astype(
                np.int32
            ) + RESERVED

        self.words = words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        next_hashes = np.roll(hashes, -1)
        next_hashes[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = 0
        self.unigrams = to_buckets(hashes)
        self.bigrams = np.where(
            hashes == next_hashes, DOUBLED_WORD, to_buckets(mix64(hashes) + next_hashes)
        )

        # Words never contain spaces, so pad each with spaces as word boundary markers.
        padded_words = (
            (b" " + b"  ".join(words.vocabulary) + b" ") if words.vocabulary else b""
        )
        code_points = np.frombuffer(
            padded_words.decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_ids = (np.cumsum(code_points == 32, dtype=np.int32) - 1) // 2
        self.ngrams = []
        rolling_hashes = np.ones(len(code_points), np.uint64)
        for size in range(1, max(settings.ngram_sizes) + 1):
            last_chars = code_points[size - 1 :]
            rolling_hashes = (
                rolling_hashes[: len(last_chars)] * np.uint64(0x9E3779B97F4A7C15)
                + last_chars
            )
            if size in settings.ngram_sizes:
                valid_starts = np.flatnonzero(
                    word_ids[: len(last_chars)] == word_ids[size - 1 :]
                )
                self.ngrams.append(
                    (word_ids[valid_starts], to_buckets(rolling_hashes[valid_starts]))
                )

    def average(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of the per-bucket ``weights`` over each text's features."""
        vocabulary, codes, offsets = self.words
        ngram_sums = sum(
            np.bincount(word_ids, weights[buckets], len(vocabulary))
            for word_ids, buckets in self.ngrams
        )
        ngram_counts = sum(
            np.bincount(word_ids, minlength=len(vocabulary))
            for word_ids, _ in self.ngrams
        )
        text_ids = parent_indices(offsets)
        num_texts = len(offsets) - 1
        totals = np.bincount(
            text_ids,
            ngram_sums[codes] + weights[self.unigrams] + weights[self.bigrams],
            num_texts,
        )
        return (totals + weights[END_MARK]) / (
            np.bincount(text_ids, ngram_counts[codes] + 2, num_texts) + 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bag of features: its distinct buckets and their relative frequencies."""
        vocabulary, codes, offsets = self.words
        ngrams_by_word = [
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(np.bincount(word_ids, minlength=len(vocabulary))),
                buckets,
            )
            for word_ids, buckets in self.ngrams
        ]
        for start, end in pairwise(offsets):
            ngrams = [
                bucket_lists.take(codes[start:end]).flatten()
                for bucket_lists in ngrams_by_word
            ]
            features = np.concatenate(
                [[END_MARK], self.unigrams[start:end], self.bigrams[start:end], *ngrams]
            )
            buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
            yield buckets, (counts / len(features)).astype(np.float32)
