"""Jobs that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.archives import convert_arc
from rankflow.llm.chat import format_conversations
from rankflow.llm.classifier import THRESHOLD, QualityClassifier, fit_classifier
from rankflow.llm.inputs import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    get_surrogate_key,
    get_vocabulary_path,
)
from rankflow.llm.jaccard import find_near_duplicate_groups
from rankflow.llm.merge_dropout import encode_documents
from rankflow.llm.neighbours import find_nearest_neighbours
from rankflow.llm.packing import split_into_pieces, assign_sequences
from rankflow.llm.quality_rules import evaluate_documents
from rankflow.llm.surrogates import replace_entities
from rankflow.llm.token_store import read_token_store, write_token_store
from rankflow.sources.scratch import scratch_path


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality``, excluding the holdout documents."""
    return fit_classifier(
        docs,
        labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def anonymise_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the personal data in each document with surrogates and count the replacements."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return replace_entities(docs, get_surrogate_key(spark), count_as="n_entities")


def format_chat_texts(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, source, "conversations"))


def convert_arc_files(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Convert a directory of ARC files to WARC and return the record count of each file."""
    return convert_arc(spark, files, output)


def sample_segmentations(
    spark: SparkSession, source: str, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenise each document with BPE-dropout and check that the token ids decode to the original text."""
    docs = read_table(spark, source, "documents")
    model_path = get_vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    encoded = encode_documents(
        docs, model_path, dropout=dropout, seed=seed, verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score all documents. Evaluate on ``held_out`` rows."""
    docs = read_table(spark, source, "documents")
    scores = quality_classifier(docs, read_table(spark, source, "labels")).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_table(spark, source, "documents"), get_vocabulary_path(BYTE_BPE_FILE)
    )
    return assign_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def find_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's statistics and flag outliers within its language and source."""
    return evaluate_documents(read_table(spark, source, "documents"))


def store_token_ids(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    path = output or scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, source, "documents"), path, get_vocabulary_path(BYTE_BPE_FILE)
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def search_embeddings(
    spark: SparkSession, source: str, *, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0)
    )
