"""Pipeline that filters, deduplicates, anonymises and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, regardless of their names.

Null text is treated as empty and dropped by the quality rules, and long texts are not truncated. A null language or
source is treated as a regular value. The near-duplicate stage also deduplicates rows by id and passes through rows
with a null id. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.inputs import (
    BYTE_BPE_FILE,
    read_table,
    get_surrogate_key,
    get_vocabulary_path,
)
from rankflow.llm.jaccard import drop_near_duplicates
from rankflow.llm.jobs import quality_classifier
from rankflow.llm.memory import release_native_memory
from rankflow.llm.packing import split_into_pieces, assign_sequences
from rankflow.llm.quality_rules import filter_documents
from rankflow.llm.surrogates import replace_entities
from rankflow.llm.tasks import prepare_workers
from rankflow.sources.scratch import scratch_path, scratch_step

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(function: Stage) -> Stage:
    """Wrap a stage so it first releases native memory left over from planning earlier stages."""

    @wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_native_memory(spark)
        return function(spark, docs, sf_dir)

    return wrapper


@_with_memory_release
def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop low-scoring documents."""
    return quality_classifier(docs, read_table(spark, sf_dir, "labels")).filter(docs)


@_with_memory_release
def keep_typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return filter_documents(docs)


@_with_memory_release
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@_with_memory_release
def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``, if present, for non-null text."""
    anonymised_df = replace_entities(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return anonymised_df
    return anonymised_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


@_with_memory_release
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into chunks of token ids and assign each a position in a 1024-token sequence."""
    return assign_sequences(
        split_into_pieces(docs, get_vocabulary_path(BYTE_BPE_FILE))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_likely_good),
    ("quality_rules", keep_typical),
    ("near_duplicates", keep_one_of_each),
    ("surrogates", anonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    # Executors added later also fetch the library, so it must live outside any stage's scratch directory.
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_step(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
