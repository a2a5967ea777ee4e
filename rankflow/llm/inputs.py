"""Inputs for the corpus jobs: tables, vocabularies and the surrogate key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankflow.reporting import log

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.rankflow.surrogates.secret"
INSECURE_DEFAULT_KEY = "for trials only"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating surrogates, or warn and fall back to a public default."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "Surrogates use a public key. Set %s before releasing the texts.",
        SURROGATE_KEY_SETTING,
    )
    return INSECURE_DEFAULT_KEY


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``. The file must exist at that path on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
