"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application subdirectory of the shared ``spark.checkpoint.dir``. The
subdirectory is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rankflow.sources.filesystem import Location

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return str(Location(spark, parent).new_temporary_folder("rankflow"))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary data that is needed only while the application runs."""
    parent = _step_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so that long-running streams do not accumulate them."""
    with Location(
        spark, _get_application_folder(spark, get_checkpoint_folder(spark))
    ).temporary_subfolder("step") as step_dir:
        token = _step_folder.set(str(step_dir))
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    bulky: bool = False,
    plain_encoding: bool = False,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, computing it once and truncating its lineage.

    Set ``bulky`` for tables about as large as the job's input, to use zstd for a higher compression ratio.
    ``plain_encoding`` disables dictionary encoding, whose bit-packing would hide repeated sequences from the codec.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    writer = (
        df.write.option("parquet.enable.dictionary", False)
        if plain_encoding
        else df.write
    )
    writer.parquet(
        path, partitionBy=partition_by, compression="zstd" if bulky else None
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(df.columns) if partition_by else materialized_df
