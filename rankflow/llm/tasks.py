"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.sources.filesystem import Location
from rankflow.sources.scratch import scratch_path

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 2**20
BATCH_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there.

    Unless already configured, this also sets a small Arrow batch size so the JVM can reuse its buffers, and makes
    Arrow share the system allocator with NumPy, since Arrow's default pool retains much of the memory it frees.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for file in package_dir.rglob("*.py"):
            zip_file.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    archive_location = Location(spark, f"{scratch_path(spark, 'code')}.zip")
    archive_location.publish(archive.getvalue())
    spark.sparkContext.addPyFile(archive_location.qualified())


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit, since Python workers are reused across tasks."""
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this library available on the executors first."""

    def process_partition(batches: Batches) -> Batches:
        with returning_memory():
            yield from function(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null texts become empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def chunk_batches(
    batches: Batches, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into chunks of about ``target_bytes`` of ``text``. Longer texts are never split."""
    for batch in coalesce_batches(batches, target_bytes):
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff(
                (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes,
                prepend=-1,
            )
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
