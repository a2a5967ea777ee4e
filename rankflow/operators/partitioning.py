"""Partitioning helpers that maintain parallelism for small or skewed inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from rankflow.sources.filesystem import Location

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20
FILE_SAMPLE_SIZE = 8
NO_PARTITION_LIMIT = 2**31 - 1
# The number of full partitions is rounded up to a multiple of this to balance load across an executor's cores.
PARTITION_GROUP = 8


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the query planner without moving any data.

    Adaptive execution splits a skewed join key only if neither the upstream nor the downstream step shares the
    join's partitioning. ``coalesce`` with no effective limit keeps the partitions but drops that metadata.
    """
    return df.coalesce(NO_PARTITION_LIMIT)


def estimate_num_partitions(num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a partition count giving roughly ``min_rows`` to ``max_rows`` rows each, independent of cluster size."""
    return max(
        min(
            math.ceil(num_rows / min_rows),
            math.ceil(num_rows / max_rows / PARTITION_GROUP) * PARTITION_GROUP,
        ),
        1,
    )


def collect_consecutive_runs(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Collect ``value`` into an array ``output_col`` per run of consecutive rows with the same ``key`` in a partition.

    Unlike ``groupBy``, this never shuffles, even when a Python step has discarded Spark's partitioning metadata.
    """

    def collect_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_list_batch(
            rows: pa.RecordBatch, offsets: np.ndarray
        ) -> pa.RecordBatch:
            values = pa.ListArray.from_arrays(offsets, rows[output_col][: offsets[-1]])
            return pa.record_batch(
                {key: rows[key].take(offsets[:-1]), output_col: values}
            )

        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            key_codes = (
                rows[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1))
            if len(run_starts) > 1:
                yield build_list_batch(rows, run_starts)
            pending = [rows[run_starts[-1] :]]
        yield from (
            build_list_batch(rows, np.array([0, len(rows)])) for rows in pending
        )

    pairs_df = df.select(key, value.alias(output_col))
    key_field, value_field = pairs_df.schema
    return pairs_df.mapInArrow(
        collect_runs,
        StructType(
            [key_field, StructField(output_col, ArrayType(value_field.dataType))]
        ),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an expensive per-row step, but only if the input is too small to use every core."""
    # Keep the file list in the JVM; DataFrame.inputFiles would fetch potentially millions of paths one at a time.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    max_file_bytes = max(
        (Location(spark, unquote(file)).size() for file in files[:FILE_SAMPLE_SIZE]),
        default=0,
    )
    estimated_tasks = len(files) * max(max_file_bytes / ROW_GROUP_BYTES, 1)
    return df.repartition(num_cores, *keys) if estimated_tasks < num_cores else df
