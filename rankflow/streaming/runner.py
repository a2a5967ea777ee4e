"""Read file streams and run streaming queries that write to a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rankflow.functions.columns import create_literal_df
from rankflow.sources.schemas import LAYOUTS
from rankflow.sources.scratch import scratch_step
from rankflow.sources.stored_table import StoredTable

# By default Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(LAYOUTS[table_name].schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    follow: bool,
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` with the new or updated rows of each micro-batch.

    The query runs until all available files are processed, or indefinitely if ``follow`` is set.
    On restart Spark replays the last batch with the same batch ID, which is skipped if already committed
    to the table. The checkpoint is stored in the table directory, as the two are only valid together.
    ``state_partitions`` overrides the session's shuffle partitions and cannot change after the first run.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    if not follow:
        writer = writer.trigger(availableNow=True)

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            # A committed batch must still be evaluated, or Spark's state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_step(table.spark):
                process_batch(_rebind_to_session(table.spark, batch_df), batch_id)

    with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
        query = writer.foreachBatch(process_batch_idempotently).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the job's SparkSession.

    A stateful query runs its batches in a cloned session with adaptive query execution (AQE)
    disabled, so joins in that session cannot split skewed keys.
    """
    return (
        create_literal_df(spark, [], batch_df.schema.toDDL()).limit(0).union(batch_df)
    )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_value)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
