"""Row indices and running totals that avoid sorting a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, nested_literal
from rankflow.sources.scratch import materialize


def add_row_index(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in ascending ``order_by`` order.

    Rows are range-partitioned and indexed within each partition, then offset using the partition row counts.
    The partitions are materialised first, because their bounds are sampled and could change on recomputation.
    Including the input partition id in the range key lets many rows with equal sort keys span several partitions.
    """
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    staged_df = materialize(partitioned_df.drop("_origin"), "numbered")
    partition_stats = sorted(
        staged_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_serial, num_rows in partition_stats:
        offsets[partition_id] = rows_before - first_serial
        rows_before += num_rows
    row_index = F.col("_serial") + F.get(
        nested_literal(offsets, "array<bigint>"), "_range"
    )
    return staged_df.select(*df.columns, row_index.alias(output_col))


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: ColumnOrName
) -> DataFrame:
    """Add an inclusive running total of each amount, grouped by ``keys`` and sorted by ``order_by``.

    Rows are range-partitioned as in :func:`add_row_index` and summed per partition. Only each partition's last row is
    collected, and its totals carry over to the same key in the next partition. Keys must be numbers or strings.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    staged_df = materialize(
        partitioned_df.withColumns(
            {"_serial": F.count("*").over(running_window), **partial_sums}
        ),
        "running-totals",
    )

    last_row_expr = F.max(F.struct(*keys, "_serial", *amounts)).alias("last")
    last_rows_df = staged_df.groupBy("_range").agg(last_row_expr)
    offsets, carry = [], None
    for partition_id, last_row in sorted(last_rows_df.collect()):
        offsets += [carry] * (partition_id + 1 - len(offsets))
        key_continues = carry is not None and all(
            carry[key] == last_row[key] for key in keys
        )
        carry = last_row.asDict() | {
            name: carry[name] + last_row[name] for name in amounts if key_continues
        }
    offset = F.get(
        nested_literal(
            offsets, f"array<{last_rows_df.schema['last'].dataType.simpleString()}>"
        ),
        "_range",
    )
    is_same_key = reduce(
        and_, [offset[key].eqNullSafe(F.col(key)) for key in keys], offset.isNotNull()
    )
    totals = [
        (F.col(name) + F.when(is_same_key, offset[name]).otherwise(0)).alias(name)
        for name in amounts
    ]
    return staged_df.select(*df.columns, *totals)
