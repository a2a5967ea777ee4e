"""Pack documents into training sequences with little padding and no unnecessary splits.

Documents are split only at multiples of the sequence capacity. Spark builds a histogram of piece lengths, a linear
program over that histogram chooses which lengths share a sequence, and each piece is assigned a position based on
its global rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.columns import nested_literal
from rankflow.llm.arrays import to_binary_array, lengths_to_offsets, parent_indices
from rankflow.llm.cutting_stock import plan_patterns
from rankflow.llm.tasks import Batches, chunk_batches, select_id_and_text, map_batches
from rankflow.llm.tokenizer import ID_TYPE, TextEncoder
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.scratch import materialize

CAPACITY = 1024
CHUNK_BYTES = 2**20
WORD_CACHE_SIZE = 280_000
# The linear program keeps a few square matrices of this dimension in memory.
MAX_CAPACITY = 4096
# Target group size for ranking pieces. Groups grow as needed to keep their count at roughly MAX_GROUPS or below.
PIECES_PER_GROUP = 200
MAX_GROUPS = 100_000

PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents into training sequences.

    Runs :func:`split_into_pieces`, :func:`assign_sequences` and :func:`assemble_sequences` in order.
    """
    return assemble_sequences(
        assign_sequences(
            split_into_pieces(docs, tokenizer, capacity, eos_id), capacity
        ),
        capacity,
        pad_id,
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the token ids at multiples of ``capacity``.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields only the EOS token. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = TextEncoder(tokenizer, WORD_CACHE_SIZE)
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            token_ids, doc_offsets = encoder.encode(chunk["text"], eos_id)
            doc_lengths = np.diff(doc_offsets)
            first_piece = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = parent_indices(first_piece)
            starts = (np.arange(len(doc_indices)) - first_piece[doc_indices]) * capacity
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        repartition_if_small(select_id_and_text(docs)), tokenize_and_split, schema
    )


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` columns to ``pieces``.

    Placement depends only on ``doc_id``, ``start`` and ``length``, not on partitioning. Other columns pass through.
    Only counts are collected to the driver, and the capacity bounds the size of the placement table. Empty input
    produces an empty result.
    """
    if capacity > MAX_CAPACITY:
        raise ValueError(f"The capacity may be {MAX_CAPACITY} at most")
    materialized = materialize(
        pieces.select("length", "doc_id", "start", F.struct("*").alias("piece")),
        "pieces",
        bulky=True,
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    ):
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"A piece of length {length} has no place in a sequence of {capacity}"
            )
        histogram[length] = count

    def solve_placements(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(_plan_placements(histogram))
            for _ in batches
            if histogram.any()
        )

    placements = materialize(
        map_batches(
            pieces.sparkSession.range(1, numPartitions=1),
            solve_placements,
            PLACEMENT_SCHEMA,
        ),
        "places",
    )
    assigned = _rank_by_length(materialized, histogram).join(
        F.broadcast(placements), "length"
    )
    assigned = assigned.filter("first_rank <= rank AND rank < end_rank")
    piece = F.col("piece").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    piece = piece.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the assigned pieces into one row per sequence.

    The result has ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``. Token ids are
    padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    num_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids, num_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based global ``rank`` ordered by length. Frequent lengths are salted to avoid skew."""

    def lookup(values: np.ndarray, index_col: str) -> Column:
        return F.get(
            nested_literal(values.tolist(), "array<bigint>"),
            F.col(index_col).cast("int"),
        )

    group_counts = -(-histogram // max(histogram.sum() // MAX_GROUPS, PIECES_PER_GROUP))
    salt = F.pmod(F.xxhash64("doc_id", "start"), lookup(group_counts, "length"))
    salted = pieces.withColumn(
        "group", lookup(lengths_to_offsets(group_counts), "length") + salt
    )
    group_sizes = np.zeros(group_counts.sum(), int)
    for group, count in salted.groupBy("group").count().collect():
        group_sizes[group] = count
    rank_in_group = (
        F.row_number().over(Window.partitionBy("group").orderBy("doc_id", "start")) - 1
    )
    return salted.withColumn(
        "rank", lookup(lengths_to_offsets(group_sizes), "group") + rank_in_group
    )


def _plan_placements(histogram: np.ndarray) -> list[dict[str, int]]:
    """Return the rank range assigned to each piece length in each packing pattern."""
    next_rank = lengths_to_offsets(histogram).tolist()
    first_sequence = 0
    placements = []
    for pattern, num_sequences in plan_patterns(histogram):
        offset = 0
        for length in np.flatnonzero(pattern)[::-1].tolist():
            per_sequence = int(pattern[length])
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            placements.append(
                {
                    "length": length,
                    "first_rank": first_rank,
                    "end_rank": next_rank[length],
                    "per_sequence": per_sequence,
                    "first_sequence": first_sequence,
                    "first_offset": offset,
                }
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return placements
