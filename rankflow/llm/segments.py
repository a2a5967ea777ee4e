"""Partition-based (pigeonhole) index for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands. For each band, the shingle universe is hash-partitioned into *segments*; a set's
shingles within one segment form a *part*. If two sets differ in at most ``d`` shingles and ``d + 1`` *units* are
allocated across the segments, at most two each, then some segment has fewer differing shingles than units. With one
unit, the two parts in that segment are equal; with two, they may also differ by one deleted shingle. The index
therefore holds the parts and their one-deletion neighbours, and each set allocates its units to the segments with the
shortest posting lists.

The smaller set of a pair probes the index in its own band, so each set is indexed in every band that can match it.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.columns import nested_literal
from rankflow.llm.arrays import mix64
from rankflow.llm.shingles import HASH_MULTIPLIER, shingle_hashes
from rankflow.llm.sieve import HIGH_SHIFT, Postings
from rankflow.operators.joins import join_dimension

# A posting's tag encodes its segment, whether it is in the set's own band, and whether it is a deletion.
DELETION, OWN_BAND, SEGMENT_SHIFT = 1, 2, 2


@cache
def band_starts() -> list[int]:
    """Return the minimum set size of each band. The sizes grow by a factor of about 1.5."""
    starts = [1]
    while starts[-1] < 2**31:
        starts.append(starts[-1] * 3 // 2 + 1)
    return starts


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` / 100."""

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and a shingle needs a word"
            )

    def reach(self, size_col: str, shared_col: str) -> Column:
        """Return the maximum size of a matching set, given a set's size and its number of shared shingles."""
        return F.expr(
            f"least({shared_col}, {size_col}) * {100 + self.percent} DIV {self.percent} - {size_col}"
        )

    def max_difference(self, size_col: str, other_size_col: str) -> Column:
        """Return the maximum size of the symmetric difference between matching sets of these sizes."""
        return F.expr(
            f"({size_col} + {other_size_col}) * {100 - self.percent} DIV {100 + self.percent}"
        )

    def segments(self, band: int) -> int:
        """Return the band's segment count.

        The count is chosen so that a mid-sized set needs only one unit per segment and the largest at most two.
        """
        midpoint = (band_starts()[band] + band_starts()[band + 1]) // 2
        return midpoint * (100 - self.percent) // self.percent + 1

    def postings(self, chunk: pa.RecordBatch) -> Postings:
        """Build postings for all parts and their one-deletion neighbours from rows of ``id`` and ``text``."""
        signatures, owners, tags = [], [], []
        for set_id, shingles in zip(
            chunk["id"].to_pylist(), shingle_hashes(chunk["text"], self.width)
        ):
            min_match_size = -(-len(shingles) * self.percent // 100)
            min_band, own_band = (
                bisect_right(band_starts(), size) - 1
                for size in (min_match_size, len(shingles))
            )
            for band in range(min_band, own_band + 1):
                segment_ids = np.arange(self.segments(band))
                shingle_segments = (
                    (shingles >> HIGH_SHIFT) * np.uint64(len(segment_ids)) >> HIGH_SHIFT
                ).view(np.int64)
                # A part's signature sums its shingle hashes, so each deletion signature takes a single subtraction.
                part_signatures = ((band + 1 << 32) + segment_ids).view(
                    np.uint64
                ) * HASH_MULTIPLIER
                np.add.at(part_signatures, shingle_segments, shingles)
                band_flag = OWN_BAND * (band == own_band)
                signatures += [
                    part_signatures,
                    part_signatures[shingle_segments] - shingles,
                ]
                tags += [
                    segment_ids << SEGMENT_SHIFT | band_flag,
                    shingle_segments << SEGMENT_SHIFT | band_flag | DELETION,
                ]
                owners.append(np.full(len(part_signatures) + len(shingles), set_id))
        return Postings(
            mix64(np.concatenate(signatures)),
            np.concatenate(owners),
            np.concatenate(tags, dtype=np.int32),
        )


def posting_list_key() -> Column:
    """Return the posting list key. Each signature has one list for parts and one for deletions."""
    return F.expr(f"2 * signature + (tag & {DELETION})").alias("list")


def select_probe_lists(
    postings: DataFrame, posting_lists: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the posting lists each set must probe to find every match of equal or larger size.

    ``postings`` holds the shared postings with their set's ``id``, ``size`` and ``reach``. ``posting_lists`` has each
    list's ``length``; its other columns pass through. A segment's first unit probes equal parts. Its second probes
    deletions that equal the part and parts that equal its deletions. Units that retrieve no other postings cost
    nothing and produce no rows. The rest of a set's budget goes to the lowest-cost remaining units.
    """
    own_band_postings = postings.filter(f"tag & {OWN_BAND} > 0 AND reach >= size")
    probes = own_band_postings.selectExpr(
        "id",
        "size",
        "reach",
        f"shiftright(tag, {SEGMENT_SHIFT}) AS segment",
        f"""inline(if(tag & {DELETION} = 0,
            array(named_struct('unit', 1, 'list', 2 * signature), named_struct('unit', 2, 'list', 2 * signature + 1)),
            array(named_struct('unit', 2, 'list', 2 * signature))))""",
    )
    probe_costs = join_dimension(probes, posting_lists, "list").withColumn(
        "others", F.expr("coalesce(length, 0) - int(unit = 1)")
    )

    starts = band_starts()
    band = (
        F.size(
            F.filter(
                nested_literal(starts, "array<bigint>"),
                lambda start: start <= F.col("size"),
            )
        )
        - 1
    )
    num_segments = F.get(
        nested_literal(
            [similarity.segments(b) for b in range(len(starts) - 1)], "array<bigint>"
        ),
        band,
    )
    spare_units = 2 * num_segments - similarity.max_difference("size", "reach") - 1
    # Cost is cumulative within a segment, so the second unit is never selected without the first.
    cost = F.sum("others").over(Window.partitionBy("id", "segment").orderBy("unit"))
    by_cost_desc = Window.partitionBy("id").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    nonzero_cost = (
        probe_costs.repartition("id").withColumn("cost", cost).filter("cost > 0")
    )
    selected = nonzero_cost.withColumn(
        "rank", F.dense_rank().over(by_cost_desc)
    ).filter(F.col("rank") > spare_units)
    return selected.filter("others > 0").select(
        "id", "size", "reach", *posting_lists.columns
    )
