"""Find signatures shared by multiple sets when nearly all signatures are unique to one set.

One row per signature would shuffle several times the corpus size. Instead, each task packs its signatures into one row
per bucket, at four bytes plus an owner id each, and only shared signatures are expanded into rows. The filter may
return false positives but never false negatives.

With very many buckets, the packed rows would be nearly empty. Postings are then shuffled in multiple stages: each
stage routes them to a range of buckets, gathering enough postings to fill the rows for the next, narrower ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.arrays import to_binary_array, byte_view, parent_indices, run_offsets
from rankflow.llm.tasks import Batches, chunk_batches, coalesce_batches, map_batches

# Large buckets keep the packed rows dense, and sorting each bucket in parts limits task memory.
POSTINGS_PER_BUCKET = 3_000_000
PARTS_PER_BUCKET = 8
# Maximum number of postings per signature that one chunk of texts sends to the signature's bucket.
MAX_REPEATS = 4
# Maximum number of packed rows per chunk. Beyond this, an extra shuffle stage costs less than the per-row overhead.
MAX_FAN_OUT = 2**15
REPARTITION_BATCH_BYTES = 16 * 2**20
PACKED_POSTINGS_SCHEMA = (
    "bucket long, settled boolean, signatures binary, owners binary, tags binary"
)
LOW_BITS = np.uint64(2**32 - 1)
HIGH_SHIFT = np.uint64(32)


class Postings(NamedTuple):
    """Parallel arrays of 64-bit signatures, owning set ids and 32-bit pass-through tags.

    A posting with an odd tag is *passive*: it matches active (even-tagged) postings but not other passive ones.
    """

    signatures: np.ndarray
    owners: np.ndarray
    tags: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Postings]) -> Postings:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> Postings:
        return Postings(*(values[selection] for values in self))


def find_shared_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    expected: int,
) -> DataFrame:
    """Return ``signature``, ``owner`` and ``tag`` for each posting that matches one from another owner.

    ``build_postings`` is called on chunks of ``texts``, and ``expected`` is the estimated total number of postings.
    Hot signatures do not cause bucket skew: a signature that is frequent within a chunk is already known to be shared,
    so its overflow postings are marked ``settled`` and routed through other buckets.
    """
    num_buckets = expected // POSTINGS_PER_BUCKET + 1
    widths = _range_widths(num_buckets)

    def pack_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            yield from _partition_postings(
                build_postings(chunk), num_buckets, widths[0]
            )

    packed = map_batches(
        _sort_deterministically(texts), pack_batches, PACKED_POSTINGS_SCHEMA
    )
    for width, next_width in pairwise(widths):
        partition_id = F.expr(
            f"int(bucket + pmod(xxhash64(signatures, owners), least({width}, {num_buckets} - bucket)))"
        )
        shuffled = _sort_deterministically(
            packed.repartitionById(num_buckets, partition_id)
        )
        packed = map_batches(
            shuffled,
            partial(_repartition_postings, num_buckets, next_width),
            PACKED_POSTINGS_SCHEMA,
        )
    num_partitions = max(
        num_buckets, texts.sparkSession.sparkContext.defaultParallelism
    )
    by_bucket = packed.repartition(num_partitions, "bucket").groupBy(
        "bucket", "settled"
    )
    return by_bucket.applyInArrow(_filter_bucket, "signature long, owner long, tag int")


def _range_widths(buckets: int) -> list[int]:
    """Return the number of buckets per range at each shuffle stage. The last stage has one bucket per range."""
    num_stages = next(stages for stages in count(1) if MAX_FAN_OUT**stages >= buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_stages >= buckets)
    return [fan_out**remaining for remaining in reversed(range(num_stages))]


def _sort_deterministically(rows: DataFrame) -> DataFrame:
    """Sort within partitions so that task retries route postings identically, as routing depends on chunk contents."""
    return rows.sortWithinPartitions(F.xxhash64(*rows.columns))


def _partition_postings(postings: Postings, buckets: int, width: int) -> Batches:
    """Pack postings into one row per range of ``width`` buckets, and overflow postings into ``settled`` rows."""
    is_overflow = _overflow_mask(postings)
    short_signatures = postings.signatures.astype(np.uint32)
    bucket_ids = (postings.signatures >> HIGH_SHIFT) * np.uint64(buckets) >> HIGH_SHIFT
    payload = postings if width > 1 else postings._replace(signatures=short_signatures)
    yield _pack_postings(
        payload,
        np.flatnonzero(~is_overflow),
        bucket_ids // np.uint64(width) * np.uint64(width),
        settled=False,
    )
    if is_overflow.any():
        prefixed_postings = postings._replace(
            signatures=bucket_ids << HIGH_SHIFT | short_signatures
        )
        overflow_buckets = (
            postings.owners.view(np.uint64) % np.uint64(MAX_FAN_OUT)
            + short_signatures.sum()
        ) % np.uint64(buckets)
        yield _pack_postings(
            prefixed_postings,
            np.flatnonzero(is_overflow),
            overflow_buckets,
            settled=True,
        )


def _repartition_postings(buckets: int, width: int, batches: Batches) -> Batches:
    """Repartition postings into narrower ranges, deduplicating so one owner's repeats cannot displace another's."""
    for batch in coalesce_batches(batches, REPARTITION_BATCH_BYTES):
        yield batch.filter(batch["settled"])
        for postings in _unpack_postings(
            pa.table(batch).filter(pc.invert(batch["settled"])), np.uint64
        ):
            distinct = (
                pa.table(postings._asdict())
                .group_by(list(Postings._fields), use_threads=False)
                .aggregate([])
            )
            yield from _partition_postings(
                Postings(*(distinct[name].to_numpy() for name in Postings._fields)),
                buckets,
                width,
            )


def _stable_sort_by_key(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit keys and their indices by key. Packing both into one integer gives the fastest stable sort."""
    packed = np.sort(keys.astype(np.uint64) << HIGH_SHIFT | indices.view(np.uint64))
    return packed >> HIGH_SHIFT, (packed & LOW_BITS).view(np.int64)


def _overflow_mask(postings: Postings) -> np.ndarray:
    """Flag each signature's postings beyond the first ``MAX_REPEATS``, counting active and passive separately."""
    keys = postings.signatures ^ (postings.tags & 1).astype(np.uint64)
    _, order = _stable_sort_by_key(keys & LOW_BITS, np.arange(len(keys)))
    sorted_keys = keys[order]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[
        order[MAX_REPEATS:][sorted_keys[MAX_REPEATS:] == sorted_keys[:-MAX_REPEATS]]
    ] = True
    return is_overflow


def _pack_postings(
    postings: Postings, indices: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    sorted_buckets, order = _stable_sort_by_key(buckets[indices], indices)
    offsets = run_offsets(sorted_buckets)
    columns = {
        name: to_binary_array(values[order], offsets)
        for name, values in postings._asdict().items()
    }
    flags = np.full(len(offsets) - 1, settled)
    return pa.record_batch(
        {
            "bucket": sorted_buckets[offsets[:-1]].view(np.int64),
            "settled": flags,
            **columns,
        }
    )


def _unpack_postings(rows: pa.Table, signature_dtype: type) -> list[Postings]:
    dtypes = dict(zip(Postings._fields, (signature_dtype, np.int64, np.int32)))
    return [
        Postings(*(byte_view(batch[name])[0].view(dtypes[name]) for name in dtypes))
        for batch in rows.to_batches()
    ]


def _filter_bucket(bucket: pa.Table) -> pa.Table:
    if bucket["settled"][0].as_py():
        return pa.table(
            Postings.joined(_unpack_postings(bucket, np.int64)),
            ["signature", "owner", "tag"],
        )
    batches = _unpack_postings(bucket, np.uint32)
    shared = []
    for part in range(PARTS_PER_BUCKET):
        shared.append(
            _filter_shared_postings(
                Postings.joined(
                    b.take(b.signatures % PARTS_PER_BUCKET == part) for b in batches
                )
            )
        )
    signatures, owners, tags = Postings.joined(shared)
    prefixed_signatures = (
        signatures.astype(np.int64) | bucket["bucket"][0].as_py() << 32
    )
    return pa.table({"signature": prefixed_signatures, "owner": owners, "tag": tags})


def _filter_shared_postings(postings: Postings) -> Postings:
    signatures, order = _stable_sort_by_key(
        postings.signatures, np.arange(len(postings.signatures))
    )
    run_lengths = np.diff(run_offsets(signatures))
    repeated = postings.take(order[np.repeat(run_lengths > 1, run_lengths)])
    offsets = run_offsets(repeated.signatures)
    run_ids = parent_indices(offsets)
    has_other_owner = (
        np.bincount(run_ids, repeated.owners != repeated.owners[offsets[:-1]][run_ids])
        > 0
    )
    has_active = np.bincount(run_ids, repeated.tags % 2 == 0) > 0
    return repeated.take((has_other_owner & has_active)[run_ids])
