"""Vectorised MD5 feature hashing of all pairs in each list of an Arrow batch.

An impression has over a hundred pairs, each of which fits in one MD5 block. Hashing thousands at a time is
several times faster than one call per pair, whether in the JVM or in ``hashlib``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Chunk size chosen to fit in the CPU cache.
PAIRS_AT_ONCE = 2**15
PAIRS_PER_BATCH = 2**19

# Constants from RFC 1321. The last three of the 64 steps are skipped, as they do not affect the first 8 hex digits.
MD5_INITIAL_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
MD5_SINE_TABLE = [int(abs(math.sin(step + 1)) * 2**32) for step in range(61)]
MD5_ROTATIONS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
LENGTH_WORD_INDEX = 14


def hash_pairs(batches: Iterable[pa.Array], bits: int) -> Iterator[pa.Array]:
    """Hash ``a_b`` for every ``a`` that precedes ``b`` in each integer list, giving sorted feature indices per list."""
    for batch in batches:
        sizes = batch.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        _, slice_starts = np.unique(
            np.cumsum(sizes * (sizes - 1) // 2) // PAIRS_PER_BATCH, return_index=True
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield _hash_pair_batch(batch[start:end], sizes[start:end], bits)


def _hash_pair_batch(batch: pa.Array, sizes: np.ndarray, bits: int) -> pa.Array:
    lookup = _DecimalLookup(batch.flatten().to_numpy())
    value_offsets = np.cumsum(sizes) - sizes
    pair_offsets = np.append(0, np.cumsum(sizes * (sizes - 1) // 2))
    slots = np.empty(pair_offsets[-1], np.int32)
    for size in np.unique(sizes[sizes > 1]):
        (left, right), same_size_rows = (
            np.triu_indices(size, 1),
            np.flatnonzero(sizes == size)[:, np.newaxis],
        )
        for rows in np.array_split(
            same_size_rows,
            min(
                math.ceil(len(same_size_rows) * len(right) / PAIRS_AT_ONCE),
                len(same_size_rows),
            ),
        ):
            hashes = _md5_prefix(
                lookup.words(
                    (value_offsets[rows] + left).ravel(),
                    (value_offsets[rows] + right).ravel(),
                )
            )
            slots[pair_offsets[rows] + np.arange(len(right))] = np.sort(
                hashes.reshape(len(rows), -1) & (2**bits - 1)
            )
    return pa.ListArray.from_arrays(
        pa.array(pair_offsets, pa.int32()), slots, mask=batch.is_null()
    )


class _DecimalLookup:
    """Precomputed decimal encodings for building the padded message ``a_b`` with one lookup per integer."""

    def __init__(self, values: np.ndarray) -> None:
        strings = pa.array(values).cast(pa.string())
        self.lengths = np.diff(
            np.frombuffer(strings.buffers()[1], np.int32, len(values) + 1)
        )
        self.width = 4 * (int(self.lengths.max(initial=0)) // 2 + 1)
        digits = np.zeros((len(values), self.width), np.uint8)
        digit_mask = np.arange(self.width) < self.lengths[:, np.newaxis]
        digits[digit_mask] = np.frombuffer(
            strings.buffers()[2] or b"", np.uint8, self.lengths.sum()
        )
        self.heads = digits
        self.tails = np.hstack([np.zeros_like(digits), digits])
        self.heads[np.arange(len(values)), self.lengths] = ord("_")
        self.tails[np.arange(len(values)), self.width + self.lengths] = 0x80

    def words(self, first: np.ndarray, second: np.ndarray) -> dict[int, np.ndarray]:
        """Return the 32-bit words of the MD5 block for each index pair. Omitted words are zero."""
        head_length = self.lengths[first] + 1
        tails = self.tails.ravel()
        # Starting the read inside a tail's leading zero padding shifts it to just after the head.
        shifted_tails = np.ndarray(
            len(tails) - self.width + 1, f"V{self.width}", tails, strides=1
        )
        message = self.heads.view("<u4").take(first, axis=0)
        message |= (
            shifted_tails[(2 * second + 1) * self.width - head_length]
            .view("<u4")
            .reshape(message.shape)
        )
        bit_length = 8 * (head_length + self.lengths[second]).astype(np.uint32)
        return dict(enumerate(message.T)) | {LENGTH_WORD_INDEX: bit_length}


def _md5_prefix(words: dict[int, np.ndarray]) -> np.ndarray:
    """Return the first 8 hex digits of each single-block message's MD5 digest as an integer."""
    a, b, c, d = (
        np.full(len(words[0]), value, np.uint32) for value in MD5_INITIAL_STATE
    )
    buffer = np.empty_like(a)
    for step, sine in enumerate(MD5_SINE_TABLE):
        match step // 16:
            case 0:
                np.bitwise_and(np.bitwise_xor(c, d, buffer), b, buffer)
                xor_operand, word_index = d, step
            case 1:
                np.bitwise_and(np.bitwise_xor(b, c, buffer), d, buffer)
                xor_operand, word_index = c, 5 * step + 1
            case 2:
                np.bitwise_xor(b, c, buffer)
                xor_operand, word_index = d, 3 * step + 5
            case _:
                np.bitwise_or(np.invert(d, buffer), b, buffer)
                xor_operand, word_index = c, 7 * step
        a += np.bitwise_xor(buffer, xor_operand, buffer)
        a += np.uint32(sine)
        if word_index % 16 in words:
            a += words[word_index % 16]
        rotation = MD5_ROTATIONS[step // 16][step % 4]
        np.right_shift(a, 32 - rotation, buffer)
        a <<= rotation
        a |= buffer
        a += b
        a, b, c, d = d, a, b, c
    return (b + np.uint32(MD5_INITIAL_STATE[0])).byteswap()
