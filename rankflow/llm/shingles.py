"""Exact and hashed word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. Its shingles are the distinct n-grams of ``width`` words. A
shorter text has a single shingle containing all its words, and a text with no words has none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankflow.llm.arrays import TokenizedTexts, mix64, run_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SKETCH_WORDS = 32


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of shingles in a UTF-8 text."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order."""
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = tokenized.hashes()
    window_hashes = _rolling_hashes(word_hashes, width)
    hash_sets = []
    for start, end in pairwise(tokenized.bounds.tolist()):
        if end - start < width:
            hash_sets.append(_rolling_hashes(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            hash_sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
    return hash_sets


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * SKETCH_WORDS
    return np.packbits(
        np.bincount((hashes % np.uint64(num_bits)).view(np.int64), minlength=num_bits)
        % 2
    ).view(np.int64)


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    rolling = hashes
    for shift in range(1, width):
        rolling = rolling[:-1] * HASH_MULTIPLIER + hashes[shift:]
    return mix64(rolling)
