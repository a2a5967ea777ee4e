"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Encoding starts from single characters and keeps a priority queue of candidate merges of adjacent symbols. The highest
scoring merge is applied first, with ties going to the leftmost. A candidate is skipped if a hash of the seed, document
id, position and merged piece falls below the dropout rate. Different seeds therefore give different segmentations,
while task retries are deterministic. Texts are not normalised, and the ids always decode to the exact input.
"""

from __future__ import annotations

import heapq
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    mix64,
    run_offsets,
)
from rankflow.llm.tasks import Batches, chunk_batches, select_id_and_text, map_batches
from rankflow.operators.partitioning import repartition_if_small

CHUNK_BYTES = 2**20
# Character runs up to this length are merged in vectorised batches, longer ones individually with a heap.
MAX_SHORT_RUN_LENGTH = 48

# A queue entry packs the merge's rank, offset in the run and piece id into one integer that sorts in that order.
ID_BITS, OFFSET_BITS = 24, 8
ID_MASK = 2**ID_BITS - 1
OFFSET_MASK = 2**OFFSET_BITS - 1
NO_MERGE = 2**63 - 1
UNKNOWN, ABSORBED = -1, -2


def encode_documents(
    docs: DataFrame,
    model_path: str,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode texts with a SentencePiece BPE model with byte fallback, returning ``doc_id`` and token ``ids``.

    Without dropout, the ids match the model's own. ``verify`` adds ``lossless``: whether the ids decode to the text.
    Null or empty texts yield no ids, and long texts are not truncated. Each input row produces one output row, and
    rows with the same id (including null) and text get the same token ids. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must lie between 0 and 1")

    def encode(batches: Batches) -> Batches:
        vocab = load_pieces(model_path)
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            ids = Segmentation(
                vocab, chunk["text"].to_pylist(), chunk["key"].to_numpy(), dropout
            ).ids()
            checks = (
                {"lossless": pc.equal(vocab.decode(ids), chunk["text"])}
                if verify
                else {}
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **checks})

    keyed_docs = repartition_if_small(select_id_and_text(docs)).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    return map_batches(
        keyed_docs,
        encode,
        "doc_id long, ids array<int>" + ", lossless boolean" * verify,
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null lists and null, control or out-of-vocabulary ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": load_pieces(model_path).decode(batch["ids"]),
                }
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode,
        "doc_id long, text string",
    )


class PieceVocabulary:
    """Vocabulary lookup tables. The word boundary marker maps to a space, so a literal U+2581 uses byte fallback."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so its ids cannot spell every text"
            )
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        ids = {model.id_to_piece(i).replace("▁", " "): i for i in normal_ids}

        id_to_bytes = {i: piece.encode() for piece, i in ids.items()}
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(model) + 1)], pa.large_binary()
        )
        self.lengths = np.ones(len(model), np.int64)
        self.lengths[list(ids.values())] = [len(piece) for piece in ids]

        # Characters are indexed from 1; 0 is reserved for out-of-vocabulary characters.
        char_index = {
            piece: index
            for index, piece in enumerate((p for p in ids if len(p) == 1), start=1)
        }
        self.letter_of = np.zeros(0x110000, np.int32)
        self.letter_of[[ord(char) for char in char_index]] = list(char_index.values())
        self.letter_ids = np.array(
            [UNKNOWN, *(ids[char] for char in char_index)], np.int32
        )
        self.adjoin = np.zeros((len(char_index) + 1, len(char_index) + 1), bool)
        for a, b in {
            pair
            for piece in ids
            for pair in pairwise(piece)
            if set(pair) <= char_index.keys()
        }:
            self.adjoin[char_index[a], char_index[b]] = True

        ranks = np.unique(
            [-model.get_score(i) for i in range(len(model))], return_inverse=True
        )[1].tolist()
        merges = {
            ids[piece[:split]] << ID_BITS
            | ids[piece[split:]]: ranks[i] << ID_BITS + OFFSET_BITS
            | i
            for piece, i in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(list(merges))
        self.entries = np.array([*merges.values(), NO_MERGE])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        empty_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        offsets = ids.offsets.to_numpy()
        data, byte_offsets = byte_view(
            self.spellings.take(np.minimum(flat_ids.view(np.uint32), empty_id))
        )
        raw_texts = to_binary_array(
            data, byte_offsets[offsets - offsets[0]]
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in raw_texts
            ],
            pa.string(),
        )


@cache
def load_pieces(path: str) -> PieceVocabulary:
    """Load the vocabulary of a model file, cached per process."""
    return PieceVocabulary(path)


class Segmentation:
    """BPE state for concatenated texts, with one array position per character. A symbol is stored at its start.

    A merge cannot join two characters that are never adjacent in a piece. The *runs* between such boundaries, mostly
    words, therefore have independent merge queues, and each step can be vectorised across runs of the same length.
    """

    def __init__(
        self, vocab: PieceVocabulary, texts: list[str], keys: np.ndarray, dropout: float
    ) -> None:
        texts = [text and vocab.prefix + text for text in texts]
        self.pieces = vocab
        self.threshold = np.uint64(dropout * 2**32)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self.characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        char_indices = vocab.letter_of[self.characters]
        self.symbols = vocab.letter_ids[char_indices]
        self.first_cell = np.arange(len(char_indices))
        # Each character's key combines its document's key and its offset there, so it is independent of batching.
        self.keys = np.repeat(
            keys - (self.bounds[:-1] << ID_BITS), np.diff(self.bounds)
        ) + (self.first_cell << ID_BITS)
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~vocab.adjoin[char_indices[:-1], char_indices[1:]]
        is_boundary[self.bounds] = True
        self.runs = np.flatnonzero(is_boundary)

    def ids(self) -> pa.ListArray:
        """Apply the merges and return each text's token ids. Out-of-vocabulary characters use byte fallback."""
        sizes = np.diff(self.runs)
        buckets = np.minimum(sizes, MAX_SHORT_RUN_LENGTH + 1).astype(np.uint8)
        order = np.argsort(buckets, kind="stable")
        for start, end in pairwise(run_offsets(buckets[order])):
            bucket_runs = order[start:end]
            if sizes[bucket_runs[0]] <= MAX_SHORT_RUN_LENGTH:
                self._merge_together(self.runs[bucket_runs], sizes[bucket_runs[0]])
            else:
                for run in bucket_runs:
                    self._merge_alone(self.runs[run], self.runs[run + 1])

        positions = np.flatnonzero(self.symbols != ABSORBED)
        ids = self.symbols[positions]
        widths = np.ones(len(positions), np.int64)
        if (is_unknown := ids == UNKNOWN).any():
            characters = self.characters[positions[is_unknown]]
            widths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], characters, "right"
            )
            utf8_bytes = np.frombuffer(
                characters.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(ids, widths)
            ids[ids == UNKNOWN] = self.pieces.byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(positions, self.bounds)].astype(
                np.int32
            ),
            ids,
        )

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return queue entries for adjacent symbols, or ``NO_MERGE`` where they form no piece or dropout applies."""
        pair = self.symbols[left].astype(np.int64) << ID_BITS | self.symbols[right]
        entries = self.pieces.entries[self.pieces.pairs.get_indexer(pair)]
        hashes = mix64(
            (self.keys[left] + (entries & ID_MASK)).view(np.uint64)
        ) >> np.uint64(32)
        return np.where(hashes < self.threshold, NO_MERGE, entries)

    def _apply(
        self, left: np.ndarray, merged_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols with their right neighbours; return the positions of those neighbours and the next symbols."""
        right = left + self.pieces.lengths[self.symbols[left]]
        next_pos = left + self.pieces.lengths[merged_ids]
        self.symbols[left], self.symbols[right], self.first_cell[next_pos - 1] = (
            merged_ids,
            ABSORBED,
            left,
        )
        return right, next_pos

    def _merge_together(self, starts: np.ndarray, size: int) -> None:
        """Merge equal-length runs in one vectorised batch. ``queue[i, j]`` is the entry at offset i of run j."""
        offsets = np.arange(size - 1)[:, None]
        positions = (starts + offsets).ravel()
        queue = np.full((size, len(starts)), NO_MERGE)
        queue[:-1] = (
            self._candidates(positions, positions + 1).reshape(size - 1, len(starts))
            | offsets << ID_BITS
        )
        while (runs := np.flatnonzero((best := queue.min(axis=0)) != NO_MERGE)).size:
            best, start = best[runs], starts[runs]
            if 2 * len(runs) < len(starts):
                queue = queue.take(runs, axis=1)
                starts = start
                runs = np.arange(len(runs))
            offset = best >> ID_BITS & OFFSET_MASK
            left = start + offset
            right, next_pos = self._apply(left, best & ID_MASK)
            queue[offset, runs] = queue[right - start, runs] = NO_MERGE
            inner = np.flatnonzero(next_pos - start < size)
            queue[offset[inner], runs[inner]] = (
                self._candidates(left[inner], next_pos[inner])
                | offset[inner] << ID_BITS
            )
            inner = np.flatnonzero(offset)
            prev_pos = self.first_cell[left[inner] - 1]
            offset = prev_pos - start[inner]
            queue[offset, runs[inner]] = (
                self._candidates(prev_pos, left[inner]) | offset << ID_BITS
            )

    def _merge_alone(self, start: int, end: int) -> None:
        """Merge one long run using a heap, skipping stale entries whose symbols have since changed."""
        queue, symbols = [], self.symbols

        def push_candidates(positions: np.ndarray) -> None:
            entries = self._candidates(positions[:-1], positions[1:]).tolist()
            for entry, (left, right) in zip(entries, pairwise(positions.tolist())):
                if entry != NO_MERGE:
                    rank = entry >> ID_BITS + OFFSET_BITS
                    heapq.heappush(
                        queue,
                        (
                            rank,
                            left,
                            right,
                            symbols[left],
                            symbols[right],
                            entry & ID_MASK,
                        ),
                    )

        push_candidates(np.arange(start, end))
        while queue:
            _, left, right, left_id, right_id, merged_id = heapq.heappop(queue)
            if symbols[left] == left_id and symbols[right] == right_id:
                _, next_pos = self._apply(left, merged_id)
                push_candidates(
                    np.array([self.first_cell[left - 1], left, next_pos])[
                        [left > start, True, next_pos < end]
                    ]
                )
