"""Encode texts as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rankflow.llm.arrays import to_binary_array, to_bytes_list, byte_view

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 64
LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7])+")
# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class TextEncoder:
    """Tokenizer wrapper that caches encodings per word while producing the same IDs as encoding the full text.

    Byte-level BPE never merges across the boundaries of its pre-tokenizer regex, which always splits between a
    printable character and whitespace, before a word's leading space and before its trailing punctuation. Texts
    are split only at these boundaries. With any other tokenizer type, texts are encoded without splitting. The
    cache holds about ``cache_size`` words, at roughly 150 bytes each.
    """

    def __init__(self, path: str, cache_size: int = WORD_CACHE_SIZE) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        self._cached_words = cache_size
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                re.fullmatch(r"<\|[A-Za-z_]+\|>", t.content)
                and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the per-text offsets."""
        data, text_offsets = byte_view(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self._by_words:
            split_mask[1:-2] = _safe_split_mask(data[:-2], data[1:-1], data[2:])
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_byte_offsets = byte_view(
            self._encode_words(to_bytes_list(words.dictionary)).take(words.indices)
        )
        token_offsets = (
            id_byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return np.insert(
            ids.view(ID_TYPE), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > self._cached_words:
            self._known = {
                word: ids for word in words if (ids := self._known.get(word))
            }
        get_cached = self._known.get
        return pa.array(
            [get_cached(word) or self._encode_word(word) for word in words],
            pa.large_binary(),
        )

    def _encode_word(self, word: bytes) -> bytes:
        if self._by_words and LATIN_WORD.fullmatch(word):
            # The pre-tokenizer would not split this word, so apply the BPE merges directly.
            ids = [
                token.id
                for token in self._merge(
                    charmap_decode(word, "strict", BYTE_ALPHABET)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed
        return packed


def _safe_split_mask(
    prev_bytes: np.ndarray, current_bytes: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    """Return a mask of bytes before which the pre-tokenizer is guaranteed to split, based on the adjacent bytes."""

    def is_letter(values: np.ndarray) -> np.ndarray:
        return (values | 32) - np.uint8(ord("a")) < 26

    # No UTF-8 whitespace character has a leading byte in 0xC3-0xDF or at or above 0xE4.
    word_follows = (
        is_letter(next_bytes)
        | ((next_bytes >= 0xC3) & (next_bytes < 0xE0))
        | (next_bytes >= 0xE4)
    )
    is_space = current_bytes == ord(" ")
    is_newline = current_bytes == ord("\n")
    prev_printable = (prev_bytes > 32) & (prev_bytes < 127)
    split_mask = ((is_space | is_newline) & prev_printable) | (is_space & word_follows)
    split_mask[1:] |= (is_newline & prev_printable & word_follows)[:-1]
    return split_mask | (
        is_letter(prev_bytes) & (current_bytes > 32) & (current_bytes < ord("A"))
    )
