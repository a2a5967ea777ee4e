"""Tokenisation, stemming and word matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions import stemming
from rankflow.functions.columns import ColumnOrName

REMEMBERED_STEMS = 200_000
# Limit the slice size: stemming uses about ten times the text's size in memory, and workers retain their peak allocation.
BYTES_AT_ONCE = 2**19
# Non-ASCII characters with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Pickle the stemming module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stemming)


def split_words(text: ColumnOrName) -> Column:
    """Split text on Unicode whitespace, leaving punctuation attached. Return an empty array for null input."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\S+"), 0)


def stem_words(text: ColumnOrName) -> Column:
    """Lowercase and stem text, returning a struct of ``stemmed`` (stems joined by single spaces) and ``word_count``.

    Tokenisation matches :func:`split_words`, and no shuffle is needed. Each Arrow batch slice is dictionary-encoded
    and stems are cached, so Python stems a word once per task rather than once per occurrence. Columns that are
    stemmed together share one Python worker.
    """
    stem_cache = {}

    def stem_and_cache(word: str) -> str:
        if len(stem_cache) >= REMEMBERED_STEMS:
            stem_cache.clear()
        return stem_cache.setdefault(word, stemming.stem(word.lower()))

    def stem_slice(texts: pa.Array) -> pa.Array:
        normalised = pc.ascii_trim_whitespace(
            pc.replace_substring_regex(texts.fill_null(""), UNICODE_WHITESPACE, " ")
        )
        word_lists = pc.ascii_split_whitespace(normalised)
        words = word_lists.values.dictionary_encode()
        stems = pa.array(
            [
                stem_cache.get(word) or stem_and_cache(word)
                for word in words.dictionary.to_pylist()
            ],
            pa.string(),
        )
        stemmed = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, stems.take(words.indices)), " "
        )
        word_count = pc.if_else(
            pc.equal(normalised, ""), 0, word_lists.value_lengths()
        ).cast(pa.int32())
        return pa.StructArray.from_arrays(
            [stemmed, word_count], ["stemmed", "word_count"]
        )

    @F.arrow_udf("struct<stemmed: string, word_count: int>")
    def stem_texts(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // BYTES_AT_ONCE)) + 1),
            len(texts),
        ]
        return pa.concat_arrays(
            [
                stem_slice(texts[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            ]
        )

    return stem_texts(text)


def count_matching_words(words: ColumnOrName, text: ColumnOrName) -> Column:
    """Count the words that occur as substrings of the text. Duplicates in ``words`` are counted separately."""
    return F.size(F.filter(words, lambda word: F.contains(text, word)))
