"""Per-row text statistics computed with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_SIZE = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. Words are split on ASCII whitespace; null is treated as empty.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points.
    - ``n_symbols`` and ``n_capitals``: number of ``#*$%&|<>`` characters and of uppercase letters.
    - ``n_lines`` and ``n_dup_lines``: number of non-blank lines, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *alias_columns(
                **{name: value.cast("long") for name, value in counts.items()}
            )
        )

    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting packed (hash, position) integers, then verified by sorting the n-gram text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_SIZE)),
        ]

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_SIZE)
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start
    )
    candidates = _find_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            *alias_columns(words=F.concat_ws(" ", *ngram_at(start)), start=start)
        ),
    )
    duplicates = _find_duplicates(ngrams, lambda ngram: ngram["words"])
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (WINDOW_SIZE - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column, keys: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda _, i: (keys[i] == F.get(keys, i + 1))
            | (keys[i] == F.get(keys, i - 1)),
        )

    return let(
        F.sort_array(items),
        lambda sorted_items: let(
            F.transform(sorted_items, key),
            lambda keys: keep_duplicates(sorted_items, keys),
        ),
    )
