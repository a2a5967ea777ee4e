"""Tests for column expressions against hand-computed expected values."""

import math
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from rankflow.functions import codes, geo, hashing, maths, text, times
from rankflow.functions.stemming import stem
from tests.support import md5


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        result = column_fn("x")
        columns = list(result.values()) if isinstance(result, dict) else [result]
        rows = (
            spark.createDataFrame([(value,) for value in values], f"x {data_type}")
            .select(columns)
            .collect()
        )
        return [tuple(row) if len(row) > 1 else row[0] for row in rows]

    return evaluate


def slot(token, bits=20):
    return int(md5(token)[:8], 16) % 2**bits


def test_geo_is_padded_or_truncated_to_three_levels(apply):
    assert apply(geo.geo_parts, ["US>CA>807", "US>CA", "US", None, "a>b>c>d"]) == [
        ("US", "CA", "807"),
        ("US", "CA", ""),
        ("US", "", ""),
        ("", "", ""),
        ("a", "b", "c"),
    ]
    assert apply(geo.country_code, ["US>CA", "U", "", None]) == ["US", "U", "", None]


def test_log_timestamps_roll_over_at_utc_hour_and_date_boundaries(apply):
    first_hour_epoch_s = 1465873200
    hours = apply(lambda x: F.unix_seconds(times.log_hour(x)), [0, 1, 2], "bigint")
    assert hours == [first_hour_epoch_s, first_hour_epoch_s, first_hour_epoch_s + 3600]
    midnight_ms = 20 * times.HOUR_MS + 2
    assert apply(times.log_date, [midnight_ms - 1, midnight_ms], "bigint") == [
        date(2016, 6, 14),
        date(2016, 6, 15),
    ]


def test_weekend_is_saturday_and_sunday(apply):
    parts = apply(
        times.calendar_parts, [date(2024, 3, day) for day in (1, 2, 3, 4)], "date"
    )
    assert parts == [(2024, 3, 1, 0), (2024, 3, 2, 1), (2024, 3, 3, 1), (2024, 3, 4, 0)]


def test_numeric_strings_are_parsed_strictly(apply):
    assert apply(
        codes.category_code, ["type 7", "group 17304", None, "type 7\n", "7"]
    ) == [7, 17304, 0, 0, 0]
    assert apply(codes.platform_number, ["2", "\\N", " 2", "+2", "1234567890"]) == [
        2,
        None,
        None,
        None,
        None,
    ]
    assert apply(codes.whole_number, ["-5", str(2**63 - 1), str(2**63), "1.0"]) == [
        -5,
        2**63 - 1,
        None,
        None,
    ]


def test_id_list_round_trip_preserves_valid_ids(apply):
    repacked = apply(
        lambda x: codes.pack_ids(codes.unpack_ids(x)),
        ["3 1 3", " 3\t 1 ", "", "x 2 1.5 3y"],
    )
    assert repacked == ["3 1 3", "3 1", "", "2"]


def test_composite_key_propagates_nulls(apply):
    assert apply(lambda x: hashing.composite_key(x, F.lit(5)), ["u", None]) == [
        "u_5",
        None,
    ]


def test_hashing_skips_null_and_empty_values(apply):
    assert apply(lambda x: hashing.hash_values({"geo": x}, 16), ["é", "", None]) == [
        [slot("geo_é", 16)],
        [],
        [],
    ]
    hashed_lists = apply(
        lambda x: hashing.hash_list("topic", x), [[4, 4], None], "array<bigint>"
    )
    assert hashed_lists == [[slot("topic_4")] * 2, []]


def test_cross_slots_hashes_all_pairwise_combinations(apply):
    crosses = apply(hashing.cross_slots, [[1, 1, 5], [9], []], "array<int>")
    assert crosses == [sorted(map(slot, ["1_1", "1_5", "1_5"])), [], []]


def test_sigmoid_and_log_loss_are_bounded(apply):
    low, middle, high = apply(maths.sigmoid, [-1e9, 0.0, 1e9], "double")
    assert 0 < low < middle == 0.5 < high < 1
    assert apply(
        lambda x: maths.log_loss(x, F.lit(1)), [0.0, 0.5], "double"
    ) == pytest.approx([32.236191, math.log(2)])


def test_words_are_split_on_unicode_whitespace(apply):
    assert apply(text.split_words, ["a,\N{NO-BREAK SPACE}b\r\n c ", " ", None]) == [
        ["a,", "b", "c"],
        [],
        [],
    ]


def test_word_match_count_includes_substrings_and_duplicates(apply):
    match_counts = apply(
        lambda x: text.count_matching_words(
            text.split_words(x), F.lit("angle bracket")
        ),
        ["an an bolt", ".*", ""],
    )
    assert match_counts == [2, 0, 0]


def test_stemming_preserves_word_order_without_truncation(apply):
    texts = ["Fittings  BATTERIES bolts, skies", None, "", "running " * 30_000 + "cats"]
    expected = [
        ("fit batteri bolts, sky", 4),
        ("", 0),
        ("", 0),
        ("run " * 30_000 + "cat", 30_001),
    ]
    assert apply(text.stem_words, texts) == expected


def test_stemming_matches_spark_tokenization_and_lowercasing(apply):
    characters = [
        chr(code) for code in range(0x3001) if unicodedata.category(chr(code)) != "Cn"
    ]
    texts = [f"{character}1{character}2{character}" for character in characters] + [
        "ΟΔΟΣ İ"
    ]
    tokenized_texts = apply(lambda x: text.split_words(F.lower(x)), texts)
    assert apply(text.stem_words, texts) == [
        (" ".join(map(stem, words)), len(words)) for words in tokenized_texts
    ]
