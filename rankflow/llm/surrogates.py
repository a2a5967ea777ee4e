"""Pseudonymize PII with realistic, key-derived surrogates, using only DataFrame operations.

Email addresses, phone, card and national ID numbers, IPv4 addresses, credentials and person names are detected by
regex. Each is replaced with a value of the same kind, format and script; names keep their gender, and card numbers
pass the Luhn check. The following guarantees hold across the corpus:

- An entity always maps to the same surrogate, regardless of spacing or case. Within a document, a standalone given
  or family name is replaced consistently with the full name it belongs to.
- Distinct entities map to distinct surrogates, and no surrogate equals a detected real value. Given names are the
  exception: they are permuted within their list so that no name maps to itself.

Candidates that collide are regenerated. Only documents that contain an entity are shuffled.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import nested_literal, alias_columns
from rankflow.llm import entities
from rankflow.llm.expressions import let
from rankflow.operators.joins import anti_join, join_dimension, union_all
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.scratch import materialize

# After this many collisions, assume the format's value space is nearly full and lengthen candidates by one character.
ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64
NUMERIC_ENTITY_KINDS = ["phone", "card", "national_id"]
# Every entity contains a match for this pattern, which is much cheaper to evaluate than the full patterns.
PREFILTER_PATTERN = (
    rf"[\d@]|\p{{Lu}}\p{{L}}{{1,40}}+\.?[ -]\p{{Lu}}|{entities.SECRET_PREFIX}"
)


def replace_entities(
    docs: DataFrame,
    key: str,
    given_names: Mapping[str, str] = entities.GIVEN_NAMES,
    count_as: str | None = None,
) -> DataFrame:
    """Replace entities in ``text`` with surrogates. If set, ``count_as`` names a column for the replacement count.

    Anyone with access to ``key`` or the query plan can test guesses of the original values. Each input row produces
    one output row regardless of its ID, and all other columns pass through unchanged. Texts without entities,
    including null and empty texts, are left as is. Long texts are scanned in full.
    """
    person_pattern = entities.person_pattern(given_names)
    rows_df = repartition_if_small(docs.select(F.struct("*").alias("row")))
    text = F.col("row.text")
    has_entity = F.when(
        text.rlike(PREFILTER_PATTERN),
        text.rlike(entities.IDENTIFIER) | text.rlike(person_pattern),
    ).otherwise(False)
    split_df = materialize(
        _split_at_entities(rows_df.filter(has_entity), person_pattern), "entities"
    )

    mentions_df = _extract_mentions(split_df)
    surrogates_df = _assign_surrogates(
        mentions_df.select("kind", "value").filter("kind IS NOT NULL").distinct(),
        key,
        given_names,
    )
    replaced_df = union_all(
        join_dimension(
            mentions_df, surrogates_df, ["kind", "value"], "inner"
        ).withColumn("span", _match_span_format()),
        mentions_df.filter("kind IS NULL"),
    )
    spans_df = replaced_df.groupBy("serial").agg(
        F.sort_array(F.collect_list(F.struct("position", "span")))["span"].alias(
            "spans"
        ),
        F.count("kind").alias("replacements"),
    )
    new_row = F.col("row").withField("text", _interleave(F.col("gaps"), F.col("spans")))
    rewritten_df = (
        split_df.drop("spans")
        .join(spans_df, "serial")
        .select(new_row.alias("row"), "replacements")
    )
    combined_df = union_all(
        rewritten_df, rows_df.filter(~has_entity).withColumn("replacements", F.lit(0))
    )
    row = (
        F.col("row").withField(count_as, F.col("replacements"))
        if count_as
        else F.col("row")
    )
    return combined_df.select(row.alias("row")).select("row.*")


def _split_at_entities(rows_df: DataFrame, person_pattern: str) -> DataFrame:
    """Split texts into ``spans`` and surrounding ``gaps``. In texts with a person name, capitalised words are spans too."""
    text = F.col("row.text")
    full_names = F.regexp_extract_all(text, F.lit(person_pattern), 1)
    name_parts = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(F.lower(name), "[ -]")))
    )

    def split_on(pattern: str) -> Column:
        return F.struct(
            *alias_columns(
                spans=F.regexp_extract_all(text, F.lit(pattern), 0),
                gaps=F.split(text, pattern),
            )
        )

    split_with_words = split_on(f"{entities.IDENTIFIER}|{entities.CAPITALISED_WORD}")
    return rows_df.withColumn("names", name_parts).select(
        F.monotonically_increasing_id().alias("serial"),
        F.col("row").withField("text", F.lit("")).alias("row"),
        "names",
        F.inline(
            F.array(
                F.when(F.size("names") > 0, split_with_words).otherwise(
                    split_on(entities.IDENTIFIER)
                )
            )
        ),
    )


def _extract_mentions(split_df: DataFrame) -> DataFrame:
    """Return one row per span with its entity ``kind`` (null for non-entities) and normalized ``value``."""
    span = F.col("span")
    kind_matches = [
        F.when(span.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in entities.IDENTIFIERS.items()
    ]
    kind = F.coalesce(
        *kind_matches, F.when(F.array_contains("names", F.lower(span)), "name")
    )
    value = (
        F.when(F.col("kind").isin(NUMERIC_ENTITY_KINDS), _significant_digits(span))
        .when(F.col("kind").isin("email", "name"), F.lower(span))
        .otherwise(span)
    )
    spans_df = split_df.select(
        "serial", "names", F.posexplode("spans").alias("position", "span")
    )
    return spans_df.withColumn("kind", kind).withColumn("value", value).drop("names")


def _assign_surrogates(
    values_df: DataFrame, key: str, given_names: Mapping[str, str]
) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``value``. When candidates collide, the smallest value wins."""
    name_map = nested_literal(
        _permute_given_names(given_names, key), "map<string, string>"
    )
    values_df = materialize(values_df, "values")
    is_given_name = (F.col("kind") == "name") & F.map_contains_key(
        name_map, F.col("value")
    )
    assigned_dfs = [
        values_df.filter(is_given_name).withColumn(
            "surrogate", name_map[F.col("value")]
        )
    ]
    pending_df = values_df.filter(~is_given_name)
    secret = hashlib.sha256(key.encode()).hexdigest()
    for attempt in range(MAX_ATTEMPTS):
        reserved_df = union_all(
            values_df.withColumn("surrogate", F.col("value")), *assigned_dfs
        )
        candidates_df = materialize(
            pending_df.withColumn("surrogate", _generate_candidate(secret, attempt)),
            "proposals",
        )
        available_df = anti_join(
            candidates_df.filter(~F.map_contains_key(name_map, F.col("surrogate"))),
            reserved_df,
            ["kind", "surrogate"],
        )
        assigned_dfs.append(
            materialize(
                available_df.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                ),
                "surrogates",
            )
        )
        pending_df = candidates_df.drop("surrogate").join(
            assigned_dfs[-1], ["kind", "value"], "left_anti"
        )
        if assigned_dfs[-1].count() == candidates_df.count():
            return union_all(*assigned_dfs)
    raise RuntimeError(
        f"Some entities had no free surrogate after {MAX_ATTEMPTS} attempts"
    )


def _permute_given_names(given_names: Mapping[str, str], key: str) -> dict[str, str]:
    """Sort each name list by HMAC and map every name to the next one, wrapping around."""
    name_map = {}
    for names in given_names.values():
        sorted_names = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        name_map.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return name_map


def _generate_candidate(secret: str, attempt: int) -> Column:
    """Generate a key-derived candidate surrogate with the same kind and format as ``value``."""
    value = F.col("value")
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def keyed_hash(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(secret), *parts), 256)

    def candidate_for_kind(seed: Column) -> Column:
        def substitute(
            text: Column, alphabets: Mapping[str, str] = entities.ALPHABETS
        ) -> Column:
            return _substitute_characters(
                F.concat(
                    text, F.left(F.repeat(text, extra_length), F.lit(extra_length))
                ),
                seed,
                alphabets,
            )

        def strip_prefix(prefix: Column) -> Column:
            return F.substr(value, F.length(prefix) + 1)

        # Email addresses that share a host also share a surrogate host.
        host = F.regexp_extract(value, r"@(.*)\.", 1)
        new_host = let(
            keyed_hash(host),
            lambda host_seed: _substitute_characters(
                host, host_seed, entities.ALPHABETS
            ),
        )
        issuer_prefix = F.regexp_extract(value, f"^({entities.SECRET_PREFIX})", 1)
        tld = F.substring_index(value, ".", -1)
        first_char = F.left(value, F.lit(1))
        candidates = {
            "email": F.format_string(
                "%s@%s.%s", substitute(F.substring_index(value, "@", 1)), new_host, tld
            ),
            "ip": _surrogate_ipv4(value, seed, any_width=extra_length > 0),
            "national_id": substitute(value),
            "card": let(
                F.concat(first_char, substitute(F.substr(value, F.lit(3)))),
                _with_check_digit,
            ),
            "phone": F.concat(
                _seeded_int(seed, F.lit(-1), 2, 9).cast("string"),
                substitute(strip_prefix(first_char)),
            ),
            "secret": F.when(
                issuer_prefix == "",
                substitute(value, {"[0-9]": "0123456789", "[a-f]": "abcdef"}),
            ).otherwise(
                F.concat(issuer_prefix, substitute(strip_prefix(issuer_prefix)))
            ),
            "name": F.concat(
                substitute(F.regexp_replace(value, entities.GENDERED_ENDING, "")),
                F.regexp_extract(value, entities.GENDERED_ENDING, 0),
            ),
        }
        return F.coalesce(
            *[
                F.when(F.col("kind") == kind, candidate)
                for kind, candidate in candidates.items()
            ]
        )

    return let(
        keyed_hash(F.col("kind"), value, F.lit(str(attempt))), candidate_for_kind
    )


def _seeded_int(
    seed: Column, position: Column, low: Column | int, high: Column | int
) -> Column:
    return (F.pmod(F.xxhash64(seed, position), F.lit(high - low + 1)) + low).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _substitute_characters(
    text: Column, seed: Column, alphabets: Mapping[str, str]
) -> Column:
    """Replace each character with a seed-derived one of the same class and case. Unmatched characters are kept."""

    def replace_char(character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        alphabet = F.coalesce(
            *[
                F.when(lowercase.rlike(char_class), letters)
                for char_class, letters in alphabets.items()
            ],
            lowercase,
        )
        return let(
            alphabet,
            lambda letters: letters.substr(
                _seeded_int(seed, position, 1, F.length(letters)), F.lit(1)
            ),
        )

    return _match_case(text, F.transform(_split_characters(text), replace_char))


def _surrogate_ipv4(value: Column, seed: Column, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``any_width`` is set."""

    def replace_octet(octet: Column, position: Column) -> Column:
        low, high = (
            F.element_at(F.lit(limits), F.length(octet))
            for limits in ([1, 10, 100], [9, 99, 223])
        )
        return (
            _seeded_int(seed, position, 1, 254)
            if any_width
            else _seeded_int(seed, position, low, high)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _with_check_digit(digits: Column) -> Column:
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda check_digit: F.concat(digits, check_digit.cast("string")),
    )
    return F.filter(candidates, lambda number: F.call_function("luhn_check", number))[0]


def _significant_digits(span: Column) -> Column:
    return F.regexp_replace(span, rf"^{entities.COUNTRY_CODE}|\D", "")


def _match_span_format() -> Column:
    """Format ``surrogate`` with the country code, separators and case of the original ``span``."""
    span = F.col("span")
    characters = _split_characters(F.col("surrogate"))
    country_code = F.regexp_extract(span, f"^{entities.COUNTRY_CODE}", 0)
    separators = F.split(F.substr(span, F.length(country_code) + 1), r"\d")
    return (
        F.when(
            F.col("kind").isin(NUMERIC_ENTITY_KINDS),
            F.concat(country_code, _interleave(separators, characters)),
        )
        .when(F.col("kind").isin("ip", "secret"), F.col("surrogate"))
        .when(span == F.upper(span), F.upper("surrogate"))
        .otherwise(_match_case(span, characters))
    )


def _match_case(template: Column, characters: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(_split_characters(template), characters, copy_case), ""
    )


def _interleave(gaps: Column, spans: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, spans, lambda gap, span: F.concat_ws("", gap, span)), ""
    )
