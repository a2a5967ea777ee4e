"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from rankflow.llm import jaccard, sieve
from rankflow.llm.components import connected_components
from rankflow.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rankflow.llm.jobs import group_near_duplicates
from rankflow.llm.segments import SimilarityConfig, band_starts
from rankflow.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sql_file


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity=SimilarityConfig()):
    sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, similarity.width))
    }
    for a, b in combinations(sets, 2):
        if 100 * min(len(sets[a]), len(sets[b])) >= similarity.percent * max(
            len(sets[a]), len(sets[b])
        ):
            intersection = len(sets[a] & sets[b])
            if 100 * intersection >= similarity.percent * (
                union := len(sets[a]) + len(sets[b]) - intersection
            ):
                yield a, b, intersection, union


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in nodes}


def expected_groups(texts):
    component_ids = find_connected_components(texts, brute_force_similar_pairs(texts))
    return [
        (doc_id, len(shingles(text, 5)), component_ids[doc_id])
        for doc_id, text in sorted(texts.items())
    ]


def generate_near_duplicates(seed, width=5):
    """Generate texts of varying length by mutating earlier ones, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (4, 8, 9, 13, 20, 30, 45, 65, 100, 150, 230, 700):
        variants = [generate_prose(rng.random(), size).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, size // (8 * width) + 1)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["one", "two", f"w{rng.random()}"]
                )
            length_delta = rng.randint(0, len(words) // 4)
            variants.append(
                rng.choice(
                    [
                        words[length_delta:],
                        words + generate_prose(rng.randrange(2), length_delta).split(),
                    ]
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(50, 1), SimilarityConfig(93, 2)]
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(sieve, "POSTINGS_PER_BUCKET", 9_000)
    texts = generate_near_duplicates(similarity.percent, similarity.width)
    pairs, members = find_similar_pairs(documents(spark, texts), similarity)
    texts_by_class = {class_id: texts[class_id] for _, _, class_id in members.collect()}
    assert len(texts_by_class) == len(
        {frozenset(shingles(text, similarity.width)) for text in texts}
    )
    assert (
        collect_sorted_rows(pairs)
        == list(brute_force_similar_pairs(texts_by_class, similarity))
        != []
    )


def test_groups_near_duplicates_and_edge_case_texts(spark, many_partitions):
    long_text = generate_prose(1, 60_000)
    texts = [
        *generate_near_duplicates(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Émile",
        "émile",
    ]
    texts += [long_text, long_text[30_000:], long_text[:99_000]]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == expected_groups(dict(enumerate(texts)))


def test_sample_document_groups_match_reference_sql(spark, medium_tables):
    expected = run_sql(sql_file(group_near_duplicates).read_text(), medium_tables)
    assert_same_rows(group_near_duplicates(spark, medium_tables).toArrow(), expected)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``verify`` call."""
    counts = []
    original_verify = jaccard._SimilarityJoin.verify

    def verify_spy(join, candidates):
        counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verify", verify_spy)
    return counts


def test_prunes_candidates_between_large_group_and_near_misses(spark, verified):
    def make_variant(replacements):
        return " ".join(
            replacements.get(position, f"w{position}") for position in range(150)
        )

    # Each near miss shares one of its four edits with another, so it cannot be pruned on its unique shingles alone.
    members = [make_variant({5 + n % 140: f"m{n}"}) for n in range(400)]
    near_misses = [
        make_variant({20: f"s{n // 2}", 50: f"a{n}", 80: f"b{n}", 110: f"c{n}"})
        for n in range(100)
    ]
    texts = members + near_misses
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == expected_groups(dict(enumerate(texts)))
    pivot_count, cross_component_count = verified
    assert pivot_count < len(members) * len(
        near_misses
    ) / 4 and cross_component_count < len(near_misses)


def test_large_groups_and_shared_passages_avoid_quadratic_comparisons(spark, verified):
    texts = [f"{generate_prose(0)} copy {n}" for n in range(1_500)] + [
        f"{generate_prose(1)} {generate_prose(n, 24)}" for n in range(2, 1_502)
    ]
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert [component for _, _, component in collect_sorted_rows(groups)] == [
        0
    ] * 1_500 + list(range(1_500, 3_000))
    assert sum(verified) < 3 * len(texts)


def test_near_miss_pair_is_verified_once_despite_edge_case_rows(spark, verified):
    def make_text(*passages):
        return " ".join(
            f"{prefix}{position}"
            for prefix, length in passages
            for position in range(length)
        )

    # The first two texts are too long for a sketch to distinguish; the third contains the passages where they differ.
    texts = [
        make_text(("c", 15_000), ("a", 1_900)),
        make_text(("c", 15_000), ("b", 1_900)),
        make_text(("a", 1_900), ("b", 1_900)),
    ]
    docs = documents(
        spark, [*texts, None, "", texts[0], texts[1]], [0, 1, 2, 3, 4, 0, None]
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == expected_groups(
        dict(enumerate([*texts, None, ""]))
    )
    assert verified == [1, 0]


def test_candidate_self_join_reuses_shuffle_exchange(spark, many_partitions, capsys):
    join = jaccard._SimilarityJoin(
        documents(spark, [f"{generate_prose(0)} copy {n}" for n in range(4)]),
        SimilarityConfig(),
    )
    candidates = join.candidates_across(
        spark.createDataFrame([], "node long, component long")
    )
    assert candidates.collect()
    candidates.explain()
    assert re.search(
        r"ReusedExchange \[list#\w+, reads#\w+, component#", capsys.readouterr().out
    )


@pytest.mark.parametrize("broadcast_keys", [joins.MAX_BROADCAST_KEYS, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    text = generate_prose(5)
    docs = documents(
        spark,
        [text, text, f"{text} more", "other", None, None, text],
        [3, 3, 7, 4, 5, 6, None],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "id")) == [
        (doc_id, "extra") for doc_id in (None, 3, 4, 5, 6)
    ]


@pytest.mark.parametrize("percent", [1, 30, 50, 80, 99, 100])
def test_two_units_per_segment_cover_largest_set_in_band(percent):
    for band, next_start in enumerate(band_starts()[1:]):
        assert (
            2 * SimilarityConfig(percent).segments(band)
            > (next_start - 1) * (100 - percent) // percent
        )


def test_connected_components_on_long_chain_and_star(spark, many_partitions):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (5_001, 5_000),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
