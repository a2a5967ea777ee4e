"""Tests for quality counts against plain Python, and robust estimation with injected outliers. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from rankflow.llm.quality_rules import (
    COUNT_COLUMNS,
    filter_documents,
    evaluate_documents,
)
from rankflow.llm.robust_covariance import chi_square_quantile, fit_estimates
from rankflow.operators import joins
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
)
from tests.support import collect_sorted_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def generate_text_with_pipes(seed):
    return generate_prose(seed).replace(" ", "| ")


def test_quality_counts_on_edge_case_rows(spark):
    passage = " ".join(f"w{n}" for n in range(15))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "l\nl\n \n \nl\r\nl",
        generate_prose(0, 40_000),
    ]
    texts += [f"{passage} {' '.join(map(str, range(n)))} {passage}" for n in (29, 30)]
    records = [(n, text, None, None, None) for n, text in enumerate(texts)]
    evaluated = evaluate_documents(table(spark, records, DOCUMENTS_SCHEMA))
    expected = [
        (n, *expected_quality_counts(text), not expected_quality_counts(text)[-1])
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        )
        == expected
    )


def test_estimates_are_robust_to_20_percent_outliers(spark, many_partitions):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4_000)
    points = np.vstack([inliers, rng.normal([9, -6], 0.3, (1_000, 2))])
    records = [
        (cohort, *map(float, point * scale))
        for cohort, scale in (("a", 1), ("b", 3))
        for point in points
    ]
    df = table(spark, records, "cohort string, u double, v double").selectExpr(
        "cohort", "u AS x0", "v AS x1"
    )
    estimates = fit_estimates(df, [0.01, 0.01])
    for estimate, scale in zip(estimates.orderBy("cohort").collect(), (1, 3)):
        cholesky_factor = (
            np.array([[estimate.root0_0, 0], [estimate.root1_0, estimate.root1_1]])
            / scale
        )
        assert [estimate.mean0 / scale, estimate.mean1 / scale] == pytest.approx(
            inliers.mean(axis=0), abs=0.05
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            np.cov(inliers.T), abs=0.12
        )


def test_outlier_detection_depends_on_source_but_not_duplicates(spark):
    inliers = [
        (generate_prose(seed, 60 + 7 * seed), "en", "web") for seed in range(60)
    ] + [(generate_prose(99, 20_000), "en", "web")]
    inliers += [(generate_text_with_pipes(seed), "en", "tables") for seed in range(30)]
    inliers += [
        (generate_prose(seed), "de", f"small {seed % 6}") for seed in range(30)
    ] + [(generate_text_with_pipes(0), "fr", None)]
    outliers = [(generate_text_with_pipes(100), "en", "web")] * 200 + [
        (generate_prose(101).upper(), "en", "web"),
        (generate_text_with_pipes(102), "de", "small 1"),
    ]
    docs = table(
        spark,
        [(n % 50 or None, *row, 0) for n, row in enumerate(inliers + outliers)],
        DOCUMENTS_SCHEMA,
    )
    filtered = filter_documents(docs)
    assert filtered.columns == docs.columns
    assert Counter(
        map(tuple, filtered.select("text", "lang", "source").collect())
    ) == Counter(inliers)


def test_filter_avoids_text_shuffle_and_matches_non_broadcast_result(
    spark, many_partitions, monkeypatch
):
    docs = documents(
        spark,
        [
            *(generate_prose(seed, 60 + 7 * seed) for seed in range(40)),
            generate_text_with_pipes(100),
            None,
        ],
    )
    filtered = filter_documents(docs)
    assert (
        "Exchange hashpartitioning"
        not in filtered._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert (
        collect_sorted_rows(filter_documents(docs))
        == collect_sorted_rows(filtered)
        == collect_sorted_rows(docs.filter("doc_id < 40"))
    )


def test_chi_square_quantile_approximates_tabulated_value():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0
