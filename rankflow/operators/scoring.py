"""Policies for scoring candidate ads from their click history.

Each policy is an expression over the counts added by :func:`with_click_counts`, so several policies
can be compared with a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, as_column
from rankflow.operators.joins import Keys, join_dimension
from rankflow.operators.rates import (
    AD_SMOOTHING,
    PAGE_SMOOTHING,
    click_counts,
    global_rate,
    smoothed_rate,
)
from rankflow.operators.shows import join_displays

PAGE_AD_KEYS = ["document_id", "ad_id"]


def with_click_counts(
    candidates: DataFrame, history: DataFrame, keys: Keys = "ad_id"
) -> DataFrame:
    """Add each candidate's ``show_count`` and ``click_count``; both are null if it was never shown."""
    return join_dimension(candidates, click_counts(history, keys), keys)


def rate_score(reg: float = AD_SMOOTHING) -> Column:
    """Return the smoothed CTR. Ads that were never clicked or never shown score 0."""
    return F.coalesce(smoothed_rate(reg), F.lit(0.0))


def prior_score(reg: float = AD_SMOOTHING) -> Column:
    """Return the smoothed CTR for clicked ads, ``-show_count`` for unclicked ads and null for unseen ads."""
    return F.when(F.col("click_count") > 0, smoothed_rate(reg)).otherwise(
        -F.col("show_count")
    )


def tiered_score(
    history: DataFrame, visited: ColumnOrName | None = None, reg: float = AD_SMOOTHING
) -> Column:
    """Return 1 if ``visited`` is true, else :func:`prior_score`, falling back to the global CTR for unseen ads."""
    base_score = F.coalesce(prior_score(reg), global_rate(history))
    return (
        base_score
        if visited is None
        else F.when(as_column(visited), 1.0).otherwise(base_score)
    )


def score_by_rate(
    candidates: DataFrame,
    history: DataFrame,
    keys: Keys = "ad_id",
    reg: float = AD_SMOOTHING,
) -> DataFrame:
    """Add ``score``, the smoothed CTR of the candidate's key."""
    return with_click_counts(candidates, history, keys).select(
        *candidates.columns, rate_score(reg).alias("score")
    )


def score_by_page(
    candidates: DataFrame,
    history: DataFrame,
    displays: DataFrame,
    reg: float = PAGE_SMOOTHING,
) -> DataFrame:
    """Add ``score``, the ad's smoothed CTR on the display's page, with no fallback to other pages."""
    page_candidates = join_displays(candidates, displays, "document_id")
    page_history = join_displays(history, displays, "document_id", how="inner")
    return score_by_rate(page_candidates, page_history, PAGE_AD_KEYS, reg).drop(
        "document_id"
    )


def score_tiered(
    candidates: DataFrame,
    history: DataFrame,
    visited: ColumnOrName | None = None,
    reg: float = AD_SMOOTHING,
) -> DataFrame:
    """Add ``score`` using :func:`tiered_score`."""
    score = tiered_score(history, visited, reg).alias("score")
    return with_click_counts(candidates, history).select(*candidates.columns, score)
