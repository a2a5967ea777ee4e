"""Click counts and click-through rates (CTR).

A ``history`` DataFrame holds either raw shows with a ``clicked`` column or pre-aggregated ``show_count`` and
``click_count`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.operators.joins import Keys

AD_SMOOTHING = 10
PAGE_SMOOTHING = 1


def click_counts(history: DataFrame, keys: Keys = "ad_id") -> DataFrame:
    """Compute ``show_count`` and ``click_count`` per key, including duplicate rows."""
    if "clicked" not in history.columns:
        return history.groupBy(keys).agg(*sum_click_counts())
    return history.groupBy(keys).agg(
        *alias_columns(show_count=F.count("*"), click_count=F.count_if(is_click()))
    )


def is_click() -> Column:
    """Return a predicate that is true for clicked shows."""
    return F.col("clicked") == 1


def sum_click_counts() -> list[Column]:
    """Return aggregate expressions that sum the output of :func:`click_counts`."""
    return alias_columns(
        show_count=F.sum("show_count"), click_count=F.sum("click_count")
    )


def smoothed_rate(reg: float = AD_SMOOTHING) -> Column:
    """Return ``click_count / (show_count + reg)``, which shrinks the CTR of rarely shown keys towards zero."""
    return F.col("click_count") / (F.col("show_count") + reg)


def click_rates(
    history: DataFrame, keys: Keys = "ad_id", reg: float = AD_SMOOTHING
) -> DataFrame:
    """Compute the show count, click count and smoothed ``rate`` per key."""
    return click_counts(history, keys).withColumn("rate", smoothed_rate(reg))


def global_rate(history: DataFrame) -> Column:
    """Return the global CTR as a scalar subquery, or 0 if the history is empty."""
    rate = F.coalesce(F.try_divide("click_count", "show_count"), F.lit(0.0))
    return click_counts(history, []).select(rate).scalar()
