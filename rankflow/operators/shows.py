"""Join shows to the display and ad dimensions. A show is an impression: one ad in one display."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankflow.functions.columns import ColumnOrName, alias_columns
from rankflow.operators.joins import join_dimension

SHOW_KEYS = ["display_id", "ad_id"]


def join_displays(
    shows: DataFrame,
    displays: DataFrame,
    *columns: str,
    how: str = "left",
    **derived_columns: ColumnOrName,
) -> DataFrame:
    """Add display columns or expressions derived from them. Displays are deduplicated to avoid join fan-out."""
    display_dim = displays.select(
        "display_id", *columns, *alias_columns(**derived_columns)
    ).distinct()
    return join_dimension(shows, display_dim, "display_id", how)


def join_ads(
    shows: DataFrame, ads: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add ad columns. The ad's ``document_id`` is renamed to ``landing_id`` to distinguish it from the display's."""
    ad_dim = ads.withColumnRenamed("document_id", "landing_id")
    return join_dimension(shows, ad_dim.select("ad_id", *columns), "ad_id", how)


def enrich_shows(
    shows: DataFrame, displays: DataFrame, ads: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each show's user (``uuid``), timestamp (``show_ts_ms``) and landing page (``landing_id``)."""
    shows_with_display = join_displays(
        shows, displays, "uuid", show_ts_ms="ts_ms", how=how
    )
    return join_ads(shows_with_display, ads, "landing_id", how=how)
