"""Load click and visit history from precomputed tables, falling back to the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankflow.operators.visits import get_landing_visits, explode_visitors
from rankflow.sources.tables import Tables


def load_ad_history(tables: Tables) -> DataFrame:
    """Load click history for ad scoring: ``ad_rates`` counts if available, otherwise ``clicks_train`` impressions."""
    return tables["ad_rates" if "ad_rates" in tables else "clicks_train"]


def load_page_visitors(tables: Tables) -> DataFrame:
    """Load all pairs of user (``uuid``) and viewed page (``landing_id``). The result may contain duplicates."""
    if "landing_visitors" in tables:
        return tables["landing_visitors"].withColumnRenamed("document_id", "landing_id")
    if "visitor_sets" in tables:
        return explode_visitors(tables["visitor_sets"])
    return get_landing_visits(tables["page_views"], tables["promoted_content"])
