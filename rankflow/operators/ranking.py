"""Rank the ads in each display by descending ``score``, breaking ties by ascending ``ad_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.codes import pack_ids, unpack_ids
from rankflow.operators.joins import Keys, as_list


def rank_key(*tie_breakers: str) -> Column:
    """Build a struct sort key that orders by descending score, then by ``tie_breakers``."""
    return F.struct((-F.col("score")).alias("demerit"), *tie_breakers)


def collect_ranked_ads() -> Column:
    """Aggregate a group's distinct ads into a sorted array of :func:`rank_key` structs.

    Rows are deduplicated before the shuffle, so the aggregation state is no larger than the output list.
    """
    return F.sort_array(F.collect_set(rank_key("ad_id")))


def build_ranked_lists(
    scored: DataFrame, group_keys: Keys = "display_id", separator: str = " "
) -> DataFrame:
    """Return one row per display, with its distinct ads in rank order as the delimited string ``ad_ids``."""
    return scored.groupBy(group_keys).agg(
        pack_ids(collect_ranked_ads()["ad_id"], separator).alias("ad_ids")
    )


def top_k(scored: DataFrame, k: int, group_keys: Keys = "display_id") -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, with a 1-based ``ad_rank``.

    Spark applies the limit in every task before the shuffle, so a skewed group is never shuffled in full.
    """
    window = Window.partitionBy(as_list(group_keys)).orderBy(F.desc("score"), "ad_id")
    return scored.withColumn("ad_rank", F.row_number().over(window)).filter(
        F.col("ad_rank") <= k
    )


def explode_ad_lists(ad_lists: DataFrame) -> DataFrame:
    """Explode ``ad_ids`` into one row per entry, with its ``position``. An empty list yields a null ``ad_id``."""
    return ad_lists.select(
        "display_id",
        F.posexplode_outer(unpack_ids("ad_ids")).alias("position", "ad_id"),
    )


def collect_ad_lists(scored: DataFrame) -> DataFrame:
    """Invert :func:`explode_ad_lists`, ordering by score and then by position. Duplicates are preserved."""
    entries = F.sort_array(F.collect_list(rank_key("position", "ad_id")))
    return scored.groupBy("display_id").agg(pack_ids(entries["ad_id"]).alias("ad_ids"))
