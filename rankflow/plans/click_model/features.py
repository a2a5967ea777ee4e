"""Show-level feature tables for analysis and for training other models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.clicks import AD, DISPLAY, ClickFeatures
from rankflow.features.point_in_time import flag_visited_before, with_click_history
from rankflow.functions.columns import alias_columns
from rankflow.functions.hashing import DEFAULT_BITS, hash_slot, feature_token
from rankflow.operators.joins import union_with_tag, union_all
from rankflow.operators.profiling import fill_missing_labels
from rankflow.operators.rates import AD_SMOOTHING, PAGE_SMOOTHING, smoothed_rate
from rankflow.operators.shows import SHOW_KEYS, join_displays
from rankflow.operators.visits import get_landing_visits
from rankflow.sources.scratch import materialize
from rankflow.sources.tables import Source, Tables


def hashed_click_features(
    spark: SparkSession,
    source: Source,
    *,
    bits: int = DEFAULT_BITS,
    repeated_tags: bool = True,
) -> DataFrame:
    """Return the ``label`` and the hash ``slots`` of all click model features for each distinct show."""
    tables = Tables(spark, source)
    shows = union_with_tag(
        {"train": tables["clicks_train"], "test": tables["clicks_test"]}, "subset"
    )
    labelled_shows = shows.select(
        "subset", *SHOW_KEYS, F.coalesce("clicked", F.lit(0)).alias("label")
    ).distinct()
    return ClickFeatures(bits=bits, repeated_tags=repeated_tags).apply(
        labelled_shows, tables
    )


def crossed_click_features(
    spark: SparkSession, source: Source, *, bits: int = DEFAULT_BITS
) -> DataFrame:
    """Hash the ad features, display features and their feature crosses for each distinct test show."""
    tables = Tables(spark, source)
    features = ClickFeatures((*AD, *DISPLAY), bits)
    return features.with_crosses(
        features.apply(tables["clicks_test"].distinct(), tables)
    )


def hash_collision_report(
    spark: SparkSession, source: Source, *, sizes: Sequence[int] = (16, 18, 20, 22, 24)
) -> DataFrame:
    """Count hash collisions among ad and display feature values for each bit width in ``sizes``."""
    tables = Tables(spark, source)

    def extract_tokens(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[feature_token(name, name) for name in feature_names])
            ).alias("token")
        )

    ads = tables["promoted_content"].withColumnRenamed("document_id", "landing_id")
    distinct_tokens = (
        union_all(extract_tokens(ads, AD), extract_tokens(tables["displays"], DISPLAY))
        .dropna()
        .distinct()
    )
    max_width_hashes = distinct_tokens.select(
        hash_slot("token", max(sizes)).alias("hash")
    )
    hashes_by_width = max_width_hashes.withColumn("bits", F.explode(F.lit(list(sizes))))
    slot_counts = hashes_by_width.groupBy(
        "bits", F.expr("hash % shiftleft(1L, bits)")
    ).agg(F.count("*").alias("tokens"))
    metrics = {
        "token_count": F.sum("tokens"),
        "used_slots": F.count("*"),
        "colliding_tokens": F.sum(F.when(F.col("tokens") > 1, F.col("tokens"))),
        "largest_slot": F.max("tokens"),
    }
    return fill_missing_labels(
        slot_counts.groupBy("bits").agg(*alias_columns(**metrics)),
        "bits",
        sizes,
        list(metrics),
    )


def point_in_time_click_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each distinct show's CTRs and visited flag as of just before its display.

    CTRs are computed per ad and per (page, ad). Simultaneous and later events are excluded to prevent data leakage
    in training. A show with no matching display has no timestamp or history.
    """
    tables = Tables(spark, source)
    ads = tables["promoted_content"]
    shows = union_with_tag(
        {"train": tables["clicks_train"], "test": tables["clicks_test"]}, "subset"
    )
    timestamped_shows = materialize(
        join_displays(shows, tables["displays"], "uuid", "document_id", "ts_ms"),
        "dated-shows",
    )
    features = flag_visited_before(
        with_click_history(timestamped_shows, ads),
        get_landing_visits(tables["page_views"], ads),
    )
    for prefix, reg in ("ad", AD_SMOOTHING), ("page_ad", PAGE_SMOOTHING):
        counts = {
            "show_count": F.col(f"{prefix}_shows"),
            "click_count": F.col(f"{prefix}_clicks"),
        }
        features = features.withColumns(counts).withColumn(
            f"{prefix}_rate", smoothed_rate(reg)
        )
    history_cols = "ad_shows", "ad_rate", "page_ad_shows", "page_ad_rate"
    return features.select(
        "subset", *SHOW_KEYS, "clicked", "ts_ms", *history_cols, "visited_before"
    )
