"""Jobs that compute click rates by ad, by (page, ad) pair and by feature value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.functions.geo import country_code
from rankflow.functions.times import log_date
from rankflow.operators.incremental import IngestionLog, merge_rows
from rankflow.operators.joins import join_dimension, union_all
from rankflow.operators.rates import (
    AD_SMOOTHING,
    PAGE_SMOOTHING,
    click_counts,
    click_rates,
    global_rate,
    is_click,
    smoothed_rate,
    sum_click_counts,
)
from rankflow.operators.scoring import PAGE_AD_KEYS, prior_score, with_click_counts
from rankflow.operators.shows import SHOW_KEYS, join_ads, join_displays
from rankflow.operators.tags import filter_by_confidence
from rankflow.sources.schemas import AD_COUNTS_SCHEMA
from rankflow.sources.scratch import materialize, scratch_path
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Source, Tables

COUNT_COLUMNS = ["show_count", "click_count"]
RATE_TABLE_SCHEMA = f"{AD_COUNTS_SCHEMA}, rate double, first_date date, last_date date"
DELIVERY_SCHEMA = (
    f"{AD_COUNTS_SCHEMA}, first_date date, display_id bigint, period string"
)
UNDATED = "undated"


def ad_click_rates(
    spark: SparkSession, source: Source, *, reg: float = AD_SMOOTHING
) -> DataFrame:
    """Compute each ad's counts, smoothed click rate and prior score, along with the global click rate."""
    history = Tables(spark, source)["clicks_train"]
    return click_rates(history, reg=reg).withColumns(
        {"prior_score": prior_score(reg), "global_rate": global_rate(history)}
    )


def page_ad_click_rates(
    spark: SparkSession, source: Source, *, reg: float = PAGE_SMOOTHING
) -> DataFrame:
    """Compute counts and click rate for each (page, ad) pair in the test displays, or 0 if it has no history."""
    tables = Tables(spark, source)
    history, candidates = (
        join_displays(tables[name], tables["displays"], "document_id", how="inner")
        for name in ("clicks_train", "clicks_test")
    )
    pairs = with_click_counts(
        candidates.select(PAGE_AD_KEYS).distinct(), history, PAGE_AD_KEYS
    )
    return pairs.fillna(0, COUNT_COLUMNS).withColumn("rate", smoothed_rate(reg))


def top_ads_overall(spark: SparkSession, source: Source, *, k: int = 100) -> DataFrame:
    """Return the top ``k`` ads by smoothed click rate, with their campaign and advertiser."""
    tables = Tables(spark, source)
    ad_cols = ["campaign_id", "advertiser_id"]
    rates = join_ads(
        click_rates(tables["clicks_train"]), tables["promoted_content"], *ad_cols
    )
    sort_struct = F.struct(
        (-F.col("rate")).alias("demerit"), "ad_id", *COUNT_COLUMNS, "rate", *ad_cols
    )
    top_ads = rates.orderBy(F.desc("rate"), "ad_id").limit(k)
    ranked = top_ads.select(
        F.posexplode(F.sort_array(F.collect_list(sort_struct))).alias("position", "ad")
    )
    return ranked.select((F.col("position") + 1).alias("ad_rank"), "ad.*").drop(
        "demerit"
    )


def click_rates_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Profile click rates by platform, country, advertiser, publisher and topic.

    Impressions are pre-aggregated by ad and then by landing page before the join with topics, so the
    join fans out once per page rather than once per impression.
    """
    tables = Tables(spark, source)
    history = tables["clicks_train"]
    with_displays = join_displays(
        history,
        tables["displays"],
        "platform",
        country=country_code("geo_location"),
        how="inner",
    )
    ad_counts = join_ads(
        click_counts(history),
        tables["promoted_content"],
        "advertiser_id",
        "landing_id",
        how="inner",
    )
    page_counts = ad_counts.groupBy(F.col("landing_id").alias("document_id")).agg(
        *sum_click_counts()
    )
    topics = (
        filter_by_confidence(tables["documents_tags"])
        .filter(F.col("kind") == "topic")
        .select("document_id", "tag_id")
    )

    def unpivot_features(counts: DataFrame, **features: str) -> DataFrame:
        feature_cols = alias_columns(
            **{
                feature: F.col(column).cast("string")
                for feature, column in features.items()
            }
        )
        return counts.select(*COUNT_COLUMNS, *feature_cols).unpivot(
            COUNT_COLUMNS, None, "feature", "feature_value"
        )

    feature_counts = union_all(
        unpivot_features(
            click_counts(with_displays, ["platform", "country"]),
            platform="platform",
            country="country",
        ),
        unpivot_features(ad_counts, advertiser="advertiser_id"),
        unpivot_features(
            page_counts.join(tables["documents_meta"], "document_id"),
            publisher="publisher_id",
        ),
        unpivot_features(
            join_dimension(topics.distinct(), page_counts, "document_id", "inner"),
            topic="tag_id",
        ),
    )
    totals = (
        feature_counts.filter(F.col("feature_value") != "")
        .groupBy("feature", "feature_value")
        .agg(*sum_click_counts())
    )
    return totals.withColumn("rate", smoothed_rate())


def merge_daily_click_counts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally merge new labelled impression files into the stored ad click rate table at ``output``.

    Batches run in ascending UTC date order; impressions with no matching display form a final, undated batch.
    Each file is read once, and the table always matches a full recompute: late-arriving impressions are added to
    their ads' counts, and an undated impression's date is backfilled when its display arrives. Ranking jobs read
    the result as the table ``ad_rates``.
    """
    tables = Tables(spark, source)
    rate_table = StoredTable(
        spark,
        output or scratch_path(spark, "ad-rates"),
        RATE_TABLE_SCHEMA,
        keys=["ad_id"],
    )

    def aggregate_increment(
        new_impressions: DataFrame, previous: DataFrame
    ) -> DataFrame:
        new_counts = new_impressions.select(
            *SHOW_KEYS,
            *alias_columns(show_count=F.lit(1), click_count=is_click().cast("int")),
        )
        # Previously unmatched impressions are already counted, so they can only contribute a date.
        pending = previous.filter("period IS NULL").select(
            *SHOW_KEYS, *alias_columns(show_count=F.lit(0), click_count=F.lit(0))
        )
        with_dates = join_displays(
            new_counts.union(pending), tables["displays"], first_date=log_date("ts_ms")
        )
        undated_display_id = F.when(F.isnull("first_date"), F.col("display_id"))
        counts = click_counts(
            with_dates.withColumn("display_id", undated_display_id),
            ["first_date", *SHOW_KEYS],
        )
        counts = materialize(counts, "delivery")
        period = F.coalesce(F.col("first_date").cast("string"), F.lit(UNDATED))
        daily_counts = click_counts(counts, ["first_date", "ad_id"]).withColumn(
            "period", period
        )
        return union_all(daily_counts, counts.filter("display_id IS NOT NULL"))

    merge_rules = {
        "show_count": F.sum,
        "click_count": F.sum,
        "first_date": F.min,
        "last_date": F.max,
    }
    for batch_name, batch in IngestionLog(rate_table, DELIVERY_SCHEMA).batches(
        tables, ["clicks_train", "displays"], aggregate_increment
    ):
        merged = merge_rows(
            rate_table.read(),
            batch.withColumn("last_date", F.col("first_date")),
            "ad_id",
            merge_rules,
        )
        # A daily batch updates a large share of the ads, so a full overwrite costs little and keeps reads simple.
        rate_table.replace(merged.withColumn("rate", smoothed_rate()), batch_name)
    return rate_table.read()
