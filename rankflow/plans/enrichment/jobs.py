"""Jobs that enrich displays and documents and build the wide table of labelled impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.codes import platform_number
from rankflow.functions.columns import alias_columns
from rankflow.functions.geo import country_code, geo_parts
from rankflow.functions.times import log_date, log_hour, log_timestamp
from rankflow.operators.joins import flag_matching_keys, join_dimension
from rankflow.operators.profiling import build_funnel_report
from rankflow.operators.rates import is_click
from rankflow.operators.shows import SHOW_KEYS, join_ads, join_displays
from rankflow.operators.tags import (
    MIN_CONFIDENCE,
    filter_by_confidence,
    collect_tag_lists,
    get_top_category,
)
from rankflow.reporting import report
from rankflow.sources.sinks import write_csv
from rankflow.sources.tables import Source, Tables


def displays_per_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count display log rows per UTC hour. Hours with no rows are omitted."""
    hour_cols = alias_columns(
        hour_start=log_hour("ts_ms"), display_date=log_date("ts_ms")
    )
    return (
        Tables(spark, source)["displays"]
        .groupBy(hour_cols)
        .agg(F.count("*").alias("display_rows"))
    )


def display_place_and_time(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each display's geo location into its components and derive its UTC timestamp, date and hour."""
    displays = (
        Tables(spark, source)["displays"]
        .select("display_id", "geo_location", "ts_ms")
        .distinct()
    )
    parsed_cols = alias_columns(
        **geo_parts("geo_location"),
        country_code=country_code("geo_location"),
        shown_at=log_timestamp("ts_ms"),
        display_date=log_date("ts_ms"),
        hour_start=log_hour("ts_ms"),
    )
    return displays.select("display_id", *parsed_cols)


def confident_document_tags(
    spark: SparkSession, source: Source, *, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each known document's source, publisher, and topics and categories above a confidence threshold."""
    tables = Tables(spark, source)
    tags = tables["documents_tags"]
    tag_lists = (
        tags.select("document_id")
        .distinct()
        .join(
            collect_tag_lists(filter_by_confidence(tags, threshold)),
            "document_id",
            "left",
        )
    )
    documents = tables["documents_meta"].join(tag_lists, "document_id", "full")
    return documents.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("topics", "categories")}
    )


def top_category_per_document(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Pick each document's most confident category. Writes CSV with the header ``document_id,category_id``."""
    categories = get_top_category(Tables(spark, source)["documents_tags"])
    if output:
        write_csv(categories.select("document_id", "category_id"), output)
    return categories


def wide_click_table(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Enrich labelled impressions with platform, geo location, advertiser and the category of the display's page.

    An impression is dropped if its platform is not numeric or if any join has no match;
    :func:`join_loss_audit` counts the loss. The output of :func:`top_category_per_document` may be supplied as
    the table ``top_categories``, in place of the tags. Writes CSV with a header.
    """
    tables = Tables(spark, source)
    displays = (
        tables["displays"]
        .withColumn("platform", platform_number("platform"))
        .dropna(subset="platform")
    )
    display_cols = ["document_id", "platform", "geo_location"]
    with_displays = join_displays(
        tables["clicks_train"], displays, *display_cols, how="inner"
    )
    with_advertisers = join_ads(
        with_displays, tables["promoted_content"], "advertiser_id", how="inner"
    )
    categories = (
        tables["top_categories"]
        if "top_categories" in tables
        else get_top_category(tables["documents_tags"])
    )
    impressions = join_dimension(with_advertisers, categories, "document_id")
    row_counts = alias_columns(
        before_categories=F.count("*"), after_categories=F.count("category_id")
    )
    report("Rows", lambda: impressions.agg(*row_counts).first().asDict())
    wide = impressions.filter(F.isnotnull("category_id")).select(
        *SHOW_KEYS,
        is_click().alias("clicked"),
        *display_cols,
        "advertiser_id",
        "category_id",
        country_code("geo_location").alias("country"),
    )
    if output:
        write_csv(wide, output)
    return wide


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the impressions, displays and clicks remaining after each stage of :func:`wide_click_table`.

    The stages are: all impressions, known display, numeric platform, known ad, page with a category.
    """
    tables = Tables(spark, source)
    categories = tables["documents_tags"].filter(F.col("kind") == "category")
    displays = flag_matching_keys(
        tables["displays"], categories, "document_id", "has_category"
    )
    impressions = join_displays(
        flag_matching_keys(
            tables["clicks_train"], tables["promoted_content"], "ad_id", "has_ad"
        ),
        displays,
        "has_category",
        has_platform=F.isnotnull(platform_number("platform")),
    )
    return build_funnel_report(
        impressions,
        [
            F.isnotnull("has_platform"),
            F.col("has_platform"),
            F.col("has_ad"),
            F.col("has_category"),
        ],
    )
