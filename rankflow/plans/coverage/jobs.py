"""Train/test coverage reports and data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.codes import platform_number
from rankflow.functions.columns import alias_columns
from rankflow.functions.times import log_date
from rankflow.operators.joins import (
    anti_join,
    flag_matching_keys,
    semi_join,
    union_with_tag,
    union_all,
)
from rankflow.operators.overlap import (
    estimate_overlap,
    overlap_regions,
    build_theta_sketches,
    train_test_overlap,
)
from rankflow.operators.profiling import fill_missing_labels
from rankflow.operators.rates import is_click
from rankflow.operators.scoring import PAGE_AD_KEYS
from rankflow.operators.shows import SHOW_KEYS, join_ads, join_displays
from rankflow.sources.tables import Source, Tables


def _union_train_test(tables: Tables) -> DataFrame:
    return union_with_tag(
        {"train": tables["clicks_train"], "test": tables["clicks_test"]}, "subset"
    )


def _select_display_column(tables: Tables, shows: str, column: str) -> DataFrame:
    return semi_join(tables["displays"], tables[shows], "display_id").select(column)


def ad_overlap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report train/test ad overlap and the percentage of test ads with no click history."""
    tables = Tables(spark, source)
    overlap_counts = train_test_overlap(
        tables["clicks_train"].select("ad_id"),
        tables["clicks_test"].select("ad_id"),
        "ads",
    )
    return overlap_counts.withColumn(
        "unseen_percent", F.try_divide(100 * F.col("test_only"), "test_ads")
    )


def user_overlap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the users in the training displays, in the test displays and in both."""
    tables = Tables(spark, source)
    train_users, test_users = (
        _select_display_column(tables, shows, "uuid")
        for shows in ("clicks_train", "clicks_test")
    )
    return train_test_overlap(train_users, test_users, "users")


def document_overlap_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Count documents in the seven Venn diagram regions of viewed documents, training pages and test pages."""
    tables = Tables(spark, source)
    document_sets = {
        "in_views": tables["page_views"].select("document_id"),
        "in_train": _select_display_column(tables, "clicks_train", "document_id"),
        "in_test": _select_display_column(tables, "clicks_test", "document_id"),
    }
    return overlap_regions(document_sets, "document_count")


def approx_train_test_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the train/test overlap of ads, pages and users using mergeable theta sketches."""
    tables = Tables(spark, source)
    shows = _union_train_test(tables)
    displays = join_displays(
        shows.select("subset", "display_id").distinct(),
        tables["displays"],
        page=F.col("document_id").cast("string"),
        user="uuid",
        how="inner",
    )
    entity_values = union_all(
        shows.select(
            "subset",
            *alias_columns(entity=F.lit("ad"), value=F.col("ad_id").cast("string")),
        ),
        displays.unpivot("subset", ["page", "user"], "entity", "value"),
    )
    estimates = estimate_overlap(build_theta_sketches(entity_values))
    return fill_missing_labels(
        estimates, "entity", ["ad", "page", "user"], estimates.columns[1:]
    )


def unseen_test_ads(spark: SparkSession, source: Source) -> DataFrame:
    """List the test ads that have no click history, with their advertiser and display count."""
    tables = Tables(spark, source)
    unseen_ad_shows = anti_join(tables["clicks_test"], tables["clicks_train"], "ad_id")
    display_counts = unseen_ad_shows.groupBy("ad_id").agg(
        F.count_distinct("display_id").alias("display_count")
    )
    return join_ads(display_counts, tables["promoted_content"], "advertiser_id")


def cold_start_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count test shows per UTC date whose ad, page, user or (page, ad) pair is absent from the training set."""
    tables = Tables(spark, source)
    history = tables["clicks_train"]
    displays = tables["displays"]
    shows = join_displays(
        tables["clicks_test"].distinct(),
        displays,
        "document_id",
        "uuid",
        display_date=log_date("ts_ms"),
        how="inner",
    )
    train_keys = {
        "ad": history.select("ad_id"),
        "page": _select_display_column(tables, "clicks_train", "document_id"),
        "user": _select_display_column(tables, "clicks_train", "uuid"),
        "pair": join_displays(history, displays, "document_id", how="inner").select(
            PAGE_AD_KEYS
        ),
    }
    for entity, keys in train_keys.items():
        shows = flag_matching_keys(shows, keys, keys.columns, f"known_{entity}")
    counts = [
        F.count_if(~F.col(f"known_{entity}")).alias(f"new_{entity}_shows")
        for entity in train_keys
    ]
    return shows.groupBy("display_date").agg(F.count("*").alias("show_count"), *counts)


def audit_click_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of ten data quality checks on the click inputs. Violations never fail the job.

    The eight display-level checks share a single aggregation by ``display_id``.
    """
    tables = Tables(spark, source)
    shows = _union_train_test(tables)
    ads = tables["promoted_content"]
    show_counts = shows.groupBy("subset", *SHOW_KEYS).agg(
        *alias_columns(rows=F.count("*"), is_clicked=F.max(is_click()))
    )
    display_log = tables["displays"].select(
        "display_id",
        *alias_columns(
            subset=F.lit("log"),
            rows=F.lit(1),
            is_bad=F.isnull(platform_number("platform")),
        ),
    )

    def sum_for_subset(subset: str, value: Column) -> Column:
        return F.sum(F.when(F.col("subset") == subset, value).otherwise(0))

    train_count, test_count, log_count = (
        sum_for_subset(subset, F.col("rows")) for subset in ("train", "test", "log")
    )
    display_checks = {
        "no_click": (train_count > 0) & (F.count_if("is_clicked") == 0),
        "several_clicks": F.count_if("is_clicked") > 1,
        "repeated_train_rows": sum_for_subset("train", F.col("rows") - 1),
        "repeated_test_rows": sum_for_subset("test", F.col("rows") - 1),
        "repeated_displays": F.greatest(log_count - 1, F.lit(0)),
        "display_in_both": (train_count > 0) & (test_count > 0),
        "unknown_display": log_count == 0,
        "bad_platform": F.count_if("is_bad") > 0,
    }
    agg_exprs = [
        violations.cast("bigint").alias(check)
        for check, violations in display_checks.items()
    ]
    display_violations = (
        union_all(show_counts, display_log).groupBy("display_id").agg(*agg_exprs)
    )
    landing_pages = ads.select("document_id").distinct()
    orphan_keys = {
        "unknown_ad": anti_join(shows.select("ad_id").distinct(), ads, "ad_id"),
        "landing_without_meta": anti_join(
            landing_pages, tables["documents_meta"], "document_id"
        ),
    }
    totals = display_violations.agg(
        *[F.sum(check).alias(check) for check in display_checks]
    ).withColumns(
        {check: keys.agg(F.count("*")).scalar() for check, keys in orphan_keys.items()}
    )
    return totals.unpivot([], None, "check_name", "violations").fillna(0)
