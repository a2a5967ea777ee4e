"""Jobs that evaluate rankings on labelled displays excluded from training.

The holdout is the fraction of displays whose ids have the lowest MD5 digests, so all jobs with the same ``share``
are evaluated on the same displays. MAP@12 is the mean average precision over the first twelve ads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.features.history import load_page_visitors
from rankflow.functions.columns import alias_columns
from rankflow.functions.geo import country_code
from rankflow.functions.times import HOUR_MS, log_date
from rankflow.operators.joins import Keys, as_list, join_dimension
from rankflow.operators.metrics import (
    evaluate_click_predictions,
    map_at_k,
    reciprocal_ranks,
    roc_auc,
    explode_score_variants,
)
from rankflow.operators.profiling import fill_missing_labels
from rankflow.operators.rates import (
    PAGE_SMOOTHING,
    click_counts,
    is_click,
    sum_click_counts,
)
from rankflow.operators.scoring import (
    PAGE_AD_KEYS,
    rate_score,
    score_by_rate,
    tiered_score,
    with_click_counts,
)
from rankflow.operators.shows import enrich_shows, join_displays
from rankflow.operators.splits import (
    CUTOFF_MS,
    after,
    holdout_by_hash_rank,
    split,
    subset_name,
)
from rankflow.operators.visits import flag_visited
from rankflow.plans.ranking.jobs import (
    rank_ads_by_attributed_visits,
    rank_ads_by_click_rate,
    score_by_attributed_visits,
)
from rankflow.reporting import mark_uses_later_views
from rankflow.sources.scratch import materialize
from rankflow.sources.tables import Source, Tables


def _split_holdout(
    shows: DataFrame, share: float, keys: Keys = "ad_id"
) -> tuple[DataFrame, DataFrame]:
    """Return training counts by ``keys``, and deduplicated holdout impressions with their row count in ``copies``.

    Both are computed in one pass and materialized, so downstream metrics do not rescan the log.
    """
    is_holdout = holdout_by_hash_rank(shows, "display_id", share)
    holdout_only_cols = {
        name: F.when(is_holdout, F.col(name))
        for name in shows.columns
        if name not in as_list(keys)
    }
    masked = shows.withColumns(
        holdout_only_cols
        | {"show_count": F.lit(1), "click_count": is_click().cast("int")}
    )
    counts = masked.groupBy(
        *shows.columns, subset_name(F.isnotnull("display_id")).alias("subset")
    ).agg(*sum_click_counts())
    history, holdout = split(
        materialize(counts, "holdout", partition_by="subset"),
        F.col("subset") == "valid",
    )
    return history.drop("subset", *holdout_only_cols), holdout.select(
        *shows.columns, *alias_columns(copies="show_count")
    )


def click_rate_ranking(
    spark: SparkSession,
    source: Source,
    *,
    evaluate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Rank the test displays' ads by click rate or, with ``evaluate``, evaluate the ranking on a holdout."""
    _check_mode(evaluate, output)
    if evaluate:
        return click_rate_holdout_map(spark, source)
    return rank_ads_by_click_rate(spark, source, output=output)


def attributed_ranking(
    spark: SparkSession,
    source: Source,
    *,
    evaluate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Rank the test displays' ads by attributed visits or, with ``evaluate``, evaluate the ranking on a holdout."""
    _check_mode(evaluate, output)
    if evaluate:
        return attributed_ranking_holdout_map(spark, source)
    return rank_ads_by_attributed_visits(spark, source, output=output)


def _check_mode(evaluate: bool, output: str | None) -> None:
    if evaluate and output:
        raise ValueError(
            "An evaluation writes no lists; give either evaluate or output"
        )


def click_rate_holdout_map(
    spark: SparkSession, source: Source, *, share: float = 0.1
) -> DataFrame:
    """Compute MAP@12 for the click-rate ranking, along with the training and holdout row counts."""
    history, holdout = _split_holdout(Tables(spark, source)["clicks_train"], share)
    row_counts = alias_columns(
        train_rows=history.selectExpr("coalesce(sum(show_count), 0)").scalar(),
        valid_rows=holdout.selectExpr("coalesce(sum(copies), 0)").scalar(),
    )
    return map_at_k(score_by_rate(holdout, history)).select(*row_counts, "*")


def page_context_holdout_map(
    spark: SparkSession, source: Source, *, share: float = 0.1
) -> DataFrame:
    """Compute MAP@12 for the ranking by (page, ad) click rate, over displays with a known page."""
    tables = Tables(spark, source)
    page_impressions = join_displays(
        tables["clicks_train"], tables["displays"], "document_id", how="inner"
    )
    history, holdout = _split_holdout(
        materialize(page_impressions, "shows-on-pages"), share, PAGE_AD_KEYS
    )
    return map_at_k(score_by_rate(holdout, history, PAGE_AD_KEYS, PAGE_SMOOTHING))


def attributed_ranking_holdout_map(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.25,
    window_ms: int = HOUR_MS,
) -> DataFrame:
    """Compute MAP@12 for the ranking by attributed visits, and count the impressions with an attributed visit.

    Uses page views from after the display (data leakage), so the metric overstates predictive performance.
    """
    tables = Tables(spark, source)
    history, holdout = _split_holdout(tables["clicks_train"], share)
    scored = materialize(
        score_by_attributed_visits(holdout, history, tables, window_ms),
        "scored-holdout",
    )
    attributed_count = (
        scored.agg(F.count("visit_ts_ms")).scalar().alias("attributed_shows")
    )
    return mark_uses_later_views(
        map_at_k(scored).select("valid_displays", attributed_count, "map_at_12"),
        "map_at_12",
    )


def compare_ranking_policies(
    spark: SparkSession, source: Source, *, share: float = 0.1
) -> DataFrame:
    """Compare four scoring policies by MAP@12 on one holdout. Only ``visited_first`` uses future page views."""
    tables = Tables(spark, source)
    displays = tables["displays"]
    ads = tables["promoted_content"]
    history, holdout = _split_holdout(
        join_displays(tables["clicks_train"], displays, "document_id"),
        share,
        PAGE_AD_KEYS,
    )
    impressions = enrich_shows(
        score_by_rate(holdout, history, PAGE_AD_KEYS, PAGE_SMOOTHING), displays, ads
    )
    with_counts = with_click_counts(
        flag_visited(impressions, load_page_visitors(tables)), history
    )
    policies = {
        "click_rate": rate_score(),
        "page_context": F.col("score"),
        "tiered": tiered_score(history),
        "visited_first": tiered_score(history, "visited"),
    }
    metrics = map_at_k(
        explode_score_variants(with_counts, "policy", policies), by=["policy"]
    )
    report = fill_missing_labels(metrics, "policy", list(policies), ["valid_displays"])
    return report.withColumn("uses_later_views", F.col("policy") == "visited_first")


def smoothing_sweep(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.1,
    regs: Sequence[int] = (0, 1, 3, 10, 30, 100),
) -> DataFrame:
    """Compute MAP@12 for several smoothing constants. The click history is aggregated once and reused."""
    history, holdout = _split_holdout(Tables(spark, source)["clicks_train"], share)
    scored = explode_score_variants(
        with_click_counts(holdout, history),
        "reg",
        {reg: rate_score(reg) for reg in regs},
    )
    return fill_missing_labels(
        map_at_k(scored, by=["reg"]), "reg", regs, ["valid_displays"]
    )


def daily_ranking_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute MAP@12 for each UTC date, using click rates from earlier dates only.

    All dates are backtested at once, using running totals over one row per ad and date.
    """
    tables = Tables(spark, source)
    impressions = join_displays(
        tables["clicks_train"],
        tables["displays"],
        display_date=log_date("ts_ms"),
        how="inner",
    )
    ad_date_keys = ["ad_id", "display_date"]
    prior_dates_window = (
        Window.partitionBy("ad_id")
        .orderBy("display_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = click_counts(impressions, ad_date_keys).withColumns(
        {
            name: F.sum(name).over(prior_dates_window)
            for name in ("show_count", "click_count")
        }
    )
    scored = join_dimension(impressions.distinct(), history, ad_date_keys).withColumn(
        "score", rate_score()
    )
    return map_at_k(scored, by=["display_date"]).withColumnRenamed(
        "valid_displays", "display_count"
    )


def ranking_quality_by_segment(
    spark: SparkSession, source: Source, *, share: float = 0.1
) -> DataFrame:
    """Compute the click-rate ranking's mean reciprocal rank and top-1 hit rate per platform and country."""
    tables = Tables(spark, source)
    history, holdout = _split_holdout(tables["clicks_train"], share)
    ranks = reciprocal_ranks(score_by_rate(holdout, history))
    with_segments = join_displays(
        ranks, tables["displays"], "platform", country=country_code("geo_location")
    )
    metrics = alias_columns(
        display_count=F.count("*"),
        mrr=F.avg("reciprocal_rank"),
        top_hit_rate=F.avg((F.col("reciprocal_rank") == 1).cast("int")),
    )
    return with_segments.fillna("").groupBy("platform", "country").agg(*metrics)


def time_holdout_metrics(
    spark: SparkSession, source: Source, *, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Evaluate click rates up to a cutoff on the impressions after it: MAP@12, MRR, log loss and AUC."""
    tables = Tables(spark, source)
    impressions = join_displays(tables["clicks_train"], tables["displays"], "ts_ms")
    history, holdout = split(impressions, after("ts_ms", cutoff_ms))
    scored = materialize(
        score_by_rate(holdout.drop("ts_ms").distinct(), history), "scored-holdout"
    )
    return evaluate_click_predictions(scored).select(
        "valid_shows",
        map_at_k(scored).select("map_at_12").scalar().alias("map_at_12"),
        "mrr",
        "log_loss",
        roc_auc(scored).select("auc").scalar().alias("auc"),
    )
