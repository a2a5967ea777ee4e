"""Streaming counterparts of the batch jobs.

Each job streams Parquet files from a directory, incrementally updates a stored table at ``output`` and
returns that table. Unless ``follow`` is set, it stops after processing all available files. A later run
resumes from the checkpoint. Late-arriving rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.clicks import AD, ClickFeatures
from rankflow.features.history import load_ad_history
from rankflow.functions.times import HOUR_MS, log_hour
from rankflow.models.ftrl import MINI_BATCH_ALPHA, Ftrl
from rankflow.operators.incremental import merge_rows
from rankflow.operators.joins import join_dimension
from rankflow.operators.ranking import build_ranked_lists
from rankflow.operators.rates import click_counts, click_rates
from rankflow.operators.scoring import rate_score
from rankflow.sources.schemas import AD_COUNTS_SCHEMA
from rankflow.sources.scratch import materialize
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Source, Tables
from rankflow.streaming.learning import OnlineClickModel
from rankflow.streaming.runner import read_file_stream, run_stream
from rankflow.streaming.visits import VisitCredits, VisitMatches, read_visit_events

ONLINE_FEATURES = ClickFeatures((*AD, "document_id", "platform", "geo_location"))


def stream_ad_click_rates(
    spark: SparkSession,
    *,
    shows: str,
    output: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain per-ad counts and smoothed click rates from a stream of labelled impressions.

    The ranking jobs accept the result as their ``ad_rates`` table.
    """
    table = StoredTable(spark, output, f"{AD_COUNTS_SCHEMA}, rate double", ["ad_id"])
    rates = click_rates(read_file_stream(spark, shows, "clicks_train", files_per_batch))
    run_stream(rates, table, table.upsert, follow, state_partitions)
    return table.read()


def stream_displays_per_hour(
    spark: SparkSession,
    *,
    displays: str,
    output: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain display counts per UTC hour, deduplicating redelivered displays."""
    table = StoredTable(
        spark, output, "hour_start timestamp, display_count bigint", ["hour_start"]
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_displays = batch_df.filter("is_new").withColumn("display_count", F.lit(1))
        counts = merge_rows(
            table.read(),
            new_displays,
            "hour_start",
            {"display_count": F.sum, "is_new": F.bool_or},
        )
        table.upsert(counts.filter("is_new"), batch_id)

    # A display is new if all its rows arrived in one batch. Unlike dropDuplicates, an aggregation combines
    # duplicates before the shuffle, so a heavily redelivered display does not skew one task.
    events = read_file_stream(spark, displays, "displays", files_per_batch).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    unique_displays = events.groupBy(
        "display_id", log_hour("ts_ms").alias("hour_start")
    ).agg(is_new)
    run_stream(unique_displays, table, upsert_hourly_counts, follow, state_partitions)
    return table.read()


def stream_rank_candidates(
    spark: SparkSession,
    source: Source,
    *,
    candidates: str,
    output: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Rank each display's ads using a static click history, reranking as new candidates arrive."""
    table = StoredTable(
        spark, output, "display_id bigint, ad_ids string", ["display_id"]
    )
    history = materialize(
        click_counts(load_ad_history(Tables(spark, source))), "ad-counts"
    )

    def rerank(batch_df: DataFrame, batch_id: int) -> None:
        # Join the history per micro-batch, not on the stream, because only a batch join can split a skewed ad_id.
        enriched = join_dimension(
            batch_df.withColumn("ad_id", F.explode("ads")).drop("ads"), history, "ad_id"
        )
        table.upsert(
            build_ranked_lists(enriched.withColumn("score", rate_score())), batch_id
        )

    by_display = read_file_stream(
        spark, candidates, "clicks_test", files_per_batch
    ).groupBy("display_id")
    run_stream(
        by_display.agg(F.collect_set("ad_id").alias("ads")),
        table,
        rerank,
        follow,
        state_partitions,
    )
    return table.read()


def stream_visit_matches(
    spark: SparkSession,
    source: Source,
    *,
    displays: str,
    views: str,
    output: str,
    window_ms: int = HOUR_MS,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Match test impressions to landing-page views in the next ``window_ms``, appending each pair once both arrive."""
    matches = VisitMatches(Tables(spark, source), output, window_ms)
    run_stream(
        read_visit_events(spark, displays, views, files_per_batch),
        matches.table,
        matches.apply,
        follow,
    )
    return matches.table.read()


def stream_visit_attribution(
    spark: SparkSession,
    source: Source,
    *,
    displays: str,
    views: str,
    output: str,
    window_ms: int = HOUR_MS,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a one-to-one attribution of views to test impressions, correcting it as late rows arrive."""
    attribution = VisitCredits(Tables(spark, source), output, window_ms)
    run_stream(
        read_visit_events(spark, displays, views, files_per_batch),
        attribution.table,
        attribution.apply,
        follow,
    )
    return attribution.current()


def stream_click_model_learning(
    spark: SparkSession,
    source: Source,
    *,
    shows: str,
    output: str,
    alpha: float = MINI_BATCH_ALPHA,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Train the click model online on labelled impressions and return the prediction made before training on each."""
    model = OnlineClickModel(
        Tables(spark, source), output, ONLINE_FEATURES, Ftrl(alpha)
    )
    run_stream(
        read_file_stream(spark, shows, "clicks_train", files_per_batch),
        model.states,
        model.apply,
        follow,
    )
    return model.predictions.read().drop("slots")
