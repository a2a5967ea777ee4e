"""Jobs that rank the ads of the test displays.

Unless documented otherwise, each job returns one row per display with all its distinct ads in ``ad_ids``,
sorted by descending score with ties broken by ascending ad id.

Rankings by an ad's overall history read the table ``ad_rates`` instead of ``clicks_train`` if the source
has it, which avoids re-aggregating the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.features.history import load_ad_history, load_page_visitors
from rankflow.functions.times import HOUR_MS
from rankflow.operators.attribution import attribute_visits
from rankflow.operators.joins import join_dimension
from rankflow.operators.ranking import (
    build_ranked_lists,
    collect_ad_lists,
    top_k,
    explode_ad_lists,
)
from rankflow.operators.rates import AD_SMOOTHING, PAGE_SMOOTHING, smoothed_rate
from rankflow.operators.scoring import (
    score_by_page,
    score_by_rate,
    score_tiered,
    with_click_counts,
)
from rankflow.operators.shows import SHOW_KEYS, enrich_shows
from rankflow.operators.visits import (
    flag_visited,
    get_landing_visits,
    filter_to_shared_visitors,
)
from rankflow.reporting import mark_uses_later_views
from rankflow.sources.csv_files import CsvLayout, read_by_position
from rankflow.sources.sinks import (
    write_csv,
    write_lines,
    write_ranked_csv,
    write_ranked_lines,
)
from rankflow.sources.tables import Source, Tables

SCORE_FILE_LAYOUT = CsvLayout("display_id bigint, ad_id bigint, score double")
TIERED_INPUTS = (
    "clicks_train",
    "clicks_test",
    "displays",
    "promoted_content",
    "page_views",
    "ad_rates",
    "landing_visitors",
)


def rank_ads_by_click_rate(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    reg: float = AD_SMOOTHING,
) -> DataFrame:
    """Rank each display's ads by their smoothed click rate.

    CSV click files are read by column position. Writes headerless lines ``display_id,ad ad ad``.
    """
    tables = Tables(spark, source, by_position=("clicks_train", "clicks_test"))
    rankings = build_ranked_lists(
        score_by_rate(tables["clicks_test"], load_ad_history(tables), reg=reg)
    )
    if output:
        write_ranked_lines(rankings, output)
    return rankings


def rank_ads_by_page_context(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    reg: float = PAGE_SMOOTHING,
) -> DataFrame:
    """Rank each display's ads by their click rate on that display's page.

    Writes CSV with the header ``display_id,ad_id``.
    """
    tables = Tables(spark, source)
    rankings = build_ranked_lists(
        score_by_page(
            tables["clicks_test"], tables["clicks_train"], tables["displays"], reg
        )
    )
    if output:
        write_ranked_csv(rankings, output)
    return rankings


def rank_ads_visited_first(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rank ads by whether the user ever viewed their landing page, then by click history.

    Registers the inputs and ``scored_candidates`` as temporary views for SQL. The table ``landing_visitors``
    may replace the page view log. Writes headerless lines ``display_id,ad ad ad``. Uses page views from after
    the display (data leakage).
    """
    tables = Tables(spark, source)
    tables.register(*[name for name in TIERED_INPUTS if name in tables])
    impressions = enrich_shows(
        tables["clicks_test"], tables["displays"], tables["promoted_content"]
    )
    scored = score_tiered(
        flag_visited(impressions, load_page_visitors(tables)),
        load_ad_history(tables),
        "visited",
    )
    scored.createOrReplaceTempView("scored_candidates")
    rankings = mark_uses_later_views(build_ranked_lists(scored), "ad_ids")
    if output:
        write_ranked_lines(rankings, output)
    return rankings


def rank_ads_by_attributed_visits(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    window_ms: int = HOUR_MS,
) -> DataFrame:
    """Rank ads by whether a landing-page visit within ``window_ms`` is attributed to them, then by click history.

    Writes CSV with the header ``display_id,ad_id``. Uses page views from after the display (data leakage).
    """
    tables = Tables(spark, source)
    scored = score_by_attributed_visits(
        tables["clicks_test"], load_ad_history(tables), tables, window_ms
    )
    rankings = mark_uses_later_views(build_ranked_lists(scored), "ad_ids")
    if output:
        write_ranked_csv(rankings, output)
    return rankings


def score_by_attributed_visits(
    candidates: DataFrame, history: DataFrame, tables: Tables, window_ms: int
) -> DataFrame:
    """Return the candidates with their tiered ``score`` and attributed ``visit_ts_ms``, if any."""
    ads = tables["promoted_content"]
    impressions = enrich_shows(candidates, tables["displays"], ads, "inner")
    attributions = attribute_visits(
        *filter_to_shared_visitors(
            impressions, get_landing_visits(tables["page_views"], ads)
        ),
        window_ms,
    )
    with_visits = join_dimension(
        candidates, attributions.select(*SHOW_KEYS, "visit_ts_ms"), SHOW_KEYS
    )
    return score_tiered(with_visits, history, F.isnotnull("visit_ts_ms"))


def top_ads_per_display(
    spark: SparkSession, source: Source, *, k: int = 12
) -> DataFrame:
    """Return the top ``k`` ads per display by click rate, one row each, ranked from 1."""
    tables = Tables(spark, source)
    scored = score_by_rate(tables["clicks_test"].distinct(), load_ad_history(tables))
    return top_k(scored, k).select("display_id", "ad_rank", "ad_id", "score")


def rerank_candidate_lists(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rerank delimited candidate lists by click rate. The sort is stable and preserves duplicates.

    Writes CSV with the header ``display_id,ad_id``.
    """
    tables = Tables(spark, source)
    rankings = collect_ad_lists(
        score_by_rate(
            explode_ad_lists(tables["candidate_lists"]), load_ad_history(tables)
        )
    )
    if output:
        write_ranked_csv(rankings, output)
    return rankings


def score_candidates_by_click_rate(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Score each candidate row with its ad's click rate as ``prop``, null for an ad with no impressions.

    This is the first stage of the two-stage ranking. Writes CSV with the header ``display_id,ad_id,prop``.
    """
    tables = Tables(spark, source)
    with_counts = with_click_counts(tables["clicks_test"], load_ad_history(tables))
    scores = with_counts.select(*SHOW_KEYS, smoothed_rate().alias("prop"))
    if output:
        write_csv(scores, output, header)
    return scores


def rank_from_saved_scores(
    spark: SparkSession, *, scores: str, header: bool = False, output: str | None = None
) -> DataFrame:
    """Turn a file of ``display_id,ad_id,score`` into one ``line`` per display, such as ``7;31,4,12``.

    This is the second stage of the two-stage ranking and reads nothing else. An empty score counts as 0.
    Writes the lines as text.
    """
    rankings = build_ranked_lists(
        read_by_position(spark, scores, SCORE_FILE_LAYOUT, header).fillna(
            {"score": 0.0}
        ),
        separator=",",
    )
    lines = rankings.select(
        "display_id", F.concat_ws(";", "display_id", "ad_ids").alias("line")
    )
    if output:
        write_lines(lines, "line", output)
    return lines
