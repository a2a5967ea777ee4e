"""One-to-one attribution of landing-page visits to shows.

In (time, display, ad) order, each show is matched to the same user's earliest unmatched view of its landing
page, strictly within the attribution window after the show. Although the rule is sequential, no task has to hold
the full history of a user and page, or even all of their events at one timestamp.

Views are indexed by user, page and time, as are shows (their index is ``turn``). The *cursor* is the index of
the last view matched or skipped, and the *lead* is the cursor minus the turn. Each show only clamps the lead::

    lead = min(max(lead, low), high)    with low = passed + 1 - turn and high = reached - turn

Time is bucketed into periods of the window length. All attribution windows in a period start before it ends and
extend past it, so their clamps reduce to a running maximum and a running minimum. Large periods are split into
slices. Each slice's initial lead is computed from one summary row per slice; the rest needs only the slice's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, alias_columns
from rankflow.functions.times import HOUR_MS, period_number
from rankflow.operators.shows import SHOW_KEYS
from rankflow.operators.visits import VISITOR_KEYS, count_visits, index_visit_windows

SLICE_KEYS = [*VISITOR_KEYS, "period", "slice"]
SHOWS_PER_SLICE = 20_000
# A visit can cover a range of view indices, so the range join is bucketed into blocks of this size.
VIEWS_PER_BLOCK = 128


def attribute_visits(
    shows: DataFrame, visits: DataFrame, window_ms: int = HOUR_MS
) -> DataFrame:
    """Return the shows matched to a view, with its timestamp in ``visit_ts_ms``. ``shows`` must be deduplicated."""
    shows = shows.select(*SHOW_KEYS, *VISITOR_KEYS, "show_ts_ms")
    windows_df, views_df = index_visit_windows(
        shows, count_visits(visits).filter("view_count > 0"), 0, window_ms, "view_count"
    )
    bounds_df = windows_df.withColumn(
        "period", period_number("show_ts_ms", window_ms)
    ).selectExpr(
        "*",
        f"turn DIV {SHOWS_PER_SLICE} AS slice",
        "passed + 1 - turn AS low",
        "reached - turn AS high",
    )
    lead = _apply_preceding_clamps(
        "lead", Window.partitionBy(SLICE_KEYS).orderBy("turn")
    )
    candidates_df = bounds_df.join(
        _compute_initial_leads(bounds_df), SLICE_KEYS
    ).withColumn("wanted", F.greatest(lead, "low") + F.col("turn"))
    matched_df = candidates_df.filter("wanted <= reached").withColumn(
        "block", F.expr(f"wanted DIV {VIEWS_PER_BLOCK}")
    )

    blocks = F.expr(
        f"sequence((number - view_count + 1) DIV {VIEWS_PER_BLOCK}, number DIV {VIEWS_PER_BLOCK})"
    )
    joined_df = matched_df.join(
        views_df.withColumn("block", F.explode(blocks)), [*VISITOR_KEYS, "block"]
    )
    return joined_df.filter("number - view_count < wanted AND wanted <= number").select(
        *shows.columns, "visit_ts_ms"
    )


def _clamp(lead: ColumnOrName, low: Column, high: Column) -> Column:
    """Clamp ``lead`` to ``[low, high]``, ignoring null arguments."""
    return F.least(F.greatest(lead, low), high)


def _apply_preceding_clamps(lead: ColumnOrName, ordered_window: WindowSpec) -> Column:
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return _clamp(
        lead, F.max("low").over(preceding_window), F.min("high").over(preceding_window)
    )


def _compute_initial_leads(bounds_df: DataFrame) -> DataFrame:
    """Compute each slice's initial ``lead``, which resets to null at the start of each run of consecutive periods."""
    slices_df = (
        bounds_df.groupBy(SLICE_KEYS)
        .agg(*alias_columns(low=F.max("low"), high=F.min("high")))
        .repartition(*VISITOR_KEYS)
    )
    period_window = Window.partitionBy(*VISITOR_KEYS, "period")
    period_bounds = F.struct(
        *alias_columns(
            low=F.max("low").over(period_window), high=F.min("high").over(period_window)
        )
    )
    runs_df = slices_df.withColumns(
        {
            "run": F.col("period")
            - F.dense_rank().over(Window.partitionBy(VISITOR_KEYS).orderBy("period")),
            "once": F.when(
                F.col("slice") == F.min("slice").over(period_window), period_bounds
            ),
        }
    )
    preceding_window = (
        Window.partitionBy(*VISITOR_KEYS, "run")
        .orderBy("period")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    initial_lead = F.aggregate(
        "earlier",
        F.lit(None).cast("bigint"),
        lambda lead, bounds: _clamp(lead, bounds["low"], bounds["high"]),
    )
    periods_df = runs_df.withColumn(
        "earlier", F.collect_list("once").over(preceding_window)
    ).withColumn("lead", initial_lead)
    return periods_df.select(
        *SLICE_KEYS,
        _apply_preceding_clamps("lead", period_window.orderBy("slice")).alias("lead"),
    )
