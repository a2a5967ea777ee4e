"""Ranking and classification metrics.

The input has one row per distinct show, with ``display_id``, ``ad_id``, ``score`` and a 0/1 ``clicked``.
``by`` lists additional grouping columns, such as a policy or a day. No metric sorts a
whole display, or all scores, in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.functions.maths import log_loss
from rankflow.operators.joins import join_dimension
from rankflow.operators.partitioning import collect_consecutive_runs
from rankflow.operators.ranking import rank_key, top_k
from rankflow.operators.rates import is_click


def explode_score_variants(
    df: DataFrame, variant_col: str, scores: Mapping[object, Column]
) -> DataFrame:
    """Explode each row into one row per scoring variant, with its key in ``variant_col`` and its ``score``."""
    variants = [
        F.struct(F.lit(key).alias(variant_col), score.alias("score"))
        for key, score in scores.items()
    ]
    return df.select(
        *[column for column in df.columns if column != "score"],
        F.inline(F.array(*variants)),
    )


def average_precision_at_k(
    scored_df: DataFrame, k: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``average_precision`` at ``k`` per display, or 0 for a display without clicks.

    The top ``k`` clicked and top ``k`` unclicked ads determine both the overall top ``k`` and the denominator
    ``min(clicks, k)``, so at most ``2k`` rows per display are needed.
    """
    display_keys = [*by, "display_id"]
    rank_window = (
        Window.partitionBy(display_keys)
        .orderBy(F.desc("score"), "ad_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates_df = top_k(scored_df, k, [*display_keys, "clicked"]).withColumns(
        {
            "ad_rank": F.row_number().over(rank_window),
            "clicks_so_far": F.count_if(is_click()).over(rank_window),
        }
    )
    precision = F.when(
        is_click() & (F.col("ad_rank") <= k), F.col("clicks_so_far") / F.col("ad_rank")
    ).otherwise(0.0)
    average_precision = F.sum(precision) / F.greatest(F.count_if(is_click()), F.lit(1))
    return candidates_df.groupBy(display_keys).agg(
        average_precision.alias("average_precision")
    )


def map_at_k(scored_df: DataFrame, k: int = 12, by: Sequence[str] = ()) -> DataFrame:
    """Compute the display count (``valid_displays``) and mean average precision (``map_at_<k>``)."""
    metrics = F.count("*").alias("valid_displays"), F.avg("average_precision").alias(
        f"map_at_{k}"
    )
    return average_precision_at_k(scored_df, k, by).groupBy(*by).agg(*metrics)


def reciprocal_ranks(
    scored_df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute the ``reciprocal_rank`` of each display's top-ranked click (0 if none), plus any ``aggregates``.

    To avoid a sort, the rank is computed by counting the ads whose sort key is at most that of the top clicked ad.
    """
    display_keys = [*by, "display_id"]
    sort_key = rank_key("ad_id")
    best_click_df = scored_df.groupBy(display_keys).agg(
        F.min(F.when(is_click(), sort_key)).alias("best_click")
    )
    rank = F.count_if(sort_key <= F.col("best_click"))
    reciprocal = F.coalesce(F.try_divide(F.lit(1.0), rank), F.lit(0.0))
    return (
        join_dimension(scored_df, best_click_df, display_keys)
        .groupBy(display_keys)
        .agg(*alias_columns(reciprocal_rank=reciprocal, **aggregates))
    )


def evaluate_click_predictions(
    scored_df: DataFrame, by: Sequence[str] = (), in_runs: bool = False
) -> DataFrame:
    """Compute ``valid_shows``, mean ``log_loss`` over shows and ``mrr`` over displays. Scores must be probabilities.

    Set ``in_runs`` only if each display has few shows and they are contiguous within one partition. Metrics are
    then computed within partitions, and only each task's partial aggregates are shuffled.
    """
    if in_runs and by:
        raise ValueError("Runs of displays cannot be measured by further columns")
    loss = log_loss("score", "clicked")
    if in_runs:
        displays_df = _reciprocal_ranks_from_runs(scored_df, loss)
    else:
        displays_df = reciprocal_ranks(
            scored_df, by, shows=F.count("*"), loss=F.sum(loss)
        )
    metrics = alias_columns(
        valid_shows=F.coalesce(F.sum("shows"), F.lit(0)),
        log_loss=F.sum("loss") / F.sum("shows"),
        mrr=F.avg("reciprocal_rank"),
    )
    return displays_df.groupBy(*by).agg(*metrics)


def _reciprocal_ranks_from_runs(scored_df: DataFrame, loss: Column) -> DataFrame:
    """Compute :func:`reciprocal_ranks` from contiguous rows, with each display's ``shows`` count and total ``loss``."""
    sort_key = rank_key("ad_id")
    shows = F.col("shows")
    click_key = F.when(is_click() & F.isnotnull("display_id"), sort_key)
    displays_df = collect_consecutive_runs(
        scored_df,
        "display_id",
        F.struct(*alias_columns(key=sort_key, click=click_key, loss=loss)),
        "shows",
    )
    rank = F.size(F.filter(shows["key"], lambda key: key <= F.col("best_click")))
    metrics = alias_columns(
        reciprocal_rank=F.when(F.isnotnull("best_click"), 1.0 / rank).otherwise(0.0),
        shows=F.size(shows),
        loss=F.aggregate(
            shows["loss"],
            F.lit(None).cast("double"),
            lambda acc, x: F.coalesce(acc + x, acc, x),
        ),
    )
    return displays_df.withColumn("best_click", F.array_min(shows["click"])).select(
        metrics
    )


def roc_auc(
    df: DataFrame,
    label_col: str = "clicked",
    score_col: str = "score",
    by: Sequence[str] = (),
    band: Column | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (null if a class is missing). Ties count as 0.5.

    Distinct scores are range-partitioned. Positive-negative pairs are counted with a running sum within each range,
    and from one summary row per range across ranges.

    This takes three shuffles. Passing ``band``, an integer range id that is non-decreasing in the score, reduces it
    to one. The input must then have a ``count`` column, with duplicate rows mostly pre-aggregated.
    """
    is_positive = F.col(label_col) == 1
    score_window = Window.partitionBy(*by, "range").orderBy(score_col)
    if band is None:
        counts_df = df.groupBy(*by, score_col).agg(
            *alias_columns(pos=F.count_if(is_positive), neg=F.count_if(~is_positive))
        )
        bucketed_df = counts_df.repartitionByRange(*by, score_col).withColumn(
            "range", F.spark_partition_id()
        )
        running_window = score_window.rowsBetween(Window.unboundedPreceding, 0)
        tied_negatives = F.col("neg")
    else:
        pos, neg = (
            F.when(condition, F.col("count")).otherwise(0)
            for condition in (is_positive, ~is_positive)
        )
        bucketed_df = df.select(
            *by, score_col, *alias_columns(pos=pos, neg=neg, range=band)
        )
        running_window = score_window.rangeBetween(Window.unboundedPreceding, 0)
        tied_negatives = F.sum("neg").over(score_window.rangeBetween(0, 0))
    range_totals_df = (
        bucketed_df.withColumn(
            "wins",
            F.col("pos") * (F.sum("neg").over(running_window) - tied_negatives / 2),
        )
        .groupBy(*by, "range")
        .agg(*alias_columns(pos=F.sum("pos"), neg=F.sum("neg"), wins=F.sum("wins")))
    )

    def merge_range(acc: Column, current: Column) -> Column:
        concordant_pairs = acc["wins"] + current["wins"] + current["pos"] * acc["neg"]
        return F.struct(
            *alias_columns(wins=concordant_pairs, neg=acc["neg"] + current["neg"])
        )

    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("range", "pos", "neg", "wins"))
    )
    total = F.aggregate(
        sorted_ranges,
        F.struct(*alias_columns(wins=F.lit(0.0), neg=F.lit(0.0))),
        merge_range,
    )
    metrics = alias_columns(
        positives=F.coalesce(F.sum("pos"), F.lit(0)),
        negatives=F.coalesce(F.sum("neg"), F.lit(0)),
        auc=F.try_divide(total["wins"], F.sum("pos").cast("double") * F.sum("neg")),
    )
    return range_totals_df.groupBy(*by).agg(*metrics)


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((F.col(label_col) - F.col(prediction_col)) ** 2))
