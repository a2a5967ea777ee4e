"""Jobs that split labelled impressions. Every input row is returned, with ``subset`` set to train or valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.numbering import add_row_index
from rankflow.operators.shows import SHOW_KEYS, join_displays
from rankflow.operators.splits import (
    CUTOFF_MS,
    after,
    holdout_every_nth,
    holdout_by_hash_rank,
    subset_name,
)
from rankflow.reporting import report
from rankflow.sources.sinks import write_csv
from rankflow.sources.tables import Source, Tables


def split_by_display(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.1,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Hold out an exact fraction of displays by seeded random sampling, keeping each display's rows together.

    Writes CSV with a header to the directories ``train`` and ``valid`` under ``output``.
    """
    impressions = Tables(spark, source)["clicks_train"]
    with_subset = impressions.withColumn(
        "subset",
        subset_name(holdout_by_hash_rank(impressions, "display_id", share, seed)),
    )
    report(
        "Rows",
        lambda: {"train": 0, "valid": 0}
        | dict(with_subset.groupBy("subset").count().collect()),
    )
    if output:
        for subset in ("train", "valid"):
            write_csv(
                with_subset.filter(F.col("subset") == subset).drop("subset"),
                f"{output}/{subset}",
            )
    return with_subset


def split_every_nth_show(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Add a zero-based row index ``seq``, ordered by display and ad, and hold out every ``n``-th impression."""
    impressions = Tables(spark, source)["clicks_train"]
    indexed = add_row_index(impressions, SHOW_KEYS, "seq")
    return indexed.select(
        "seq",
        *impressions.columns,
        subset_name(holdout_every_nth("seq", n)).alias("subset"),
    )


def split_after_time(
    spark: SparkSession, source: Source, *, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Hold out the impressions whose display timestamp is strictly after the cutoff."""
    tables = Tables(spark, source)
    impressions = join_displays(tables["clicks_train"], tables["displays"], "ts_ms")
    return impressions.withColumn("subset", subset_name(after("ts_ms", cutoff_ms)))
