"""Incremental click model over unhashed features, checkpointed daily so that training can resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.maths import log_loss
from rankflow.models.ftrl import Ftrl
from rankflow.models.ftrl_table import TableState
from rankflow.sources.stored_table import StoredTable

BIAS = "bias"
DAILY_STATE_SCHEMA = (
    "day_number bigint, slot string, z double, n double, show_count bigint, loss double"
)


class DailyClickModel:
    """Click model that scores each day before training on it, giving out-of-sample loss (progressive validation).

    Each daily checkpoint also stores that day's impression count and total loss per feature. Every impression
    includes the bias feature, so the bias row holds the daily totals.
    """

    def __init__(self, spark: SparkSession, path: str, optimizer: Ftrl) -> None:
        self._rule = optimizer
        self.states = StoredTable(spark, path, DAILY_STATE_SCHEMA)

    def learn(self, day_number: int, examples: DataFrame) -> None:
        """Train on one day's examples, whose ``slots`` are feature names. Days already processed are skipped."""
        state = TableState(self._rule, self.states.read().select("slot", "z", "n"))
        scored_df = state.score(
            examples.withColumn("slots", F.array_prepend("slots", BIAS))
        )
        impressions = F.col("show_count")
        updated_df = state.updated(
            scored_df,
            show_count=impressions,
            loss=log_loss("probability", "click_count", impressions),
        )
        self.states.replace(
            updated_df.withColumn("day_number", F.lit(day_number)), day_number
        )

    def losses(self) -> DataFrame:
        """Return the ``show_count`` and mean ``log_loss`` for each day processed so far."""
        totals_df = self.states.history().filter(F.col("slot") == BIAS)
        return totals_df.select(
            "day_number",
            "show_count",
            F.try_divide("loss", "show_count").alias("log_loss"),
        )
