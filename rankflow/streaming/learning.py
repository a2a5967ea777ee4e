"""Online learning of the click model, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankflow.features.clicks import ClickFeatures
from rankflow.models.clicks import as_examples
from rankflow.models.ftrl import STATE_SCHEMA, BroadcastState, Ftrl, with_bias
from rankflow.models.linear import sharded
from rankflow.operators.joins import semi_join
from rankflow.operators.shows import SHOW_KEYS
from rankflow.sources.schemas import CLICKS_TRAIN_SCHEMA
from rankflow.sources.scratch import materialize
from rankflow.sources.stored_table import StoredTable
from rankflow.sources.tables import Tables


class OnlineClickModel:
    """Logs each batch's features and predictions, then trains on that log and saves the updated model state.

    A failure between the two steps is recoverable: the logged batch is retained and only training is rerun.
    """

    def __init__(
        self, tables: Tables, path: str, features: ClickFeatures, optimizer: Ftrl
    ) -> None:
        self._spark = tables.spark
        self._features = features
        self._ads = materialize(features.ad_slots(tables), "ad-slots")
        self._displays = materialize(features.display_slots(tables), "display-slots")
        predictions_schema = (
            f"{CLICKS_TRAIN_SCHEMA}, probability double, slots array<int>"
        )
        self.predictions = StoredTable(
            self._spark, f"{path}/predictions", predictions_schema
        )
        self.states = StoredTable(self._spark, f"{path}/state", STATE_SCHEMA)
        self._state = BroadcastState.from_table(
            self.states.read(), optimizer, features.bits
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filter the displays to those in this batch to avoid shuffling the whole table.
        features = self._features.gather(
            batch_df, self._ads, semi_join(self._displays, batch_df, "display_id")
        )
        self.predictions.append(self._state.score(with_bias(features)), batch_id)
        with sharded(
            as_examples(self.predictions.written_by(batch_id)),
            SHOW_KEYS,
            self._state.size,
        ) as shards:
            updated_state = self._state.sweep(shards)
        self.states.replace(updated_state.to_table(self._spark), batch_id)
        self._state = updated_state
