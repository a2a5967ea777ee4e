"""Full-batch gradient descent for the outcome model, preconditioned by the Hessian diagonal.

Features are mean-centred; otherwise a feature such as the year would be nearly collinear with the intercept. The
intercept absorbs the shift, so the examples stay sparse. Small models store their weights in an array and large
models in a DataFrame; both use the same update rule.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.features.activities import LABEL, ActivityEncoder
from rankflow.functions.columns import alias_columns
from rankflow.models.linear import (
    MAX_SHARD_ROWS,
    Shards,
    SparseRows,
    sharded,
    slot_batch,
    slot_schema,
    used_columns,
)
from rankflow.operators.joins import compute_salt_counts, union_with_tag
from rankflow.sources.scratch import materialize

# All weights are updated simultaneously, so each takes only this fraction of its Newton step. This is stable even if
# all 57 features of an activity are perfectly correlated, and momentum compensates for the small step size.
LEARNING_RATE = 0.06
MOMENTUM = 0.8
# Weights of correlated features keep changing after the gain looks small, so check convergence over as many steps
# as MLlib does.
CALM_STEPS = 20
# Category cardinality grows with the data. Larger models are not collected to the driver after every pass.
MAX_COLLECTED_WEIGHTS = 50_000
BLOCK_ROWS = 25_000
SUMS = ("gradient", "mass", "curvature")
SCORE_SCHEMA = f"{LABEL} int, model bigint, score double, count bigint"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def can_collect_weights(encoder: ActivityEncoder) -> bool:
    """Return whether one value per encoder slot can be collected to the driver after every pass."""
    return encoder.size <= MAX_COLLECTED_WEIGHTS


@contextmanager
def descending(
    encoder: ActivityEncoder, vectors: DataFrame
) -> Iterator[ArrayOptimizer | TableOptimizer]:
    """Cache the encoder's labelled vectors and yield an optimizer over them. The vectors are read more than once."""
    with_intercept = alias_columns(
        slots=F.array_append("slots", encoder.size),
        slot_values=F.array_append("slot_values", 1.0),
    )
    examples = vectors.select("activity_id", LABEL, *with_intercept)
    if can_collect_weights(encoder):
        with sharded(examples, ["activity_id"], encoder.size + 1) as shards:
            yield ArrayOptimizer(shards, encoder.size)
        return
    blocks_df = _build_blocks(
        examples.withColumn("category", encoder.widest_category("slots"))
    ).persist()
    try:
        blocks_df.count()
        yield TableOptimizer(blocks_df, encoder.size)
    finally:
        blocks_df.unpersist()


@dataclass(frozen=True)
class ArrayOptimizer:
    """Optimizer that stores each model as an array of ``size`` weights followed by the intercept."""

    shards: Shards
    size: int

    def steps(self, penalty: float) -> Iterator[np.ndarray]:
        """Yield the model after each step."""

        def compute_shard_stats(
            batches: Iterable[pa.RecordBatch], model: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            yield slot_batch(
                SUMS, *used_columns(_accumulate_gradient_stats(batches, model[0]))
            )

        weights = np.zeros(self.size)
        velocity = np.zeros(self.size)
        intercept = 0.0
        while True:
            totals = self.shards.total(
                compute_shard_stats, np.append(weights, intercept)[np.newaxis], SUMS
            )
            residual_sum, total_mass, _ = totals[:, -1]
            mean, gradient, hessian = _centred_derivatives(
                *totals[:, :-1], weights, residual_sum, total_mass, penalty
            )
            velocity = MOMENTUM * velocity - LEARNING_RATE * gradient / np.maximum(
                hessian, 1.0
            )
            weights = weights + velocity
            intercept = (
                intercept
                - velocity @ mean
                - residual_sum / max(total_mass, abs(residual_sum))
            )
            yield np.append(weights, intercept)

    def scores(self, models: Sequence[np.ndarray]) -> DataFrame:
        """Return the per-batch example ``count`` by label, ``score`` and zero-based ``model`` index."""
        return self.shards.run(_score_batches, np.stack(models), SCORE_SCHEMA)


@dataclass(frozen=True)
class TableOptimizer:
    """Optimizer that stores each model as a DataFrame of ``slot`` and ``weight``, with the intercept in slot ``size``.

    Each weight is shuffled only to the example ``blocks`` that use it, and each step collects just four scalars.
    """

    blocks: DataFrame
    size: int

    def steps(self, penalty: float, tolerance: float = 0.0) -> Iterator[DataFrame]:
        """Yield the model after each step.

        Stops once the estimated relative loss reduction is below ``tolerance`` for ``CALM_STEPS`` consecutive steps.
        """

        def append_gradient_stats(
            batches: list[pa.RecordBatch], block_weights: pa.Table
        ) -> pa.Table:
            stats = _accumulate_gradient_stats(
                batches, block_weights["weight"].to_numpy()
            )
            return pa.table(
                [*block_weights.columns, *stats], [*block_weights.column_names, *SUMS]
            )

        slots_df = self.blocks.select(
            F.array("block").alias("blocks"), F.explode("slots").alias("slot")
        )
        model_df = slots_df.withColumns({"weight": F.lit(0.0), "move": F.lit(0.0)})
        intercept = 0.0
        converged_steps = 0
        state_aggs = alias_columns(
            blocks=F.collect_list("block"),
            weight=F.first("weight"),
            move=F.first("move"),
        )
        sum_aggs = alias_columns(**{name: F.sum(name) for name in SUMS})
        is_intercept = F.col("slot") == self.size
        while True:
            block_stats_df = self._run(
                append_gradient_stats,
                model_df,
                f"{slot_schema(['weight', 'move', *SUMS])}, block int",
            )
            totals_df = materialize(
                block_stats_df.groupBy("slot").agg(*state_aggs, *sum_aggs),
                "outcome-step",
            )
            residual_sum, total_mass = (
                totals_df.filter(is_intercept).select("gradient", "mass").collect()[0]
            )
            mean, gradient, hessian = _centred_derivatives(
                *map(F.col, SUMS), F.col("weight"), residual_sum, total_mass, penalty
            )
            hessian = F.greatest(hessian, F.lit(1.0))
            velocity = MOMENTUM * F.col("move") - LEARNING_RATE * gradient / hessian
            shift, gain = (
                totals_df.filter(~is_intercept)
                .agg(F.sum(velocity * mean), F.sum(gradient * gradient / hessian))
                .first()
            )
            intercept = (
                intercept - shift - residual_sum / max(total_mass, abs(residual_sum))
            )
            weight = F.when(is_intercept, intercept).otherwise(
                F.col("weight") + velocity
            )
            model_df = totals_df.select(
                "blocks", "slot", *alias_columns(weight=weight, move=velocity)
            )
            yield model_df
            # The sum of p * (1 - p) is a lower bound on the total log loss.
            converged_steps = (
                converged_steps + 1
                if gain + residual_sum * residual_sum / total_mass
                < tolerance * total_mass
                else 0
            )
            if converged_steps == CALM_STEPS:
                return

    def scores(self, models: Sequence[DataFrame]) -> DataFrame:
        """Return the per-batch example ``count`` by label, ``score`` and zero-based ``model`` index."""
        num_models = len(models)

        def score_block(
            batches: list[pa.RecordBatch], block_weights: pa.Table
        ) -> pa.Table:
            matrix = (
                block_weights.sort_by("model")["weight"]
                .to_numpy()
                .reshape(num_models, -1)
            )
            return pa.Table.from_batches(_score_batches(batches, matrix))

        return self._run(
            score_block,
            union_with_tag(dict(enumerate(models)), "model").drop("move"),
            SCORE_SCHEMA,
        )

    def _run(
        self, block_fn: Callable[..., pa.Table], model_df: DataFrame, schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's examples and the model rows that the block uses, sorted by slot."""

        def process_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
            return block_fn(
                list(pa.ipc.open_stream(block["examples"][0].as_buffer())),
                block_weights.sort_by("slot"),
            )

        weights_df = model_df.withColumn("block", F.explode("blocks")).drop("blocks")
        return (
            self.blocks.drop("slots")
            .groupBy("block")
            .cogroup(weights_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _build_blocks(examples: DataFrame) -> DataFrame:
    """Build one row per ``block``, with its sorted ``slots`` and serialized ``examples`` using zero-based slot indices.

    Examples are co-located by ``category``, with large categories salted, so most weights are needed in only one block.
    """

    def serialize_block(table: pa.Table) -> pa.Table:
        [batch] = table.sort_by("activity_id").combine_chunks().to_batches()
        slots, local_indices = np.unique(batch["slots"].flatten(), return_inverse=True)
        local_slots = pa.ListArray.from_arrays(
            batch["slots"].offsets, local_indices.astype(np.int32)
        )
        reindexed = batch.select([LABEL, "slot_values"]).append_column(
            "slots", local_slots
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, reindexed.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write(reindexed)
        return pa.table(
            {
                "block": batch["block"][:1],
                "slots": [slots],
                "examples": [sink.getvalue().to_pybytes()],
            }
        )

    num_rows = examples.count()
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    salt = F.pmod(F.xxhash64("activity_id"), F.coalesce("salts", F.lit(1)))
    block_id = F.pmod(
        F.xxhash64("category", salt), F.lit(math.ceil(num_rows / BLOCK_ROWS))
    ).cast("int")
    assigned_df = examples.join(
        compute_salt_counts(examples, "category"), "category", "left"
    ).withColumn("block", block_id)
    groups = assigned_df.drop("category", "salts").groupBy("block")
    blocks_df = groups.applyInArrow(
        serialize_block, "block int, slots array<int>, examples binary"
    )
    return blocks_df.repartition(
        math.ceil(num_rows / MAX_SHARD_ROWS / parallelism) * parallelism, "block"
    ).sortWithinPartitions("block")


def _centred_derivatives(
    gradient,
    mass,
    curvature,
    weight,
    residual_sum: float,
    total_mass: float,
    penalty: float,
) -> tuple:
    """Return each feature's mean and its mean-centred gradient and Hessian diagonal. Accepts arrays or Columns."""
    mean = mass / total_mass
    return (
        mean,
        gradient - mean * residual_sum + penalty * weight,
        curvature - mean * mass + penalty,
    )


def _accumulate_gradient_stats(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray
) -> np.ndarray:
    gradient, mass, curvature = totals = np.zeros((len(SUMS), len(weights)))
    for batch in batches:
        rows = SparseRows(batch["slots"], batch["slot_values"])
        p = rows.probabilities(weights)
        rows.add_by_slot(gradient, p - batch[LABEL].to_numpy())
        rows.add_by_slot(mass, p * (1 - p))
        rows.add_by_slot(curvature, p * (1 - p), power=2)
    return totals


def _score_batches(
    batches: Iterable[pa.RecordBatch], matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = SparseRows(batch["slots"], batch["slot_values"])
        label_signs = np.where(batch[LABEL].to_numpy() == 1, 1, -1)
        for model_index, weights in enumerate(matrix):
            signed_scores, counts = np.unique(
                label_signs * rows.probabilities(weights), return_counts=True
            )
            labels = (signed_scores > 0).astype(np.int32)
            model_indices = np.full(len(signed_scores), model_index)
            yield pa.record_batch(
                {
                    LABEL: labels,
                    "model": model_indices,
                    "score": np.abs(signed_scores),
                    "count": counts,
                }
            )
