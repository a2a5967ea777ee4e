"""Train the outcome model with early stopping on training AUC.

Early stopping needs the weights from every training round, but MLlib returns only the final ones. Each round is
therefore one optimizer step from :mod:`rankflow.models.descent`.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.features.activities import LABEL, ActivityEncoder
from rankflow.models.descent import descending
from rankflow.models.outcome import MAX_ROUNDS, PENALTY, OutcomeModel
from rankflow.operators.metrics import roc_auc

PATIENCE = 10
# Score bands only partition the AUC computation; the result is still exact.
BANDS_PER_LOG_ODDS = 256


@dataclass(frozen=True)
class RoundMetrics:
    """Training AUC for one round, along with the best round so far (the earliest in case of a tie)."""

    round_number: int
    train_rows: int
    auc: float
    best_round: int


def fit_with_early_stopping(
    encoder: ActivityEncoder,
    vectors: DataFrame,
    penalty: float = PENALTY,
    patience: int = PATIENCE,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[OutcomeModel | None, list[RoundMetrics]]:
    """Return the best model and the training history, or ``(None, [])`` if either class is missing.

    Early stopping cannot trigger until ``patience`` rounds after the best round, so those rounds are
    run together and their AUCs are computed in a single job.
    """
    num_rows, num_positives = vectors.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return None, []
    history = []
    best_round = 1
    best_auc = -1.0
    best_weights = None
    with descending(encoder, vectors) as optimizer:
        steps = optimizer.steps(penalty)
        while remaining_rounds := min(best_round + patience, max_rounds) - len(history):
            models = list(islice(steps, remaining_rounds))
            for weights, auc in zip(models, _compute_aucs(optimizer.scores(models))):
                if auc > best_auc:
                    best_round, best_auc, best_weights = len(history) + 1, auc, weights
                history.append(
                    RoundMetrics(len(history) + 1, num_rows, auc, best_round)
                )
    return OutcomeModel.from_weights(encoder, best_weights), history


def _compute_aucs(scores_df: DataFrame) -> list[float]:
    band = F.floor(F.ln(F.col("score") / (1 - F.col("score"))) * BANDS_PER_LOG_ODDS)
    return [
        auc
        for _, auc in sorted(
            roc_auc(scores_df, LABEL, by=["model"], band=band)
            .select("model", "auc")
            .collect()
        )
    ]
