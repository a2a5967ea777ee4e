"""Numerically stable functions for logistic models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, as_column

# Margins are clipped to this magnitude to keep probabilities strictly between 0 and 1.
MAX_MARGIN = 35.0
# Epsilon that keeps probabilities away from 0 and 1 before taking logarithms.
MIN_PROBABILITY = 1e-14


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Return ``low`` for null input."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a margin (logit) to a probability."""
    return 1.0 / (1.0 + F.exp(-clip(margin, -MAX_MARGIN, MAX_MARGIN)))


def log_loss(
    probability: ColumnOrName, positives: ColumnOrName, trials: Column | int = 1
) -> Column:
    """Compute the total log loss (base e) of ``trials`` identical predictions with ``positives`` positive labels."""
    p = clip(probability, MIN_PROBABILITY, 1.0 - MIN_PROBABILITY)
    positive_count = as_column(positives)
    return -(positive_count * F.ln(p) + (trials - positive_count) * F.ln(1.0 - p))
