"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated fraction of a group's points, so outliers cannot
inflate it. Concentration steps (C-steps) find that subset: fit, keep the nearest points, and refit (Rousseeuw and Van
Driessen, 1999). Each variance is regularized by adding a floor, because a feature may be constant for most points
(Boudt et al., 2020).

Points have the columns ``cohort`` and ``x0``, ``x1``, ...; an estimate has ``cohort``, the means ``mean0``, ... and
the Cholesky factor of the covariance, ``root0_0``, ``root1_0``, ... Instead of sorting a group, each step
pre-aggregates moments into narrow distance bins before the shuffle, reducing any group to a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.operators.joins import broadcast_if_small, join_dimension
from rankflow.sources.scratch import materialize

BINS_PER_LOG_DISTANCE = 64
# Convergence threshold: stop when no log-determinant decreases by more than this.
TOLERANCE = 0.02


def fit_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 10,
    min_points: int = 1,
) -> DataFrame:
    """Fit one reweighted MCD estimate per cohort from the ``support`` fraction of its points.

    ``std_floors`` holds the minimum standard deviation of each feature. Each cohort with at least ``min_points`` points
    is initialized twice: from its means and variances, and from its medians with only the floors as spread. The run
    with the smaller final determinant is selected, then refitted on all of its inliers. The estimates are counted
    and, if small enough, marked for broadcast to avoid shuffling the points.
    """
    num_features = len(std_floors)
    keys = ["cohort", "start"]
    estimates = materialize(
        _initial_estimates(points, std_floors, min_points), "estimates"
    )
    max_estimates = estimates.count()

    def join_points(estimates: DataFrame) -> DataFrame:
        return join_dimension(
            points, broadcast_if_small(estimates, max_estimates), "cohort", "inner"
        )

    for _ in range(max_steps):
        support_moments = _trimmed_moments(
            join_points(estimates), num_features, support
        )
        estimates = materialize(
            _estimate_from_moments(
                support_moments, [*keys, "before"], std_floors, support
            ),
            "estimates",
        )
        if estimates.filter(F.col("before") - F.col("log_det") > TOLERANCE).isEmpty():
            break
    min_det_estimate = F.min_by(F.struct("*"), F.struct("log_det", "start")).alias(
        "winner"
    )
    best_estimates = (
        estimates.groupBy("cohort").agg(min_det_estimate).select("winner.*")
    )
    inliers = join_points(best_estimates).filter(
        squared_distance(num_features) <= chi_square_quantile(0.975, num_features)
    )
    moments = inliers.groupBy("cohort").agg(
        *[F.sum(term).alias(name) for name, term in _moments(num_features).items()]
    )
    return broadcast_if_small(
        materialize(
            _estimate_from_moments(moments, ["cohort"], std_floors, 0.975), "estimates"
        ),
        max_estimates,
    )


def squared_distance(num_features: int) -> Column:
    """Return the squared Mahalanobis distance between a point and the estimate joined to it."""
    whitened: list[str] = []
    for i in range(num_features):
        explained = "".join(f" - root{i}_{j} * {whitened[j]}" for j in range(i))
        whitened.append(f"((x{i} - mean{i}{explained}) / root{i}_{i})")
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _consistency_factor(support: float, num_features: int) -> float:
    """Return the factor by which trimming normal data to the ``support`` fraction underestimates its covariance."""
    return support / _wilson_hilferty_distribution(num_features + 2).cdf(
        (chi_square_quantile(support, num_features) / (num_features + 2)) ** (1 / 3)
    )


def _moments(num_features: int) -> dict[str, Column]:
    products = {
        f"sum{i}_{j}": F.expr(f"x{i} * x{j}")
        for i in range(num_features)
        for j in range(i + 1)
    }
    return {
        "n": F.lit(1.0),
        **{f"sum{i}": F.col(f"x{i}") for i in range(num_features)},
        **products,
    }


def _initial_estimates(
    points: DataFrame, std_floors: Sequence[float], min_points: int
) -> DataFrame:
    def build_estimate(
        start_id: int, centre_template: str, variance_template: str
    ) -> Column:
        fields = {"start": F.lit(start_id), "log_det": F.lit(float("inf"))}
        for i, std_floor in enumerate(std_floors):
            fields[f"mean{i}"] = F.expr(centre_template.format(x=f"x{i}"))
            fields |= {f"root{i}_{j}": F.lit(0.0) for j in range(i)}
            fields[f"root{i}_{i}"] = F.sqrt(
                F.expr(variance_template.format(x=f"x{i}")) + std_floor**2
            )
        return F.struct(*alias_columns(**fields))

    # Rounding bounds the number of distinct values in the median's aggregation buffer.
    estimates = F.array(
        build_estimate(0, "avg({x})", "var_pop({x})"),
        build_estimate(1, "median(rint({x} * 500) / 500)", "0"),
    )
    cohorts = points.groupBy("cohort").agg(
        *alias_columns(both=estimates, n=F.count("*"))
    )
    return cohorts.filter(F.col("n") >= min_points).select("cohort", F.inline("both"))


def _trimmed_moments(joined: DataFrame, num_features: int, support: float) -> DataFrame:
    """Sum the moments of the nearest ``support`` fraction of points. The boundary bin gets a fractional weight."""
    keys = ["cohort", "start", "before"]
    moments = _moments(num_features)
    bin_number = F.floor(
        F.log1p(squared_distance(num_features)) * BINS_PER_LOG_DISTANCE
    )
    binned = joined.withColumns({"before": F.col("log_det"), "bin": bin_number})
    bin_moments = binned.groupBy(*keys, "bin").agg(
        *[F.sum(term).alias(name) for name, term in moments.items()]
    )
    window = Window.partitionBy(*keys)
    remaining = (
        support * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("bin"))
        + F.col("n")
    )
    weighted = bin_moments.withColumn(
        "weight", F.least(remaining / F.col("n"), F.lit(1.0))
    ).filter("weight > 0")
    return weighted.groupBy(*keys).agg(
        *[F.expr(f"sum(weight * {name})").alias(name) for name in moments]
    )


def _estimate_from_moments(
    moments: DataFrame, keys: list[str], std_floors: Sequence[float], support: float
) -> DataFrame:
    """Compute the means and, column by column, the Cholesky factor of the regularized covariance."""
    num_features = len(std_floors)
    correction = _consistency_factor(support, len(std_floors))
    df = moments.withColumns(
        {f"mean{i}": F.expr(f"sum{i} / n") for i in range(num_features)}
    )

    def residual_covariance(i: int, j: int) -> Column:
        explained = "".join(f" - root{i}_{k} * root{j}_{k}" for k in range(j))
        return F.expr(
            f"{correction}D * (sum{i}_{j} / n - mean{i} * mean{j}){explained}"
        )

    for j, std_floor in enumerate(std_floors):
        pivot = F.sqrt(F.greatest(residual_covariance(j, j), F.lit(0.0)) + std_floor**2)
        below_diagonal = {
            f"root{i}_{j}": residual_covariance(i, j) / pivot
            for i in range(j + 1, num_features)
        }
        df = df.withColumns({f"root{j}_{j}": pivot, **below_diagonal})
    log_det = 2 * reduce(add, [F.log(f"root{i}_{i}") for i in range(num_features)])
    return df.select(
        *keys,
        *[c for c in df.columns if c.startswith(("mean", "root"))],
        log_det.alias("log_det"),
    )
