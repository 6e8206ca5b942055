"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the subset of a group with the smallest covariance
determinant. It is approximated by concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999):
compute each row's distance under the current estimate, then refit on the nearest rows.

To avoid sorting a group, each step aggregates rows map-side into narrow distance bins (shells) and builds
the subset from whole bins plus a fraction of the last. Each estimate is a single row, with its Cholesky
factor computed by column expressions, so neither the size nor the number of groups is limited.
"""

import math
from itertools import count, takewhile

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelmart.storage.scratch import materialize_with_count, materialize_as_parquet

SHELLS_PER_E_FOLD = 16
MAX_BROADCAST_ESTIMATES = 50_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF with ``dof`` degrees of freedom at a positive value."""
    x, shape = value / 2, dof / 2
    indices = takewhile(lambda k: k < 3 * x + 50, count())
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) with ``dof`` degrees of freedom, found by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustScatter:
    """Robust location and covariance estimator for features ``x0``, ``x1``, ..., grouped by ``scope``.

    Each covariance is regularized by adding the identity, so it stays invertible even if most rows
    in a group are identical. Features should therefore be scaled to unit noise.
    """

    def __init__(self, dimensions: int):
        self.axes = range(dimensions)
        self.pairs = [(row, column) for row in self.axes for column in range(row + 1)]

    def squared_distance(self) -> str:
        """Return SQL for the squared Mahalanobis distance of a row joined to an estimate."""
        whitened = []
        for row in self.axes:
            prior_terms = "".join(
                f" - l{row}_{column} * {term}" for column, term in enumerate(whitened)
            )
            whitened.append(f"((x{row} - m{row}{prior_terms}) / l{row}_{row})")
        return " + ".join(f"{term} * {term}" for term in whitened)

    def _moments(self) -> dict[str, str]:
        products = {
            f"s{row}_{column}": f"x{row} * x{column}" for row, column in self.pairs
        }
        return {"n": "1D", **{f"s{row}": f"x{row}" for row in self.axes}, **products}

    def _sums(self) -> list:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _estimates(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Compute the mean and Cholesky factor, corrected for keeping only the nearest ``fraction`` of Gaussian data."""
        dimensions = len(self.axes)
        consistency_factor = (
            fraction
            / chi_square_cdf(chi_square_quantile(fraction, dimensions), dimensions + 2)
            if fraction < 1
            else 1
        )
        fitted = sums.selectExpr("*", *(f"s{row} / n AS m{row}" for row in self.axes))
        for column in self.axes:
            residuals = {
                row: f"{consistency_factor}D * (s{row}_{column} / n - m{row} * m{column})"
                + "".join(f" - l{row}_{k} * l{column}_{k}" for k in range(column))
                for row in self.axes[column:]
            }
            pivot = f"sqrt(1 + {residuals.pop(column)})"
            below_diagonal = (
                f"({term}) / {pivot} AS l{row}_{column}"
                for row, term in residuals.items()
            )
            fitted = fitted.selectExpr(
                "*", f"{pivot} AS l{column}_{column}", *below_diagonal
            )
        log_det = " + ".join(f"2 * ln(l{row}_{row})" for row in self.axes)
        return fitted.withColumn("log_det", F.expr(log_det)).drop(*self._moments())

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: the classical one, and the medians with identity covariance."""
        classical = self._estimates(
            points.groupBy("scope").agg(*self._sums()), 1
        ).withColumn("start", F.lit(0))
        # Rounding to one decimal keeps cardinality low, so the exact median needs little memory.
        median_exprs = (
            F.expr(f"median(rint(x{row} * 10)) / 10 AS m{row}") for row in self.axes
        )
        medians = points.groupBy("scope").agg(*median_exprs)
        identity = (
            f"{int(row == column)}D AS l{row}_{column}" for row, column in self.pairs
        )
        initial_estimates = classical.drop("log_det").unionByName(
            medians.selectExpr("*", "1 AS start", *identity)
        )
        return initial_estimates.withColumn("log_det", F.lit(math.inf))

    def _concentrate(self, with_estimates: DataFrame, support: float) -> DataFrame:
        distance_bin = F.expr(
            f"floor({SHELLS_PER_E_FOLD} * ln(1 + {self.squared_distance()})) AS shell"
        )
        bins = with_estimates.groupBy("scope", "start", distance_bin).agg(
            F.max("log_det").alias("before"), *self._sums()
        )
        window = Window.partitionBy("scope", "start")
        preceding_count = F.sum("n").over(window.orderBy("shell")) - F.col("n")
        bin_weight = F.least(
            (support * F.sum("n").over(window) - preceding_count) / F.col("n"),
            F.lit(1.0),
        )
        nearest = (
            bins.withColumn("part", bin_weight)
            .where("part > 0")
            .groupBy("scope", "start")
        )
        sums = (F.expr(f"sum(part * {name}) AS {name}") for name in self._moments())
        return self._estimates(
            nearest.agg(F.max("before").alias("before"), *sums), support
        )

    def fit(
        self,
        points: DataFrame,
        support: float,
        tolerance: float = 0.01,
        inlier_quantile: float = 0.975,
    ) -> DataFrame:
        """Fit one estimate per ``scope``, to be joined to rows for :meth:`squared_distance`.

        Runs C-steps until no log determinant decreases by more than ``tolerance``, then selects the
        better of the two initializations and refits on all rows within its ``inlier_quantile``.
        """
        estimates, num_active = materialize_with_count(self._starts(points))
        maybe_broadcast = (
            F.broadcast if num_active <= MAX_BROADCAST_ESTIMATES else lambda df: df
        )
        while num_active:
            progress = Observation()
            updated = self._concentrate(
                points.join(maybe_broadcast(estimates), "scope"), support
            )
            updated = updated.observe(
                progress, F.expr(f"count_if(log_det < before - {tolerance}D) AS moving")
            )
            # Tracking the running minimum guarantees termination even if binning makes an estimate oscillate.
            estimates = materialize_as_parquet(
                updated.withColumn("log_det", F.least("log_det", "before")).drop(
                    "before"
                )
            )
            num_active = progress.get["moving"]

        rank = F.row_number().over(
            Window.partitionBy("scope").orderBy("log_det", "start")
        )
        best = estimates.withColumn("place", rank).where("place = 1")
        cutoff = chi_square_quantile(inlier_quantile, len(self.axes))
        inliers = points.join(maybe_broadcast(best), "scope").where(
            f"{self.squared_distance()} <= {cutoff}D"
        )
        return maybe_broadcast(
            materialize_as_parquet(
                self._estimates(
                    inliers.groupBy("scope").agg(*self._sums()), inlier_quantile
                )
            )
        )
