"""Robust Mahalanobis distances per cohort, from minimum covariance determinant (MCD) estimates.

MCD fits the subset of a cohort whose covariance has the smallest determinant, so outliers can't
mask themselves by inflating the covariance. The subset is found with the concentration steps
(C-steps) of Rousseeuw and Van Driessen (1999), and the estimate is regularised as in Boudt et al.
(2020). All cohorts iterate together in SQL: the fits are a DataFrame joined to the points, and are
never collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.components import ConvergenceError
from rollbook.operators.joins import skew_join
from rollbook.sources.scratch import materialize, snapshot

# Squared distances within about 1% of each other are treated as ties.
_DISTANCE_BUCKET_SQL = "floor(100 * log1p(1000 * distance))"


class MinimumCovariance:
    """Fits and scores points with a ``cohort`` column and feature columns ``x0``, ``x1``, etc.

    ``floors`` holds the minimum standard deviation of each feature. Its square is added to the
    variance, so distances stay defined when most of a cohort's points are identical. ``support`` is
    the fraction of a cohort used for the estimate; the rest may be arbitrary outliers.
    """

    def __init__(self, floors: Sequence[float], support: float = 0.6):
        if min(floors) <= 0 or not 0.5 <= support < 1:
            raise ValueError(
                "floors must be positive, and support at least 0.5 and under 1"
            )
        self.floors, self.support = floors, support
        self.axes = range(len(floors))
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.terms = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self.axes}
        self.terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}

    def fit(
        self, points: DataFrame, tolerance: float = 0.01, max_steps: int = 50
    ) -> DataFrame:
        """Estimate each cohort's mean (``m0``, ...) and covariance Cholesky factor (``l0_0``, ...).

        Computes the raw ``tightest_subsets`` estimate, then refits on the ``n`` points that it
        classifies as inliers.
        """
        raw_fits = self.tightest_subsets(points, tolerance, max_steps)
        inlier_sql = f"distance <= {chi_square_quantile(0.975, len(self.axes))}D"
        sums_df = (
            self.distances(points, raw_fits)
            .groupBy("cohort")
            .agg(*self._sums(inlier_sql))
        )
        return materialize(self._estimate(sums_df, self._consistency(0.975)), "fits")

    def shrink(
        self, fits: DataFrame, parent_fits: DataFrame, half_weight_size: float
    ) -> DataFrame:
        """Shrink each fit's mean and covariance towards its ``parent`` cohort in ``parent_fits``.

        The parent's weight is ``1 / (1 + (n / half_weight_size) ** 2)``: nearly 1 for one or two
        points, 0.5 for ``half_weight_size`` points, and 0.01 for ten times as many.
        """
        moments = [f"m{i}" for i in self.axes] + [f"c{i}_{j}" for i, j in self.pairs]
        parents_df = parent_fits.selectExpr(
            "cohort AS parent", f"struct({', '.join(moments)}) AS wider"
        )
        weight_sql = f"1 / (1 + pow(n / {half_weight_size}D, 2))"
        shrunk_fits = skew_join(fits, parents_df, ["parent"]).selectExpr(
            "cohort",
            *[f"{m} + (wider.{m} - {m}) * {weight_sql} AS {m}" for m in moments],
        )
        return materialize(self._factorize(shrunk_fits), "fits")

    def tightest_subsets(
        self, points: DataFrame, tolerance: float = 0.01, max_steps: int = 50
    ) -> DataFrame:
        """Fit the ``support`` fraction of each cohort with the smallest covariance determinant.

        Runs C-steps from each initial estimate until the log determinant decreases by less than
        ``tolerance``, and keeps the best result. Raises ``ConvergenceError`` after ``max_steps``.
        """
        fits = materialize(self._starts(points), "fits")
        converged_fits = []
        for step in count():
            if step == max_steps:
                raise ConvergenceError(
                    f"some determinants still fall after {max_steps} steps"
                )
            updated_fits = self._concentrate(points, fits).selectExpr(
                "* EXCEPT (before)", f"before - log_det >= {tolerance} AS moving"
            )
            fits_snapshot = snapshot(updated_fits, "fits", moving="count_if(moving)")
            converged_fits.append(fits_snapshot.table.filter("NOT moving"))
            fits = fits_snapshot.table.filter("moving")
            if not fits_snapshot.measures["moving"]:
                break
        sum_columns_sql = ", ".join(self.terms)
        best_sums_df = (
            reduce(DataFrame.union, converged_fits)
            .groupBy("cohort")
            .agg(
                F.expr(
                    f"min_by(struct({sum_columns_sql}), struct(log_det, start)) AS best"
                )
            )
            .select("cohort", "best.*")
        )
        return materialize(
            self._estimate(best_sums_df, self._consistency(self.support)), "fits"
        )

    def distances(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Join the points to their cohort's fit, and add the squared Mahalanobis ``distance``."""
        whitening_exprs = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self.axes
        ]
        distance_sql = " + ".join(f"z{i} * z{i}" for i in self.axes)
        joined_df = skew_join(points, fits, ["cohort"])
        return joined_df.selectExpr(
            "*", *whitening_exprs, f"{distance_sql} AS distance"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial fits per cohort: a classical one and a median-centred diagonal one."""
        # Rounding bounds the number of distinct values that an exact median has to buffer.
        medians = [F.expr(f"median(round(x{i}, 2)) AS median{i}") for i in self.axes]
        sums_df = points.groupBy("cohort").agg(*self._sums(), *medians)
        median_fit = {f"m{i}": f"median{i}" for i in self.axes}
        median_fit |= {
            f"l{i}_{j}": f"{self.floors[i] if i == j else 0}D" for i, j in self.pairs
        }
        return (
            self._estimate(sums_df)
            .selectExpr("*", "explode(array('ball', 'classical')) AS start")
            .selectExpr(
                "cohort",
                "start",
                *[
                    f"IF(start = 'ball', {expr}, {name}) AS {name}"
                    for name, expr in median_fit.items()
                ],
                "double('Infinity') AS log_det",
            )
        )

    def _concentrate(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Run one C-step: refit on the points nearest to each fit.

        Points are pre-aggregated by distance bucket before the shuffle, so no task has to hold a
        whole cohort. The bucket at the support cutoff gets a fractional weight.
        """
        buckets_df = (
            self.distances(points, fits.drop(*self.terms))
            .groupBy(
                "cohort",
                "start",
                F.expr("log_det AS before"),
                F.expr(f"{_DISTANCE_BUCKET_SQL} AS ring"),
            )
            .agg(*self._sums())
        )
        cohort_size_sql = "sum(n) OVER (PARTITION BY cohort, start)"
        preceding_count_sql = (
            "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n"
        )
        weight_sql = f"least(1, greatest(0, (ceil({self.support}D * {cohort_size_sql}) - ({preceding_count_sql})) / n))"
        return self._estimate(
            buckets_df.selectExpr("*", f"{weight_sql} AS share")
            .groupBy("cohort", "start", "before")
            .agg(*[F.expr(f"sum(share * {name}) AS {name}") for name in self.terms])
        )

    def _sums(self, condition: str = "true") -> list[Column]:
        terms = self.terms.items()
        return [
            F.expr(f"sum(IF({condition}, {term}, 0)) AS {name}") for name, term in terms
        ]

    def _estimate(self, sums_df: DataFrame, scale: float = 1.0) -> DataFrame:
        """Add the mean, the scaled and regularised covariance, and its Cholesky factor."""
        columns = [f"s{i} / n AS m{i}" for i in self.axes]
        for i, j in self.pairs:
            variance_floor = self.floors[i] ** 2 * (i == j)
            columns.append(
                f"{scale!r}D * (s{i}_{j} / n - m{i} * m{j}) + {variance_floor!r}D AS c{i}_{j}"
            )
        return self._factorize(sums_df.selectExpr("*", *columns))

    def _factorize(self, fits: DataFrame) -> DataFrame:
        """Add the Cholesky factor of the covariance (``c0_0``, ...) and ``log_det``.

        Materialize the result before filtering on it: the entries depend on each other, and Spark
        would inline each one's full expression into the predicate.
        """
        columns = []
        for i, j in self.pairs:
            residual_sql = f"c{i}_{j}" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry_sql = (
                f"sqrt({residual_sql})" if i == j else f"({residual_sql}) / l{j}_{j}"
            )
            columns.append(f"{entry_sql} AS l{i}_{j}")
        diagonal_product_sql = " * ".join(f"l{i}_{i}" for i in self.axes)
        return fits.selectExpr(
            "*", *columns, f"2 * ln({diagonal_product_sql}) AS log_det"
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance correction factor for the central ``fraction`` of normal data."""
        dimensions = len(self.axes)
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )


def chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shapes = (degrees_of_freedom / 2 + term for term in range(100 + int(2 * x)))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 100.0 + 2 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, degrees_of_freedom) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high
