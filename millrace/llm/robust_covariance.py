"""Minimum covariance determinant (MCD) estimation for any number of groups, using only built-in expressions.

A group's estimate is the mean and covariance of the most tightly clustered half of its vectors.
It is fitted by concentration steps (Rousseeuw and Van Driessen, 1999) from the coordinatewise median,
scaled for consistency under normality, and reweighted once. Each step is one aggregation: vectors are
summed into distance bins (the ``shell`` column), and the nearest bins give the next estimate, so a
group's vectors are never sorted or collected.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from millrace.llm.frames import join_salted, stage
from millrace.operators.frames import aggregate, with_columns

# The fraction of a group used for the raw estimate, and the fraction of Gaussian data included by reweighting.
SUPPORT_FRACTION = 0.5
REWEIGHTED_SUPPORT_FRACTION = 0.975

# Number of bins per unit of log1p(squared distance). Ties and near ties enter a subset together.
BINS_PER_LOG_UNIT = 64

# A group has converged when a step reduces its determinant by less than this fraction.
TOLERANCE = 0.01

# A model takes under 1 kB for up to ten dimensions.
MAX_BROADCAST_MODELS = 20_000


class RobustCovariance:
    """Fit a robust mean and covariance for each ``scope`` value that has at least ``min_rows`` vectors.

    ``columns`` must hold integers, so that their sums do not depend on row order. ``ridge`` is added
    to every variance, which keeps the covariance invertible when half of a group has identical values.
    ``weight`` is a SQL expression for the number of identical vectors a row represents, a positive integer.
    """

    def __init__(
        self,
        vectors: DataFrame,
        columns: Sequence[str],
        ridge: float,
        min_rows: int = 1,
        weight: str = "1",
    ):
        self._columns = list(columns)
        self._ridge = float(ridge)
        self._weight = weight
        medians = ", ".join(
            f"percentile({column}, 0.5, {weight})" for column in columns
        )
        initial_models = aggregate(
            vectors, "scope", n=f"sum({weight})", centre=f"array({medians})"
        ).where(f"n >= {min_rows}")
        identity = ", ".join(
            f"{(i == j) / self._ridge}D" for i, j in product(columns, repeat=2)
        )
        self.models = stage(
            with_columns(
                initial_models,
                precision=f"array({identity})",
                log_det="double('inf')",
                moving="true",
            )
        )
        self._count = self.models.count()

        while not (unconverged := self.models.where("moving")).isEmpty():
            updated = self._estimate(
                vectors, unconverged, f"inside < {SUPPORT_FRACTION} * n"
            )
            self.models = stage(self.models.where("NOT moving").unionByName(updated))
        max_bin = _distance_bin(
            f"{chi_squared_quantile(REWEIGHTED_SUPPORT_FRACTION, len(columns))}D"
        )
        reweighted = self._estimate(
            vectors,
            self.models,
            f"shell <= {max_bin} OR inside = 0",
            REWEIGHTED_SUPPORT_FRACTION,
        )
        self.models = stage(reweighted.drop("moving"))

    def distances(self, vectors: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``squared_distance`` to each vector, dropping those whose scope has no model."""
        return self._measure(vectors, self.models).select(
            *vectors.columns, "squared_distance"
        )

    def _measure(self, vectors: DataFrame, models: DataFrame) -> DataFrame:
        if self._count <= MAX_BROADCAST_MODELS:
            joined = vectors.join(broadcast(models), "scope")
        else:
            hashed = vectors.withColumn("lot", xxhash64(*vectors.columns))
            joined = join_salted(hashed, models, "scope", deal_by="lot", counts=models)
        deviations = [
            f"({column} - centre[{i}])" for i, column in enumerate(self._columns)
        ]
        terms = (
            f"precision[{cell}] * {a} * {b}"
            for cell, (a, b) in enumerate(product(deviations, repeat=2))
        )
        return with_columns(
            joined, squared_distance=f"greatest(0D, {' + '.join(terms)})"
        )

    def _estimate(
        self,
        vectors: DataFrame,
        models: DataFrame,
        bin_filter: str,
        support: float = SUPPORT_FRACTION,
    ) -> DataFrame:
        """Refit the models on the bins matching ``bin_filter``. ``inside`` counts the vectors in closer bins."""
        columns, size = self._columns, len(self._columns)
        terms = {"weight": "1D"} | {
            f"s{i}": f"double({column})" for i, column in enumerate(columns)
        }
        for i, j in combinations_with_replacement(range(size), 2):
            terms[f"s{i}_{j}"] = f"double({columns[i]}) * {columns[j]}"
        binned = with_columns(
            self._measure(vectors, models),
            shell=_distance_bin("squared_distance"),
            before="log_det",
        )
        sums = {name: f"sum({term} * ({self._weight}))" for name, term in terms.items()}
        bins = aggregate(binned, "scope", "n", "before", "shell", **sums)
        bins = with_columns(
            bins, inside="sum(weight) OVER (PARTITION BY scope ORDER BY shell) - weight"
        ).where(bin_filter)
        means = aggregate(
            bins,
            "scope",
            "n",
            "before",
            **{name: f"sum({name}) / sum(weight)" for name in terms},
        )

        # Correct for the reduced variance of a truncated normal distribution.
        consistency_factor = support / chi_squared_cdf(
            chi_squared_quantile(support, size), size + 2
        )
        covariance = ", ".join(
            f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {(i == j) * self._ridge}D"
            for i, j in product(range(size), repeat=2)
        )
        centre = f"array({', '.join(f's{i}' for i in range(size))}) AS centre"
        inverse = _invert(f"array({covariance})", size)
        updated = means.selectExpr(
            "scope", "n", "before", centre, f"inline(array({inverse}))"
        )
        return with_columns(updated, moving=f"before - log_det > {TOLERANCE}").drop(
            "before"
        )


def _distance_bin(squared_distance: str) -> str:
    return f"floor({BINS_PER_LOG_UNIT} * log1p({squared_distance}))"


def _invert(matrix: str, size: int) -> str:
    """Build SQL that inverts a row-major positive definite matrix by Gauss-Jordan elimination.

    The expression evaluates to a struct of the inverse (``precision``) and the log-determinant (``log_det``).
    """
    row = f"(cell DIV {size})"
    column = f"(cell % {size})"
    cells = "state.precision"
    pivot, row_entry, column_entry = (
        f"{cells}[int({i} * {size} + {j})]"
        for i, j in (("k", "k"), (row, "k"), ("k", column))
    )
    eliminated = f"""transform({cells}, (value, cell) -> CASE
        WHEN {row} = k AND {column} = k THEN 1 / value
        WHEN {row} = k THEN value / {pivot}
        WHEN {column} = k THEN -value / {pivot}
        ELSE value - {row_entry} * {column_entry} / {pivot} END)"""
    return f"""aggregate(sequence(0, {size - 1}), named_struct('precision', {matrix}, 'log_det', 0D),
        (state, k) -> named_struct('precision', {eliminated}, 'log_det', state.log_det + ln({pivot})))"""


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF at ``value`` for ``dof`` degrees of freedom, using the incomplete gamma series."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of :func:`chi_squared_cdf` to three decimal places."""
    thousandths = range(1, 500_000)
    return (
        thousandths[
            bisect_left(
                thousandths, probability, key=lambda x: chi_squared_cdf(x / 1000, dof)
            )
        ]
        / 1000
    )
