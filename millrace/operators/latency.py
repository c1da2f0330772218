"""A linear model that predicts bulk request latency from document count and request size."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.functions.quoting import constant
from millrace.operators.frames import aggregate, with_columns

FEATURES = ("documents", "request_bytes")


def get_timed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the distinct attempts with HTTP status 200 and a known size and duration."""
    condition = "http_status = 200 AND took_ms IS NOT NULL AND request_bytes IS NOT NULL AND entries IS NOT NULL"
    columns = (
        "batch_id",
        "attempt",
        "sent_at",
        "array_size(entries) AS documents",
        "request_bytes",
        "took_ms",
    )
    return attempts.where(condition).selectExpr(*columns).distinct()


@dataclass(frozen=True)
class LatencyModel:
    """An intercept plus milliseconds per unit of each feature. ``fixed_ms`` is None if there was no training data."""

    fixed_ms: float | None
    ms_per_unit: dict[str, float]

    @classmethod
    def fit(cls, training_df: DataFrame) -> LatencyModel:
        """Fit by least squares, using a single aggregation of means and covariances.

        Features are scaled to unit variance, and constant or collinear ones get the minimum-norm solution.
        """

        def covariances_expr(column: str) -> str:
            return f"array({', '.join(f'covar_pop({feature}, {column})' for feature in FEATURES)})"

        moments = aggregate(
            training_df,
            mean_ms="avg(took_ms)",
            means=f"array({', '.join(f'avg({feature})' for feature in FEATURES)})",
            covariance=f"array({', '.join(map(covariances_expr, FEATURES))})",
            with_target=covariances_expr("took_ms"),
        ).first()
        if moments.mean_ms is None:
            return cls(None, {})
        covariance = np.array(moments.covariance)
        scale = np.where(
            covariance.diagonal() > 0, np.sqrt(np.abs(covariance.diagonal())), 1.0
        )
        scaled_weights, *_ = np.linalg.lstsq(
            covariance / np.outer(scale, scale),
            moments.with_target / scale,
            rcond=1e-12,
        )
        weights = scaled_weights / scale
        return cls(
            float(moments.mean_ms - weights @ moments.means),
            dict(zip(FEATURES, weights.tolist())),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, clamped to a minimum of zero."""
        if self.fixed_ms is None:
            return with_columns(requests, predicted_ms="double(NULL)")
        terms = [
            f"{constant(weight)} * {feature}"
            for feature, weight in self.ms_per_unit.items()
        ]
        return with_columns(
            requests,
            predicted_ms=f"greatest({' + '.join([constant(self.fixed_ms), *terms])}, 0D)",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model_json = json.dumps(asdict(self))
        if storage.write_text_if_absent(spark, path, model_json) != model_json:
            raise FileExistsError(f"{path} already holds another model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatencyModel:
        return cls(**json.loads(storage.read_text(spark, path)))
