"""Multivariate anomaly detection on each host's hourly temperatures, fan speed and power."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import literal
from millrace.functions.times import utc_hour
from millrace.models.moments import compute_group_moments, projection_sql
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.metrics import (
    CORE_CELSIUS,
    FAN_RPM,
    INTAKE_CELSIUS,
    OUTPUT_WATTS,
    get_numeric_samples,
)
from millrace.storage import files

METRICS = (INTAKE_CELSIUS, CORE_CELSIUS, FAN_RPM, OUTPUT_WATTS)

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467

# Relative standard deviations and correlation matrix eigenvalues below this are treated as floating-point error.
_EPSILON = 1e-12


def compute_hourly_host_metrics(samples: DataFrame) -> DataFrame:
    """Return each host's hourly means of the four metrics, dropping hours where any metric is missing."""
    means = {
        metric: f"avg(metric_value) FILTER (WHERE metric_id = {literal(metric)})"
        for metric in METRICS
    }
    hourly_metrics = aggregate(
        get_numeric_samples(samples, METRICS),
        ["remote_addr", f"{utc_hour('time_ms')} AS hour_start"],
        **means,
    )
    return hourly_metrics.dropna(subset=list(METRICS))


@dataclass(frozen=True)
class HostModel:
    """The mean and sample covariance of `METRICS`; both are None if there were too few training rows."""

    mean: list[float] | None = None
    covariance: list[list[float]] | None = None

    @classmethod
    def fit(cls, hourly_metrics: DataFrame) -> "HostModel":
        """Fit the model on the output of `compute_hourly_host_metrics`, weighting all rows equally."""
        moments = compute_group_moments(hourly_metrics, [], METRICS).get(())
        if moments is None or moments.count <= len(METRICS):
            return cls()
        return cls(
            moments.mean.tolist(), (moments.scatter / (moments.count - 1)).tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HostModel":
        """Read a model written by `save`."""
        return cls(**files.load_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.save_json(spark, path, asdict(self))

    def score(
        self, hourly_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Score each host-hour by squared Mahalanobis distance from the mean, or null if the covariance is singular."""
        whitening = self._whitening()
        if whitening is None:
            distance = "double(NULL)"
        else:
            distance = " + ".join(
                f"pow({projection_sql(METRICS, self.mean, axis)}, 2)"
                for axis in whitening
            )
        scored = hourly_metrics.selectExpr(
            "remote_addr", "hour_start", f"{distance} AS anomaly_score"
        )
        return with_columns(scored, is_anomaly=f"anomaly_score > {threshold}")

    def _whitening(self) -> np.ndarray | None:
        """Return the whitening matrix, which decorrelates the metrics and scales them to unit variance.

        It is derived from the correlation matrix so that the singularity check does not depend on units.
        """
        if self.covariance is None:
            return None
        covariance = np.array(self.covariance)
        stddevs = np.sqrt(np.diag(covariance))
        if not (
            np.isfinite(covariance).all()
            and (stddevs > _EPSILON * np.abs(self.mean)).all()
        ):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        return (
            None
            if eigenvalues.min() < _EPSILON
            else (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
        )
