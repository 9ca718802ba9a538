"""Reference implementations of the iterative and statistical plans on flattened hardware metrics."""

import math
from fractions import Fraction
from functools import cache
from itertools import accumulate
from statistics import fmean, stdev

import numpy as np

from tests.plain.parsing import PLAUSIBLE_MS_RANGE, table
from tests.support import HOUR, group_by_key


@cache
def all_series(data_dir):
    """Return the (time, value) samples for each (host, context, metric), sorted by time."""
    series = {}
    for row in table(data_dir, "flat_metrics"):
        key, value = (row["remote_addr"], row["context_id"], row["metric_id"]), row[
            "metric_value"
        ]
        if (
            None not in (*key, value)
            and math.isfinite(value)
            and row["time_ms"] in PLAUSIBLE_MS_RANGE
        ):
            samples = series.setdefault(key, {})
            samples[row["time_ms"]] = max(value, samples.get(row["time_ms"], value))
    return {key: sorted(samples.items()) for key, samples in series.items()}


def get_metric_series(data_dir, metric):
    return {
        key[:2]: samples
        for key, samples in all_series(data_dir).items()
        if key[2] == metric
    }


def clip(values):
    remaining, iterations = values, 0
    while min(remaining) < max(remaining):
        mean, stddev = fmean(remaining), stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(values) - len(remaining),
                iterations,
                mean,
                stddev,
            )
        remaining, iterations = inliers, iterations + 1
    return len(remaining), len(values) - len(remaining), iterations, remaining[0], 0.0


def clipped_baselines(data_dir):
    return [
        (*key, *clip([value for _, value in samples]))
        for key, samples in all_series(data_dir).items()
    ]


def segment_series(samples):
    """Split a series at level shifts using binary segmentation with exact arithmetic."""
    n = len(samples)
    cumsum = [0, *accumulate(Fraction(repr(value)) for _, value in samples)]
    if n >= 12:
        k = max(
            range(6, n - 5),
            key=lambda k: cumsum[k] ** 2 / k + (cumsum[n] - cumsum[k]) ** 2 / (n - k),
        )
        if round(abs(cumsum[k] / k - (cumsum[n] - cumsum[k]) / (n - k)), 6) >= 3:
            return segment_series(samples[:k]) + segment_series(samples[k:])
    return [(samples[0][0] * 1000, samples[-1][0] * 1000, n, float(cumsum[n] / n))]


def level_shifts(data_dir):
    for key, samples in get_metric_series(data_dir, "IntakeCelsius").items():
        yield from ((*key, *segment) for segment in segment_series(samples))


def host_anomaly_scores(data_dir):
    metrics = ("IntakeCelsius", "CoreCelsius", "FanRpm", "OutputWatts")
    samples = [
        (host, ms // HOUR * HOUR * 1000, metric, value)
        for (host, _, metric), series in all_series(data_dir).items()
        for ms, value in series
    ]
    means = {
        key: fmean(row[3] for row in rows)
        for key, rows in group_by_key(samples, lambda row: row[:3]).items()
    }
    host_hours = [
        host_hour
        for host_hour in {key[:2] for key in means}
        if all((*host_hour, metric) in means for metric in metrics)
    ]
    if len(host_hours) < 5:
        return [(*host_hour, None, None) for host_hour in host_hours]
    vectors = np.array(
        [
            [means[(*host_hour, metric)] for metric in metrics]
            for host_hour in host_hours
        ]
    )
    centred = vectors - vectors.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(vectors.T)) * centred).sum(axis=1)
    return [
        (*host_hour, score, score > 18.467)
        for host_hour, score in zip(host_hours, scores.tolist())
    ]
