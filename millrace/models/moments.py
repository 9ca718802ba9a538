"""Feature means and covariances, the sufficient statistics for the linear models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from millrace.operators.frames import aggregate


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of feature vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


def compute_group_moments(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of each non-empty group in one aggregation. `keys` must have low cardinality."""
    covariances_sql = ", ".join(
        f"covar_pop({x}, {y})" for x in features for y in features
    )
    group_stats = aggregate(
        rows,
        keys,
        n="count(*)",
        mean=f"array({', '.join(f'avg({feature})' for feature in features)})",
        covariance=f"array({covariances_sql})",
    )
    return {
        tuple(key): Moments(
            n, np.array(mean), n * np.reshape(covariance, (len(features), -1))
        )
        for *key, n, mean, covariance in group_stats.filter("n > 0").collect()
    }


def pool_moments(groups: Iterable[Moments]) -> Moments | None:
    """Merge per-group moments into overall moments. Returns None if `groups` is empty."""
    groups = list(groups)
    if not groups:
        return None
    count = sum(group.count for group in groups)
    mean = sum(group.count * group.mean for group in groups) / count
    scatter = sum(
        group.scatter + group.count * np.outer(group.mean - mean, group.mean - mean)
        for group in groups
    )
    return Moments(count, mean, scatter)


def projection_sql(
    features: Sequence[str], origin: Sequence[float], weights: Sequence[float]
) -> str:
    """Build SQL for the dot product of `weights` and the features centred on `origin`."""
    terms = (
        f"({feature} - double('{centre}')) * double('{weight}')"
        for feature, centre, weight in zip(features, origin, weights, strict=True)
    )
    return f"({' + '.join(terms)})"
