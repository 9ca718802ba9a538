"""Cluster hosts by the shape of their daily load profile."""

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.numbers import is_finite
from millrace.functions.times import hour_of_day
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.metrics import OUTPUT_WATTS, get_component_samples
from millrace.storage import files

_log = logging.getLogger(__name__)

_HOSTS_PER_TASK = 100_000
_SEED = 24


def compute_daily_profiles(flat_df: DataFrame) -> DataFrame:
    """Compute each host's mean power by UTC hour of day, standardised to zero mean and unit variance.

    Excludes hosts with a missing hour and hosts whose hourly means are constant within floating-point error.
    """
    hourly_power = aggregate(
        get_component_samples(flat_df, OUTPUT_WATTS),
        ["remote_addr", f"{hour_of_day('time_ms')} AS hour"],
        watts="avg(metric_value)",
        sample_count="count(*)",
    )
    host_stats = aggregate(
        hourly_power,
        ["remote_addr"],
        sample_count="sum(sample_count)",
        curve="sort_array(collect_list(struct(hour, watts))).watts",
        mean="avg(watts)",
        deviation="stddev_pop(watts)",
    )
    valid_hosts = host_stats.filter(
        f"size(curve) = 24 AND deviation > 1e-13 * abs(mean) AND {is_finite('deviation')}"
    )
    return valid_hosts.selectExpr(
        "remote_addr",
        "sample_count",
        "transform(curve, watts -> (watts - mean) / deviation) AS profile",
    )


@dataclass(frozen=True)
class ProfileClusters:
    """K-means centroids of the load profiles, indexed by cluster id."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, clusters: int = 4, max_iterations: int = 300
    ) -> "ProfileClusters":
        """Run k-means to convergence. Returns fewer clusters if there are too few distinct profiles.

        Seeded initialisation depends on partitioning and row order, so the input is repartitioned and sorted
        deterministically.
        """
        host_count = profiles.count()
        if not host_count:
            return cls([])
        partitioned = profiles.repartition(
            ceil(host_count / _HOSTS_PER_TASK), "remote_addr"
        )
        vectors = partitioned.sortWithinPartitions("remote_addr").select(
            array_to_vector("profile").alias("features")
        )
        model = KMeans(k=clusters, seed=_SEED, maxIter=max_iterations, tol=1e-9).fit(
            vectors
        )
        if model.summary.numIter >= max_iterations:
            _log.warning(
                "The cluster centres were still moving after %d iterations",
                max_iterations,
            )
        return cls(sorted(centre.tolist() for centre in model.clusterCenters()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileClusters":
        """Read clusters written by `save`."""
        return cls(**files.load_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a JSON file."""
        files.save_json(spark, path, {"centres": self.centres})

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each host's nearest cluster and its Euclidean distance to that cluster's centroid."""
        centres_sql = ", ".join(
            f"array({', '.join(f'{value!r}d' for value in centre)})"
            for centre in self.centres
        )
        squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
        distances_sql = f"""transform(CAST(array({centres_sql}) AS ARRAY<ARRAY<DOUBLE>>),
                                  centre -> sqrt(reduce({squared_diffs}, 0d, (total, square) -> total + square)))"""
        return with_columns(profiles, distances=distances_sql).selectExpr(
            "remote_addr",
            "sample_count",
            "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
            "array_min(distances) AS centre_distance",
        )
