"""Fan wear classifier trained on labels from technician inspections.

A worn fan runs progressively slower and less steadily than expected for its CPU temperature. The model applies linear
discriminant analysis (LDA) to features that capture this. It needs only per-class moments, so one pass over the fans
trains the final model and the models for all cross-validation folds.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from math import log

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.cooling import align_fans_with_cpu_temperature
from millrace.functions.times import DAY_MS
from millrace.models.moments import (
    Moments,
    compute_group_moments,
    pool_moments,
    projection_sql,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.groups import last_per_key
from millrace.operators.metrics import COMPONENT_KEY
from millrace.session import reliable_checkpoint
from millrace.storage import files

# Scale at which each feature starts to saturate under tanh, which limits the influence of outliers.
_FEATURE_SCALES = {
    "daily_drift": 0.05,
    "gain_per_degree": 0.05,
    "unevenness": 0.2,
    "stopped_share": 0.2,
}
FEATURES = tuple(_FEATURE_SCALES)

# Added to each feature's variance to keep the covariance matrix invertible when a feature is constant.
_RIDGE_PENALTY = 1e-4


def compute_fan_features(samples: DataFrame) -> DataFrame:
    """Return one feature row per fan, based on a least-squares regression of speed on temperature and time.

    Three features are the two coefficients and the RMSE, each divided by mean speed. The fourth is the fraction of
    samples in which the fan is stopped. Features that cannot be estimated from the samples default to 0.
    """
    aligned_samples = align_fans_with_cpu_temperature(samples).selectExpr(
        *COMPONENT_KEY,
        "fan_rpm AS speed",
        "core_celsius AS heat",
        f"unix_millis(sample_ts) / {DAY_MS} AS time",
    )
    running_filter = "FILTER (WHERE speed > 0 AND heat IS NOT NULL)"
    variables = ("speed", "heat", "time")
    fans = aggregate(
        aligned_samples,
        COMPONENT_KEY,
        stopped_share="avg(int(speed <= 0))",
        mean_speed=f"avg(speed) {running_filter}",
        **{
            f"{x}_{y}": f"covar_pop({x}, {y}) {running_filter}"
            for i, x in enumerate(variables)
            for y in variables[i:]
        },
    )
    # Partial out temperature from speed and time, then regress the speed residuals on the time residuals.
    fans = with_columns(
        fans,
        gain="coalesce(try_divide(speed_heat, heat_heat), 0)",
        time_per_degree="coalesce(try_divide(heat_time, heat_heat), 0)",
    )
    fans = with_columns(fans, shared="speed_time - gain * heat_time")
    fans = with_columns(
        fans,
        drift="coalesce(try_divide(shared, time_time - time_per_degree * heat_time), 0)",
    )
    fans = with_columns(
        fans,
        daily_drift="drift / mean_speed",
        gain_per_degree="(gain - drift * time_per_degree) / mean_speed",
        unevenness="sqrt(greatest(speed_speed - gain * speed_heat - drift * shared, 0)) / mean_speed",
    )
    return fans.selectExpr(
        *COMPONENT_KEY,
        *(
            f"coalesce(nanvl(tanh({name} / {scale}), 0), 0) AS {name}"
            for name, scale in _FEATURE_SCALES.items()
        ),
    )


def get_latest_labels(inspections: DataFrame) -> DataFrame:
    """Return the latest non-null `worn` label for each inspected fan."""
    labelled = inspections.dropna(subset=[*COMPONENT_KEY, "worn"])
    return last_per_key(
        labelled, COMPONENT_KEY, ["inspected_ts", "inspection_id"]
    ).select(*COMPONENT_KEY, "worn")


@dataclass(frozen=True)
class WearModel:
    """A linear model of the log-odds of wear over `FEATURES`. The default model scores every fan as 0.5."""

    origin: tuple[float, ...] = (0.0,) * len(FEATURES)
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    prior_log_odds: float = 0.0

    @classmethod
    def from_moments(cls, worn: Moments | None, healthy: Moments | None) -> "WearModel":
        """Fit a linear discriminant from class moments, or return the default model if either class is missing."""
        if worn is None or healthy is None:
            return cls()
        covariance = (worn.scatter + healthy.scatter) / (worn.count + healthy.count)
        weights = np.linalg.solve(
            covariance + _RIDGE_PENALTY * np.eye(len(FEATURES)),
            worn.mean - healthy.mean,
        )
        origin = (worn.mean + healthy.mean) / 2
        return cls(
            tuple(origin.tolist()),
            tuple(weights.tolist()),
            log(worn.count / healthy.count),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WearModel":
        """Read a model written by `save`."""
        params = files.load_json(spark, path)
        return cls(
            tuple(params["origin"]), tuple(params["weights"]), params["prior_log_odds"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.save_json(spark, path, {"features": FEATURES, **asdict(self)})

    def probability(self) -> str:
        """Return a SQL expression that computes the wear probability from the `FEATURES` columns."""
        log_odds = f"{projection_sql(FEATURES, self.origin, self.weights)} + double('{self.prior_log_odds}')"
        return f"1 / (1 + exp(-({log_odds})))"

    def score(self, samples: DataFrame) -> DataFrame:
        """Compute `wear_score` for every fan in the given samples."""
        return compute_fan_features(samples).selectExpr(
            *COMPONENT_KEY, f"{self.probability()} AS wear_score"
        )


@dataclass(frozen=True)
class FanWearResult:
    """The model trained on all labels, and each fan's out-of-fold score from a model trained without its host."""

    model: WearModel
    scores: DataFrame
    worn_count: int
    sound_count: int

    def quality(self) -> dict[str, float | None]:
        """Return the ROC AUC of the out-of-fold scores and the label count for each class."""
        auc = None
        if self.worn_count and self.sound_count:
            labelled = self.scores.filter("worn IS NOT NULL").selectExpr(
                "wear_score", "double(worn) AS label"
            )
            auc = BinaryClassificationEvaluator(rawPredictionCol="wear_score").evaluate(
                labelled
            )
        return {
            "held_out_auc": auc,
            "worn_count": self.worn_count,
            "sound_count": self.sound_count,
        }


def train_fan_wear_model(
    samples: DataFrame, inspections: DataFrame, n_folds: int = 10
) -> FanWearResult:
    """Train and cross-validate. Hosts are split into `n_folds` folds, each scored by a model trained on the rest."""
    labelled = compute_fan_features(samples).join(
        get_latest_labels(inspections), list(COMPONENT_KEY), "left"
    )
    fans = reliable_checkpoint(
        with_columns(labelled, fold=f"pmod(xxhash64(remote_addr), {n_folds})")
    )
    moments = compute_group_moments(
        fans.filter("worn IS NOT NULL"), ["fold", "worn"], FEATURES
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {WearModel.from_moments(*_pool_class_moments(moments, without_fold=fold)).probability()}"
        for fold in range(n_folds)
    )
    # Floating-point summation order varies between runs, so round to nine decimals for reproducible scores.
    scores = fans.selectExpr(
        *COMPONENT_KEY, "worn", f"round(CASE fold {when_clauses} END, 9) AS wear_score"
    )
    class_moments = _pool_class_moments(moments)
    return FanWearResult(
        WearModel.from_moments(*class_moments),
        scores,
        *(group.count if group else 0 for group in class_moments),
    )


def _pool_class_moments(
    moments: Mapping[tuple, Moments], without_fold: int | None = None
) -> list[Moments | None]:
    """Return the moments of the worn and healthy classes, pooled over all folds except `without_fold`."""
    return [
        pool_moments(
            moments[fold, worn]
            for fold, worn in sorted(moments)
            if worn == label and fold != without_fold
        )
        for label in (True, False)
    ]
