"""Tests for model properties beyond accuracy: no data leakage, unit invariance and persistence."""

import os
import random
from datetime import date

import pytest

from millrace.models.fan_wear import WearModel, train_fan_wear_model
from millrace.models.host_anomalies import METRICS, HostModel
from millrace.models.load_profiles import ProfileClusters, compute_daily_profiles
from millrace.models.power_forecast import (
    forecast_day,
    compute_forecast_error,
    compute_hourly_power,
)
from millrace.operators.frames import with_columns
from millrace.plans.dataset import Dataset
from tests.support import (
    HOUR,
    assert_same_rows,
    column,
    make_flat_samples,
    collect_tuples,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_wear_model_detects_wear_on_held_out_hosts(spark):
    dataset = Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    eval_metrics = train_fan_wear_model(
        dataset.table("flat_metrics"), dataset.table("fan_inspections")
    ).quality()
    assert min(eval_metrics["worn_count"], eval_metrics["sound_count"]) >= 50
    assert eval_metrics["held_out_auc"] >= 0.9


def test_fan_scores_have_no_label_leakage_from_same_host(sample):
    metrics_df = sample.table("flat_metrics")
    inspections_df = sample.table("fan_inspections")
    scores_df = train_fan_wear_model(metrics_df, inspections_df).scores
    host_filter = (
        f"remote_addr = '{column(scores_df.filter('worn'), 'remote_addr')[0]}'"
    )
    flipped_scores_df = train_fan_wear_model(
        metrics_df, with_columns(inspections_df, worn=f"worn != ({host_filter})")
    ).scores
    assert_same_rows(
        flipped_scores_df.filter(host_filter).drop("worn"),
        scores_df.filter(host_filter).drop("worn"),
        tolerance=0,
    )
    assert column(flipped_scores_df, "wear_score") != column(scores_df, "wear_score")


def test_single_class_labels_give_neutral_scores_and_no_auc(sample):
    training_result = train_fan_wear_model(
        sample.table("flat_metrics"), sample.table("fan_inspections").filter("worn")
    )
    assert set(column(training_result.scores, "wear_score")) == {0.5}
    assert training_result.quality()["held_out_auc"] is None


def test_saved_wear_model_scores_unseen_fans(spark, sample, tmp_path):
    train_fan_wear_model(
        sample.table("flat_metrics"), sample.table("fan_inspections")
    ).model.save(spark, f"{tmp_path}/m")
    samples = []
    for hour in range(120):
        celsius = 50 + hour % 12
        samples.append(("new", "core", "CoreCelsius", hour * HOUR, celsius))
        samples.append(("new", "sound", "FanRpm", hour * HOUR, 70 * celsius))
        samples.append(
            ("new", "slowing", "FanRpm", hour * HOUR, 70 * celsius * (1 - hour / 600))
        )
    scores_df = WearModel.load(spark, f"{tmp_path}/m").score(
        make_flat_samples(spark, samples)
    )
    scores_by_fan = dict(collect_tuples(scores_df.drop("remote_addr")))
    assert scores_by_fan["sound"] < 0.5 < scores_by_fan["slowing"]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(8)
    rows = [(f"host{n}", n, *(rng.gauss(50, 5) for _ in METRICS)) for n in range(40)]
    return spark.createDataFrame(rows, ["remote_addr", "hour_start", *METRICS]).cache()


def test_anomaly_scores_are_unchanged_by_save_load_and_unit_conversion(
    spark, vectors, tmp_path
):
    rescaled_df = with_columns(
        vectors, OutputWatts="OutputWatts * 1e9", CoreCelsius="CoreCelsius * 1.8 + 32"
    )
    HostModel.fit(rescaled_df).save(spark, f"{tmp_path}/m")
    assert_same_rows(
        HostModel.load(spark, f"{tmp_path}/m").score(rescaled_df),
        HostModel.fit(vectors).score(vectors),
    )


@pytest.mark.parametrize(
    ("count", "fan_rpm"),
    [
        (4, "FanRpm"),
        (40, "0.1d"),
        (40, "3 * CoreCelsius - IntakeCelsius"),
        (40, "0.1 * FanRpm / FanRpm"),
    ],
)
def test_too_few_samples_or_collinear_features_give_null_scores(
    vectors, count, fan_rpm
):
    features_df = with_columns(vectors.filter(f"hour_start < {count}"), FanRpm=fan_rpm)
    assert set(
        collect_tuples(
            HostModel.fit(features_df)
            .score(features_df)
            .select("anomaly_score", "is_anomaly")
        )
    ) == {(None, None)}


def test_clusters_are_independent_of_input_partitioning(spark, sample, tmp_path):
    profiles_df = compute_daily_profiles(sample.table("flat_metrics")).cache()
    ProfileClusters.fit(profiles_df.repartition(3)).save(spark, f"{tmp_path}/c")
    assert ProfileClusters.load(spark, f"{tmp_path}/c") == ProfileClusters.fit(
        profiles_df
    )


def test_clustering_is_scale_invariant_and_excludes_constant_or_incomplete_profiles(
    spark,
):
    watts_by_host = {
        "small": range(24),
        "large": range(0, 2400, 100),
        "flat": [0.1] * 24,
        "gappy": range(23),
    }
    samples = [
        (host, "a", "OutputWatts", hour * HOUR, watts)
        for host in watts_by_host
        for hour, watts in enumerate(watts_by_host[host])
    ]
    profiles_df = compute_daily_profiles(make_flat_samples(spark, samples)).cache()
    assignments_df = ProfileClusters.fit(profiles_df, clusters=2).assign(profiles_df)
    assert_same_rows(
        assignments_df.drop("cluster_id"), [("small", 24, 0.0), ("large", 24, 0.0)]
    )


def test_forecast_holds_out_target_day_for_evaluation(spark):
    def make_power_history(last_day_watts):
        watts = [100 + 200 * (hour % 24 >= 12) for hour in range(96)] + [
            last_day_watts
        ] * 24
        return compute_hourly_power(
            make_flat_samples(
                spark,
                [
                    ("h", "a", "OutputWatts", hour * HOUR, w)
                    for hour, w in enumerate(watts)
                ],
            )
        )

    low_load_forecast_df, high_load_forecast_df = (
        forecast_day(make_power_history(watts), date(2025, 3, 31))
        for watts in (0, 9000)
    )
    assert_same_rows(low_load_forecast_df, high_load_forecast_df)
    assert column(low_load_forecast_df, "forecast_watts") == pytest.approx(
        [100] * 12 + [300] * 12, abs=10
    )
    assert_same_rows(
        compute_forecast_error(low_load_forecast_df, make_power_history(0)),
        [(24, 200.0, 200.0)],
    )
