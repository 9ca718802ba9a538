"""Test the physical plan properties that performance at scale depends on."""

import pytest

from millrace.operators.documents import index_documents
from millrace.operators.reports import flatten_reports
from millrace.plans import get_all_plans
from tests.support import get_final_plan


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "align_fans_with_heat",
        "counter_increase",
        "document_histogram",
        "fill_metric_gaps",
        "health_episodes",
        "rack_energy",
        "rolling_anomalies",
        "tag_cardinality",
    ],
)
def test_plan_scans_once_and_avoids_single_partition_and_cross_joins(
    spark, sample_dir, name
):
    plan = get_final_plan(get_all_plans()[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "CartesianProduct", "NestedLoop")
    )


def test_plan_pushes_down_filters_prunes_columns_and_limits_ranks_before_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(get_all_plans()["hottest_hosts"](spark, sample_dir))
    assert (
        "EqualTo(metric_id,CoreCelsius)" in plan
        and "GreaterThanOrEqual(time_ms," in plan
    )
    assert "non_numeric_value" not in plan
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
