"""Shared fixtures for the Spark session and the datasets used in end-to-end plan tests."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from millrace.session import SPARK_CONFIG
from tests import awkward_data

# Defaults to a sample dataset and a generated one. Set TEST_DATASETS to use others, such as `sf0.1` or `empty`.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.01,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SPARK_CONFIG)
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=DATASETS)
def data_dir(request, tmp_path_factory):
    """Return the path to each dataset in `DATASETS`, generating `awkward` and `empty` on demand."""
    if request.param not in ("awkward", "empty"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    dataset_dir = tmp_path_factory.mktemp(request.param)
    awkward_data.write_dataset(
        dataset_dir,
        awkward_data.generate_tables() if request.param == "awkward" else {},
    )
    return str(dataset_dir)


@pytest.fixture
def table_name():
    """Return a unique table name for the test."""
    return f"table_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
