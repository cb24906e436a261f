from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from plugbook.settings import APPLICATION_SETTINGS
from tests import odd_data
from tests.builders import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a session time zone far from UTC to catch results that depend on the time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=APPLICATION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session configs, restoring them after the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.generate_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})
