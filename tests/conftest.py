"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from sojourn.plans.runs import Run
from sojourn.session import create_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "sojourn-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test time is dominated by planning tiny queries, which these settings speed up.
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of about 30,000 reservations and their related feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset one tenth the size of the sample."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Edge-case dataset with many nulls, ties, NaNs and unusual strings."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every feed is empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark, tmp_path) -> Run:
    """A run with empty landing and curated directories."""
    (tmp_path / "landing").mkdir()
    return Run(spark, str(tmp_path / "landing"), str(tmp_path / "curated"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))
