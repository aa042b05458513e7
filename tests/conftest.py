"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from filmlake.session import start_session
from filmlake.storage.namespace import open_namespace
from tests import awkward_rows
from tests.support import write_inputs

# Each example triggers a Spark job, so property tests use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a directory of staged tables with realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small staged tables covering edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty staged tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting):
    """Disable automatic broadcast joins to force the large-data code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def namespace(spark):
    return open_namespace(spark, None, "test")
