"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from kinelake.operators.skew import BROADCAST_ROWS_CONF_KEY
from kinelake.runtime import create_session_builder
from tests.builders import write_data_folder
from tests.odd_data import build_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use a zone with a large UTC offset and DST to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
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
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as a string."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins, as if every table exceeded the broadcast threshold."""
    configure(BROADCAST_ROWS_CONF_KEY, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir():
    """Return the path to the sample dataset with nulls, duplicate rows and duplicate keys."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR has no 'odd' folder.")
    return data_dir


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table except ``model_nodes`` is empty."""
    tables = {"model_nodes": build_edge_case_tables()["model_nodes"]}
    return write_data_folder(tmp_path_factory.mktemp("empty"), tables)
