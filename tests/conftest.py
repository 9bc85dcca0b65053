"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from rxmill.operators.skew import HOT_GROUP_ROWS_CONF
from rxmill.session import build_session
from tests.support.clinic import write_clinic_tables
from tests.support.tables import generate_edge_case_tables, write_table

# Forces small tables through the large-scale code paths, in a time zone with daylight saving.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Pin parallelism so task counts do not depend on the machine's core count.
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def apply_overrides(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["usual routes", "large-scale routes"])
def any_route(request, configure) -> None:
    if request.param == "large-scale routes":
        configure(LARGE_SCALE_CONF)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    for table, records in generate_edge_case_tables():
        write_table(directory, table, records, pieces=3)
    return str(directory)


@pytest.fixture(scope="session")
def clinic_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("clinic")
    write_clinic_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table, _ in generate_edge_case_tables():
        write_table(directory, table, [])
    return str(directory)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request, configure) -> str:
    """Typical tables, awkward ones on the large-scale routes, and empty ones."""
    if request.param == "awkward":
        configure(LARGE_SCALE_CONF)
    return request.getfixturevalue(f"{request.param}_dir")
