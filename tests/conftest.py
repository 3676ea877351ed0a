from __future__ import annotations

import os

import pytest

from rosterlake.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from rosterlake.session import overridden, session_builder
from tests import awkward
from tests.helpers import INPUT_TABLES, write_tables

# Force small tables through the code paths used for large tables.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_CONF: 0,
    HOT_KEY_ROWS_CONF: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("rosterlake-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_TABLE_SETTINGS):
        yield
