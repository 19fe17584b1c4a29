"""Shared test fixtures. TEST_DATA_DIR points to the folder containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest
from hypothesis import settings

from rooftree.operators.mapping import Control
from rooftree.operators.ordered import MAX_ROWS_SETTING
from rooftree.session import build_session
from rooftree.sources.data_folder import read_table
from rooftree.sources.store import TableStore
from tests.damaged import write_dirty_tables

settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "4g",
            # On data this small, the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def damaged_dir(tmp_path_factory, small_dir):
    """Provide small tables in which every kind of data quality issue is common."""
    output_dir = str(tmp_path_factory.mktemp("damaged"))
    write_dirty_tables(output_dir, small_dir)
    return output_dir


@pytest.fixture(params=["data_dir", "damaged_dir"])
def any_dir(request):
    """Run on the sample tables, then on the dirty tables with larger key groups split as if they were skewed."""
    if request.param == "damaged_dir":
        request.getfixturevalue("split_keys")
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_keys(configure):
    configure(MAX_ROWS_SETTING, 6)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def control(spark, small_dir):
    return Control.read(read_table(spark, small_dir, "control_map"))
