import os
from pathlib import Path

import pytest

from duebook.session import session_builder
from duebook.sizing import BROADCAST_BYTES_SETTING
from duebook.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with eight cores that retries each failed task once."""
    session = (
        session_builder("duebook-tests")
        .master("local[8,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """An export directory of small tables that cover edge cases."""
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An export directory of empty tables."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """A function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable broadcast joins and partition coalescing to exercise large-table code paths."""
    settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """A new, empty warehouse."""
    return Warehouse.create(spark, str(tmp_path / "warehouse"))
