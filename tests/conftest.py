import os
import uuid

import pytest
from pyspark.sql import SparkSession

from kinwatch.session import create_child_session
from kinwatch.settings import Settings
from kinwatch.sources.warehouse import Warehouse
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and other non-default settings."""
    return create_child_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.ansi.enabled": False,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )


@pytest.fixture
def split_spark(shuffling_spark, monkeypatch):
    """Return a session that partitions even the smallest graph across multiple tasks."""
    monkeypatch.setattr("kinwatch.session.MIN_ROWS_PER_TASK", 1)
    return shuffling_spark


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd rows"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that opens this test's warehouse; call it again to simulate a restart."""
    database = f"test_{uuid.uuid4().hex}"
    root = str(tmp_path / "the lender's tables")
    return lambda **settings: Warehouse(spark, Settings(root, database, **settings))
