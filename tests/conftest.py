"""Fixtures for the local SparkSession and the datasets shared by all tests."""

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests import market
from tickwarden.operators.joins import ROWS_PER_TASK_SETTING
from tickwarden.session import build_session, setting


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Day boundaries must be UTC regardless of the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs by disabling broadcast joins and splitting large groups."""
    with ExitStack() as stack:
        stack.enter_context(
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
        )
        stack.enter_context(
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")
        )
        stack.enter_context(setting(spark, ROWS_PER_TASK_SETTING, "30"))
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return market.write(market.make_skewed_tables(), tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return market.write({}, tmp_path_factory.mktemp("empty"))
