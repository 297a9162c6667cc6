import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterflow.session import get_local_session
from meterflow.sources.landing import LandingFolder
from meterflow.sources.warehouse import Warehouse
from tests.builders import DataFrameFactory
from tests.deliveries import make_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use neither UTC nor the market time zone, to catch results that depend on this setting.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # Thousands of distinct query plans overflow the default JVM code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
    }
    session = get_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frames(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def delivery() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_delivery(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_delivery(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))
