"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quotemill import Warehouse, start_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_inputs
from tests.support.settings import CLUSTER_LIKE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def realistic() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize over the input directories, using cluster-like settings for edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)
