"""Fixtures for a shared local Spark session, test data and an empty lakehouse and graph store per test."""

import os
from pathlib import Path

import pytest

from lakeloom.session import CHECKPOINT_DIR, build_session
from lakeloom.sources.graph_store import GraphStore
from lakeloom.sources.lakehouse import Lakehouse
from tests.builders import EdgeCaseExtracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
    }
    return build_session("lakeloom-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return EdgeCaseExtracts(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize tests over the sample extracts and the small edge-case extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def store(spark):
    return GraphStore.scratch(spark)
