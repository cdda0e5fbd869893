"""Shared test fixtures."""

import os

import pytest

from meritline.session import build_session
from meritline.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Fast JIT compilation and small buffers speed up the suite's thousands of tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Input directory for report tests. Set ``TEST_TABLES`` to use a sibling directory instead."""
    return f"{data_root}/{os.environ.get('TEST_TABLES', 'sf0.01')}"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
