import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratingloop import execution
from ratingloop.session import build_session
from ratingloop.sources.store import Store
from tests.building import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths: no automatic broadcasts, partition coalescing or single-task fast path."""
    monkeypatch.setattr(execution, "ONE_TASK_ROWS", 0)
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
