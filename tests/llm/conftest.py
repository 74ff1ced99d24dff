from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from ratingloop import execution
from ratingloop.llm import staging
from tests.building import LARGE_DATA_CONF, session_settings


@pytest.fixture
def never_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Force the large-corpus code paths on small inputs, using three shuffle partitions."""
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(staging, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(execution, "ONE_TASK_ROWS", 0)
    with session_settings(spark, LARGE_DATA_CONF | {execution.SHUFFLE_PARTITIONS: "3"}):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
