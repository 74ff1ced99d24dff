"""Test helpers for creating small tables and stores and inspecting results."""

import itertools
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratingloop.execution import create_local_df
from ratingloop.sources import files
from ratingloop.sources.store import Store
from ratingloop.tables import Table

NOW = datetime(2024, 1, 31)
NAN = float("nan")
INF = float("inf")

# Disable automatic broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Spark job properties that identify the streaming micro-batch or action a job belongs to.
ARRIVAL = "streaming.sql.batchId"
ACTION = "spark.sql.execution.id"


def _to_records(table: Table, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(table.columns, row)) for row in rows]


def frame(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples in the table's column order. Omitted trailing columns are null."""
    return create_local_df(spark, _to_records(table, rows), table.schema)


def write_parquet_file(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_to_records(table, rows), to_arrow_schema(table.schema)),
        path,
    )


def populate_store(store: Store, tables: dict[Table, Iterable[tuple]]) -> Store:
    with store.change() as transaction:
        for table, rows in tables.items():
            path = (
                Path(store.root).with_name("given")
                / f"{table.name}-{store.version}.parquet"
            )
            write_parquet_file(path, table, rows)
            transaction.adopt(table, str(path))
    return store


def count_rows(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def read_output(spark: SparkSession, path: Path) -> DataFrame:
    return spark.read.parquet(str(path))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark: SparkSession, folder: Path, per: str) -> Iterator[Counter]:
    """Count rows shuffled or written, grouped by the job property ``per`` (micro-batch or action).

    The yielded counter is populated after the block exits, from an event log written to ``folder``.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    group_by_stage = {}
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart" and per in event["Properties"]:
            group_by_stage |= dict.fromkeys(
                event["Stage IDs"], int(event["Properties"][per])
            )
        elif (
            event["Event"] == "SparkListenerTaskEnd"
            and event["Stage ID"] in group_by_stage
            and "Task Metrics" in event
        ):
            shuffle_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            output_metrics = event["Task Metrics"]["Output Metrics"]
            row_counts[group_by_stage[event["Stage ID"]]] += (
                shuffle_metrics["Shuffle Records Written"]
                + output_metrics["Records Written"]
            )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping_at_publication(number: int = 1, of: str = "/_versions/") -> Iterator[None]:
    """Inject a failure just before the ``number``-th publish to a path containing ``of``
    (store commits by default), and assert that the block raises it."""
    original_publish = files.publish_json
    counter = itertools.count(1)

    def publish_or_fail(spark: SparkSession, path: str, content: dict) -> None:
        if of in path and next(counter) == number:
            raise OSError("stopped by the test")
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "publish_json", publish_or_fail)
        yield
