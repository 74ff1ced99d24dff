"""Helpers for truncating lineage, collecting small results and running independent Spark jobs concurrently.

Intermediate data is always written to the shared directory set by ``spark.checkpoint.dir``, falling back to the
session's warehouse directory, so it survives executor loss.
"""

import gc
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloop.errors import JobError
from ratingloop.sources import files
from ratingloop.sources.parquet import write_parquet

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Up to this many rows, a single task is faster than a shuffle.
ONE_TASK_ROWS = 10_000

T = TypeVar("T")

# Scratch directories created so far within the innermost active ``run_with_scratch_cleanup`` call.
_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("working_folders")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Create a session with the config of ``spark`` plus the ``settings`` overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors, and use it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        warehouse_dir = files.qualify_path(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
        if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
            raise JobError(
                "set spark.checkpoint.dir, or a warehouse that all executors can reach"
            )
        shared_dir = files.make_temporary_folder(
            spark, warehouse_dir, f"_scratch-{uuid.uuid4().hex}"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch directory.

    The directory is deleted when the enclosing ``run_with_scratch_cleanup`` returns or the application ends.
    """
    scratch_dir = files.make_temporary_folder(
        spark, ensure_shared_dir(spark), f"ratingloop-{uuid.uuid4().hex}"
    )
    _SCRATCH_DIRS.get([]).append(scratch_dir)
    return files.join(scratch_dir, label)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, giving the optimizer accurate size statistics."""
    return write_parquet(
        rows, create_scratch_path(rows.sparkSession, "rows"), compact=compact
    ).rows


def run_with_scratch_cleanup(
    spark: SparkSession,
    build: Callable[[], Any],
    keep: Callable[[Any], T] = materialize,
) -> T:
    """Return ``keep(build())``, deleting the scratch directories created by ``build`` once ``keep`` has finished."""
    scratch_dirs: list[str] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        intermediate = build()
    finally:
        _SCRATCH_DIRS.reset(token)
    result = keep(intermediate)
    for scratch_dir in scratch_dirs:
        files.remove_temporary_folder(spark, scratch_dir)
    return result


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Force Python and JVM garbage collection so that Spark deletes unreferenced shuffle files.

    Spark only cleans them up after a GC, which may not happen for hours on a driver that just runs a loop.
    """
    gc.collect()
    spark._jvm.System.gc()


class IterationCheckpointer:
    """Materializes the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def keep(self, rows: DataFrame) -> DataFrame:
        path = create_scratch_path(self._spark, "state")
        materialized_df = write_parquet(rows, path).rows
        if self._folder:
            files.remove_temporary_folder(self._spark, self._folder)
        self._folder = path.rpartition("/")[0]
        return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving its partitioning."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_aggregate(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a typically small aggregate and return ``(df, is_small)``.

    A result of at most ``ONE_TASK_ROWS`` rows is coalesced to one partition, so later aggregations need no shuffle.
    """
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, count("*").alias("rows")))
    is_small = observation.get["rows"] <= ONE_TASK_ROWS
    return (checkpointed_df.coalesce(1) if is_small else checkpointed_df), is_small


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows``, raising ``JobError`` if there are more than ``limit`` to avoid running out of driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise JobError(f"found more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local records. Missing fields become null and extra fields are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
