"""File utilities for any Hadoop-compatible file system."""

import json
import threading
import uuid
from typing import Any

from pyspark.sql import SparkSession

_PUBLISH_LOCK = threading.Lock()


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory that is deleted when the application exits. Fails if it already exists."""
    path = join(parent, name)
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``make_temporary_folder`` before exit. Any other path is ignored."""
    fs, hadoop_path = _locate(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def replace_folder(spark: SparkSession, new: str, path: str, keep_at: str) -> None:
    """Move the directory ``new`` to ``path``, first backing up any existing directory to ``keep_at``."""
    with _PUBLISH_LOCK:
        for source, target in [(path, keep_at)] * exists(spark, path) + [(new, path)]:
            fs, hadoop_path = _locate(spark, target)
            fs.mkdirs(hadoop_path.getParent())
            if fs.exists(hadoop_path) or not fs.rename(
                _locate(spark, source)[1], hadoop_path
            ):
                raise FileExistsError(target)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a new JSON file. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _locate(spark, path)
    with _PUBLISH_LOCK:
        if fs.exists(hadoop_path) or not fs.rename(
            _locate(spark, temp_path)[1], hadoop_path
        ):
            raise FileExistsError(path)
