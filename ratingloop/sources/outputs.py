"""Output directories that a rerun replaces without deleting any data.

A job's output is the plain directory ``<target>/<name>``, which any reader can open directly. A run writes to a
staging directory and renames it into place as its final step. A failed run therefore changes nothing, and a job
can read the output that it is replacing. If a run fails between backing up the old output and moving in the new
one, the next run completes the swap. Staged and replaced outputs are kept in directories that Spark readers skip::

    target/batches/...
    target/batches/_report.json
    target/_drafts/batches-<run>/...
    target/_replaced/batches-<run>/...
"""

import uuid
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from ratingloop.errors import JobError
from ratingloop.sources import files
from ratingloop.sources.parquet import WriteResult

_REPORT_FILE = "_report.json"


class Output:
    """Stages one run's output and publishes it to ``folder``. Rejects a directory that no earlier run created."""

    def __init__(self, spark: SparkSession, target: str, name: str):
        self._spark = spark
        run_id = f"{name}-{uuid.uuid4().hex}"
        self.folder = files.join(target, name)
        self._draft = files.join(target, "_drafts", run_id)
        self._replaced = files.join(target, "_replaced", run_id)
        if not files.exists(spark, self.folder):
            self._finish_stopped_run(target, name)
        elif not files.exists(spark, files.join(self.folder, _REPORT_FILE)):
            raise JobError(
                f"{self.folder} exists and is not the output of an earlier run"
            )

    def draft(self, *parts: str) -> str:
        """Return the staging path that will be published as ``folder/<parts>``."""
        return files.join(self._draft, *parts)

    def publish(self, report: dict[str, Any]) -> None:
        """Write the report and replace the previous output with this run's staged output."""
        files.publish_json(self._spark, self.draft(_REPORT_FILE), report)
        files.replace_folder(self._spark, self._draft, self.folder, self._replaced)

    def published(self, write_result: WriteResult) -> WriteResult:
        """Point the result of a staged Parquet write at its final location. Call this after ``publish``."""
        path = self.folder + write_result.path.removeprefix(self._draft)
        df = (
            self._spark.read.schema(write_result.rows.schema)
            .parquet(path)
            .select(write_result.rows.columns)
        )
        return replace(write_result, path=path, rows=df)

    def _finish_stopped_run(self, target: str, name: str) -> None:
        """Complete an interrupted publish, detected by a run that has both a backup and a staging directory."""
        staged_runs = files.list_names(self._spark, files.join(target, "_drafts"))
        backup_runs = files.list_names(self._spark, files.join(target, "_replaced"))
        if run_id := next(
            (
                run_id
                for run_id in staged_runs
                if run_id in backup_runs and run_id.rpartition("-")[0] == name
            ),
            None,
        ):
            files.replace_folder(
                self._spark,
                files.join(target, "_drafts", run_id),
                self.folder,
                self._replaced,
            )
