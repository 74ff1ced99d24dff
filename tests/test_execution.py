from pathlib import Path

import pytest

from ratingloop import execution
from ratingloop.errors import JobError
from ratingloop.sources import files
from tests.building import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ALLOW_CORE_CONF_CHANGES = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def test_scratch_data_is_written_to_checkpoint_dir(spark, tmp_path):
    with session_settings(spark, ALLOW_CORE_CONF_CHANGES), session_settings(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        materialized_df = execution.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with session_settings(spark, ALLOW_CORE_CONF_CHANGES), session_settings(
        spark, {CHECKPOINT_DIR_KEY: ""}
    ):
        with pytest.raises(JobError, match=CHECKPOINT_DIR_KEY):
            execution.create_scratch_path(spark, "rows")


def test_scratch_tables_are_removed_after_result_is_materialized(spark, tmp_path):
    scratch_dfs = []

    def build():
        scratch_dfs.extend(
            execution.run_concurrently(
                spark, lambda: execution.materialize(spark.range(3))
            )
        )
        return scratch_dfs[0].filter("id > 0")

    assert execution.run_with_scratch_cleanup(spark, build).count() == 2
    assert not any(files.exists(spark, path) for path in scratch_dfs[0].inputFiles())
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_only_small_aggregates_are_checkpointed_to_one_partition(spark):
    for n_rows, expected_partitions in (
        (execution.ONE_TASK_ROWS, 1),
        (execution.ONE_TASK_ROWS + 1, 4),
    ):
        checkpointed_df, is_small = execution.checkpoint_aggregate(
            spark.range(n_rows, numPartitions=4)
        )
        assert (checkpointed_df.rdd.getNumPartitions(), is_small) == (
            expected_partitions,
            expected_partitions == 1,
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(execution.collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(JobError, match="more than 3 numbers"):
        execution.collect_at_most(spark.range(4), 3, "numbers")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert execution.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
