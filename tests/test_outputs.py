"""After a rerun, reading a job's output directory returns only the latest result."""

import pytest
from pyspark.errors import AnalysisException

from ratingloop.errors import JobError
from ratingloop.plans.preparation import extract_recent_sample
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import write_parquet
from ratingloop.tables import BUFFER, MOVIES, RATINGS, RAW_CSV_LINES, RAW_RATINGS
from tests.building import count_rows, frame, read_output, stopping_at_publication


def test_completed_run_replaces_output_and_interrupted_run_does_not(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    extract_recent_sample(
        frame(spark, RAW_RATINGS, [(1, 1, 3.0, ts) for ts in range(3)]), tmp_path
    )
    with stopping_at_publication(of="_report.json"):
        extract_recent_sample(read_output(spark, tmp_path / "sample"), tmp_path, size=0)
    assert read_output(spark, tmp_path / "sample").count() == 3
    assert (
        extract_recent_sample(
            read_output(spark, tmp_path / "sample"), tmp_path, size=2
        ).result.count()
        == 2
    )
    assert read_output(spark, tmp_path / "sample").count() == 2
    assert [
        read_output(spark, backup_dir).count()
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [3]
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_rejects_existing_directory_not_created_by_previous_run(spark, tmp_path):
    (tmp_path / "sample").mkdir()
    with pytest.raises(JobError, match="not the output of an earlier run"):
        extract_recent_sample(frame(spark, RAW_RATINGS, []), tmp_path)


def test_write_parquet_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(1), tmp_path)


def test_next_run_completes_commit_interrupted_between_renames(spark, tmp_path):
    for movie in (1, 2):
        extract_recent_sample(frame(spark, RAW_RATINGS, [(1, movie, 3.0, 0)]), tmp_path)
    [backup_dir] = (tmp_path / "_replaced").iterdir()
    (tmp_path / "sample").rename(tmp_path / "_drafts" / backup_dir.name)
    Output(spark, tmp_path, "sample")
    assert count_rows(read_output(spark, tmp_path / "sample"), "item_id") == {(2,): 1}
