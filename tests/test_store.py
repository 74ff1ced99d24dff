import shutil

import pytest

from ratingloop.errors import JobError
from ratingloop.sources.marks import MAX_LISTED_PER_KIND
from ratingloop.sources.store import Store
from ratingloop.tables import BUFFER, LEDGER, MOVIES
from tests.building import count_rows, populate_store, frame, stopping_at_publication


def make_buffer_rows(*batch_ids):
    return [
        (user_id, 1, 3.0, 0, batch_id) for user_id, batch_id in enumerate(batch_ids)
    ]


def test_multi_table_transaction_commits_atomically(spark, store):
    with store.change() as txn:
        txn.append(BUFFER, frame(spark, BUFFER, make_buffer_rows("a")))
        txn.append(LEDGER, frame(spark, LEDGER, [(1, "a")]))
        assert txn.read(BUFFER).count() == 1
        assert not Store(spark, store.root).has(BUFFER)
    reopened = Store(spark, store.root)
    assert (reopened.read(BUFFER).count(), reopened.read(LEDGER).count()) == (1, 1)


def test_aborted_transaction_leaves_only_unused_folders(spark, store):
    populate_store(store, {BUFFER: make_buffer_rows("a")})
    with stopping_at_publication(), store.change() as txn:
        orphaned_folder = txn.replace(
            BUFFER, frame(spark, BUFFER, make_buffer_rows("b"))
        )
        txn.marks["done"] = True
    for store_instance in (store, Store(spark, store.root)):
        assert count_rows(store_instance.read(BUFFER), "batch_id") == {("a",): 1}
        assert store_instance.marks == {}
    assert store.unused_folders() == [orphaned_folder.path]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    populate_store(store, {BUFFER: make_buffer_rows(None, "", "A", "a", "a/b c")})
    for _ in range(2):
        with store.change() as txn:
            txn.replace_slices(
                BUFFER,
                frame(spark, BUFFER, make_buffer_rows("a", "a", "b")),
                ["a", "b"],
            )
    with store.change() as txn:
        txn.drop_slices(BUFFER, ["b"])
    assert count_rows(store.read(BUFFER), "batch_id") == {
        (None,): 1,
        ("",): 1,
        ("A",): 1,
        ("a",): 2,
        ("a/b c",): 1,
    }
    assert len(store.unused_folders()) == 1


def test_partition_read_prunes_unrelated_folders(spark, store):
    with store.change() as txn:
        expected_folder, _ = (
            txn.append(
                BUFFER, frame(spark, BUFFER, make_buffer_rows(batch_id)), [batch_id]
            )
            for batch_id in "ab"
        )
    partition_df = store.read_slices(BUFFER, ["a"])
    assert count_rows(partition_df, "batch_id") == {("a",): 1}
    assert all(expected_folder.path in path for path in partition_df.inputFiles())


def test_table_can_be_overwritten_with_rows_derived_from_itself(store):
    populate_store(store, {BUFFER: make_buffer_rows("a", "b")})
    original_df = store.read(BUFFER)
    with store.change() as txn:
        txn.replace(BUFFER, original_df.filter("batch_id = 'b'"))
    assert (original_df.count(), store.read(BUFFER).count()) == (2, 1)


def test_write_conflict_raises_and_leaves_store_unchanged(spark, store):
    stale_store = Store(spark, store.root)
    populate_store(store, {BUFFER: make_buffer_rows("a")})
    with pytest.raises(JobError, match="another job"), stale_store.change() as txn:
        txn.clear(BUFFER)
    assert Store(spark, store.root).read(BUFFER).count() == 1


def test_missing_table_and_schema_mismatch_raise_errors(spark, store):
    with pytest.raises(JobError, match="no table movies"):
        store.read(MOVIES)
    with pytest.raises(JobError, match="item_id, genres"), store.change() as txn:
        txn.append(MOVIES, spark.range(1).selectExpr("1 AS item_id", "'t' AS title"))


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    with store.change() as txn:
        txn.append(BUFFER, frame(spark, BUFFER, make_buffer_rows("a")))
    shutil.copytree(store.root, tmp_path / "copy")
    assert all(
        "/copy/" in path
        for path in Store(spark, tmp_path / "copy").read(BUFFER).inputFiles()
    )


def test_archived_markers_are_unlisted_but_still_readable(spark, store):
    def commit_markers(markers: dict) -> None:
        with store.change() as txn:
            txn.marks |= markers

    for iteration in range(2):
        commit_markers(
            {"current": iteration, "other/0": 1, "run/first": {"turn": iteration}}
        )
        commit_markers({f"run/{iteration}-{i}": 1 for i in range(MAX_LISTED_PER_KIND)})
        markers = Store(spark, store.root).marks
        assert list(markers)[:3] == ["current", "other/0", f"run/{iteration}-0"]
        assert markers["run/first"] == markers.get("run/first") == {"turn": iteration}
        assert "run/0-0" in markers and "run/never" not in markers


def test_aborted_transaction_does_not_archive_its_markers(spark, store):
    filler_markers = {f"run/{i}": 1 for i in range(MAX_LISTED_PER_KIND)}
    with stopping_at_publication(), store.change() as txn:
        txn.marks |= {"run/stopped": 1} | filler_markers
    with store.change() as txn:
        txn.marks |= filler_markers
    assert "run/stopped" not in store.marks
