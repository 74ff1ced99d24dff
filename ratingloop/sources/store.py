"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot be updated in place, so a job writes new folders and then commits a small
versioned JSON manifest that lists the folders of every table::

    store/_versions/000000000007.json
    store/ratings_buffer/<folder>/part-*.parquet

A job that fails before committing leaves the store unchanged. A commit can include a marker
(``marks``), which lets a retry detect completed work. Files are never overwritten or deleted;
``Store.unused_folders`` lists the cleanup candidates for a retention policy.

A slice is a logical partition: the rows that share a value of the table's ``slice_column``.

Concurrency is optimistic: a conflicting commit fails without changing anything. Across applications this
requires a rename that fails if the target exists, as in HDFS; elsewhere, use one writing application at a time.
"""

import copy
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingloop.errors import JobError, ConcurrentModificationError
from ratingloop.execution import create_local_df, get_shuffle_partitions
from ratingloop.operators.arranged import Arranged
from ratingloop.sources import files
from ratingloop.sources.buckets import BucketSpec
from ratingloop.sources.marks import Marks
from ratingloop.sources.parquet import WriteResult, write_parquet
from ratingloop.tables import Table

_VERSIONS_DIR = "_versions"
_MARKERS_DIR = "_marks"


@dataclass
class _DataFolder:
    """Manifest entry for a data folder: its live partitions (if known), dropped partitions and bucket count (if any)."""

    path: str
    partitioned: bool = False
    slices: list | None = None
    dropped: list = field(default_factory=list)
    buckets: int = 0


@dataclass
class StoreSnapshot:
    """A point-in-time view of a store's tables and markers."""

    spark: SparkSession
    root: str
    _tables: dict[str, list[_DataFolder]] = field(repr=False)
    marks: Marks = field(repr=False)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise JobError(f"the store at {self.root} has no table {table.name}")
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        return self._read_folders(table, self._tables.get(table.name, []))

    def read_slices(self, table: Table, slices: Collection) -> DataFrame:
        """Read the given partitions, pruning folders that are known not to contain any of them."""
        folders = self._tables.get(table.name, [])
        candidates = [
            folder
            for folder in folders
            if folder.slices is None or set(folder.slices) & set(slices)
        ]
        return self._read_folders(table, candidates).filter(
            col(table.slice_column).isin(*slices)
        )

    def read_arranged(self, table: Table) -> Arranged:
        """Read the table, keeping bucketed and unbucketed rows separate."""
        folders = self._tables.get(table.name, [])
        unbucketed_df = self._read_folders(
            table, [folder for folder in folders if not folder.buckets]
        )
        if not (folder := next((folder for folder in folders if folder.buckets), None)):
            return Arranged(
                BucketSpec(get_shuffle_partitions(self.spark)),
                unbucketed_df.limit(0),
                unbucketed_df,
            )
        bucketed_df = BucketSpec(folder.buckets).read(
            self.spark, self._locate(folder), table.schema
        )
        return Arranged(
            BucketSpec(folder.buckets),
            self._without(table, bucketed_df, folder.dropped),
            unbucketed_df,
        )

    def revision(self, table: Table) -> str:
        """Return a hash of the table's manifest entries, which changes whenever its contents do."""
        return hashlib.sha256(
            repr(self._tables.get(table.name, [])).encode()
        ).hexdigest()

    def _read_folders(self, table: Table, folders: list[_DataFolder]) -> DataFrame:
        paths_by_scan = defaultdict(list)
        for folder in folders:
            # Partition discovery supports one root per scan; unpartitioned folders can share a scan.
            paths_by_scan[
                folder.partitioned and folder.path, tuple(folder.dropped)
            ].append(self._locate(folder))
        dfs = [
            self._scan(table, paths, dropped)
            for (_, dropped), paths in paths_by_scan.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], table.schema)
        )

    def _scan(self, table: Table, paths: list[str], dropped: tuple) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(*paths).select(table.columns)
        return self._without(table, df, dropped)

    @staticmethod
    def _without(table: Table, rows: DataFrame, dropped: Collection) -> DataFrame:
        if not dropped:
            return rows
        partition_col = col(table.slice_column)
        return rows.filter(partition_col.isNull() | ~partition_col.isin(*dropped))

    def _locate(self, folder: _DataFolder) -> str:
        """Resolve a folder's path. External data is listed by URI, managed folders relative to the store root."""
        return (
            folder.path if ":/" in folder.path else files.join(self.root, folder.path)
        )


class StoreTransaction(StoreSnapshot):
    """Uncommitted changes, invisible to other readers. Different tables may be modified from different threads."""

    def create_if_absent(self, table: Table) -> None:
        self._tables.setdefault(table.name, [])

    def clear(self, table: Table) -> None:
        self._tables[table.name] = []

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's contents. The files are never copied or modified."""
        self._tables[table.name] = [_DataFolder(files.qualify_path(self.spark, path))]

    def append(
        self,
        table: Table,
        rows: DataFrame,
        slices: Collection | None = None,
        compact: bool = False,
    ) -> WriteResult:
        """Append ``rows``. If given, ``slices`` must list every partition value they may contain.

        Columns outside the table schema are also written, but are only visible in the returned result.
        """
        return self._write(table, rows, slices=slices, compact=compact)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_by: str | None = None,
        **measures: Column,
    ) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.clear(table)
        return self._write(table, rows, partition_by=partition_by, **measures)

    def replace_arranged(
        self, table: Table, rows: Arranged, sort_columns: Sequence[str]
    ) -> None:
        """Overwrite the table with ``rows``, writing one file per bucket, sorted by ``sort_columns``."""
        folder = _DataFolder(
            f"{table.name}/{uuid.uuid4().hex}", buckets=rows.buckets.count
        )
        rows.buckets.write(rows.bucketed, self._locate(folder), sort_columns)
        self._tables[table.name] = [folder]
        self._write(table, rows.loose.hint("rebalance"))

    def replace_slices(
        self, table: Table, rows: DataFrame, slices: Collection
    ) -> WriteResult:
        """Overwrite the given partitions with ``rows``, without rewriting the rest of the table."""
        self.drop_slices(table, slices)
        return self._write(table, rows, slices=slices)

    def drop_slices(self, table: Table, slices: Collection) -> None:
        """Drop the given partitions. Rows with a null partition value are always kept."""
        folders = self._tables.get(table.name, [])
        for folder in folders:
            to_drop = set(slices)
            if folder.slices is not None:
                to_drop &= set(folder.slices)
                folder.slices = sorted(set(folder.slices) - to_drop)
            folder.dropped = sorted(to_drop.union(folder.dropped))
        self._tables[table.name] = [folder for folder in folders if folder.slices != []]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        slices: Collection | None = None,
        partition_by: str | None = None,
        compact: bool = False,
        **measures: Column,
    ) -> WriteResult:
        actual_types = {column.name: column.dataType for column in rows.schema}
        invalid_columns = [
            column.name
            for column in table.schema
            if actual_types.get(column.name) != column.dataType
        ]
        if invalid_columns:
            raise JobError(
                f"rows for {table.name} lack or mistype the columns {', '.join(invalid_columns)}"
            )
        partition_values = None if slices is None else sorted(slices)
        if len(slices or ()) > 1:
            # Cluster rows by partition value so that later reads can skip data using Parquet statistics.
            rows = rows.sortWithinPartitions(table.slice_column)
        folder = _DataFolder(
            f"{table.name}/{uuid.uuid4().hex}", bool(partition_by), partition_values
        )
        write_result = write_parquet(
            rows, self._locate(folder), partition_by, compact, **measures
        )
        self.create_if_absent(table)
        if write_result.count:
            self._tables[table.name].append(folder)
        return write_result


class Store(StoreSnapshot):
    """The latest committed version under ``root``, as of opening or the last refresh or commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, str(root), {}, Marks(spark, files.join(root, _MARKERS_DIR), {})
        )
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, picking up commits from other jobs."""
        if self.version and not files.exists(
            self.spark, self._version_path(self.version + 1)
        ):
            return
        file_names = files.list_names(self.spark, files.join(self.root, _VERSIONS_DIR))
        latest_version = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )
        if latest_version > self.version:
            manifest = files.read_json(self.spark, self._version_path(latest_version))
            self._tables = {
                name: [_DataFolder(**folder) for folder in folders]
                for name, folders in manifest["tables"].items()
            }
            self.marks, self.version = (
                self.marks.listing(manifest["marks"]),
                latest_version,
            )

    @contextmanager
    def change(self) -> Iterator[StoreTransaction]:
        """Open a transaction that commits atomically when the ``with`` block exits, or is discarded if it raises."""
        txn = StoreTransaction(
            self.spark,
            self.root,
            copy.deepcopy(self._tables),
            self.marks.listing(self.marks),
        )
        yield txn
        if (txn._tables, txn.marks) == (self._tables, self.marks):
            return
        txn.marks.archive_oldest(self.marks, self.version)
        tables = {
            name: [asdict(folder) for folder in folders]
            for name, folders in txn._tables.items()
        }
        manifest_path = self._version_path(self.version + 1)
        try:
            files.publish_json(
                self.spark, manifest_path, {"tables": tables, "marks": txn.marks}
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"another job changed the store at {self.root}; run this one again"
            ) from error
        self._tables, self.marks = txn._tables, txn.marks
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List folders this version does not reference: replaced data, or output of failed or still running jobs."""
        referenced_paths = {
            folder.path for folders in self._tables.values() for folder in folders
        }
        return [
            files.join(self.root, table_name, folder_name)
            for table_name in sorted(self._tables)
            for folder_name in files.list_names(
                self.spark, files.join(self.root, table_name)
            )
            if f"{table_name}/{folder_name}" not in referenced_paths
        ]

    def _version_path(self, version: int) -> str:
        return files.join(self.root, _VERSIONS_DIR, f"{version:012d}.json")
