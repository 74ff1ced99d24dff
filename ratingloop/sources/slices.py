"""Filter, read and overwrite store tables by a set of batch IDs of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from ratingloop.execution import materialize
from ratingloop.operators.joins import lookup
from ratingloop.sources.store import StoreTransaction, StoreSnapshot
from ratingloop.tables import Table

# Up to this many batch IDs are collected into an IN list, which enables predicate pushdown and partition pruning.
# Larger sets stay in a DataFrame and are joined. Both strategies return the same rows.
MAX_LISTED_PARTITIONS = 1_000


@dataclass(frozen=True)
class Labels:
    """A set of non-null ``batch_id`` values, held as either a list (``listed``) or a DataFrame (``table``)."""

    listed: list[str] | None
    table: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> "Labels":
        batch_ids_df = rows.select("batch_id").dropna().distinct()
        head_rows = batch_ids_df.take(MAX_LISTED_PARTITIONS + 1)
        if len(head_rows) > MAX_LISTED_PARTITIONS:
            return cls(None, materialize(batch_ids_df))
        return cls(sorted(row.batch_id for row in head_rows))

    def among(self, rows: DataFrame) -> DataFrame:
        if self.listed is None:
            return lookup(rows, self.table, ["batch_id"], "semi").select(rows.columns)
        return rows.filter(col("batch_id").isin(self.listed))

    def outside(self, rows: DataFrame) -> DataFrame:
        if self.listed is None:
            return lookup(rows, self.table, ["batch_id"], "anti").select(rows.columns)
        return rows.filter(isnull("batch_id") | ~col("batch_id").isin(self.listed))

    def read(self, store: StoreSnapshot, table: Table) -> DataFrame:
        return (
            self.among(store.read_or_empty(table))
            if self.listed is None
            else store.read_slices(table, self.listed)
        )

    def drop(self, txn: StoreTransaction, table: Table) -> None:
        if self.listed is None:
            txn.replace(table, self.outside(txn.read_or_empty(table)))
        else:
            txn.drop_slices(table, self.listed)

    def replace(self, txn: StoreTransaction, table: Table, rows: DataFrame) -> None:
        """Overwrite these batches of ``table`` with ``rows``."""
        self.drop(txn, table)
        txn.append(table, rows, self.listed)
