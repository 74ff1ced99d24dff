"""Exact column statistics and table checksums."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ratingloop.functions.numbers import nan_to_null
from ratingloop.sources.buckets import choose_bucket_count
from ratingloop.tables import DOUBLE


def column_statistics(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Compute statistics in a single scan, returning one row per ``column_name`` even for an empty table.

    ``n_missing`` counts nulls and NaNs. Excluding those, ``n_distinct`` is the number of distinct values and
    ``top_count`` is the frequency of the most common one, which indicates how skewed a join on the column would be.

    Each task keeps its distinct values in memory, so both rows and values are repartitioned based on ``n_rows``,
    regardless of how well the input files are compressed. If ``n_rows`` is omitted, the rows are counted first.
    """
    columns = rows.columns
    normalised_df = rows.withColumns(
        {
            name: nan_to_null(name)
            for name in columns
            if rows.schema[name].dataType == DOUBLE
        }
    )
    n_partitions = choose_bucket_count(
        rows.sparkSession, rows.count() if n_rows is None else n_rows
    )
    salted_df = normalised_df.withColumn(
        "_lot", pmod(F.hash(*columns, spark_partition_id()), n_partitions)
    )
    unpivot_structs = [
        struct(
            lit(ordinal).alias("_place"),
            *[when(lit(name == active_col), col(name)).alias(name) for name in columns],
        )
        for ordinal, active_col in enumerate(columns, 1)
    ]
    # Pre-aggregate within each salt bucket so that a frequent value does not overload a single task.
    values_df = salted_df.repartitionByRange(n_partitions, "_lot").select(
        "_lot", inline(array(*unpivot_structs))
    )
    partial_counts_df = (
        values_df.groupBy("_lot", "_place", *columns)
        .count()
        .drop("_lot")
        .repartition(n_partitions, "_place", *columns)
    )
    value_counts_df = partial_counts_df.groupBy("_place", *columns).agg(
        F.sum("count").alias("_n")
    )
    statistics = [
        struct(
            lit(name).alias("column_name"),
            expr(f"coalesce(sum(_n) FILTER (WHERE _place = {ordinal}), 0) AS n_rows"),
            expr(
                f"coalesce(sum(_n) FILTER (WHERE _place = {ordinal} AND `{name}` IS NULL), 0) AS n_missing"
            ),
            count(name).alias("n_distinct"),
            expr(
                f"coalesce(max(_n) FILTER (WHERE `{name}` IS NOT NULL), 0) AS top_count"
            ),
        )
        for ordinal, name in enumerate(columns, 1)
    ]
    return value_counts_df.agg(array(*statistics).alias("columns")).select(
        inline("columns")
    )


def checksum(rows: DataFrame) -> tuple[int, Decimal | None]:
    """Return the row count and the sum of row hashes. The result is sensitive to duplicates but not to row order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())
