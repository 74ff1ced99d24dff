"""Per-batch buffer statistics. Rows with a null ``batch_id`` are grouped as a separate batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from ratingloop.errors import JobError
from ratingloop.functions.numbers import finite, percent, total
from ratingloop.functions.text import NOT_AVAILABLE
from ratingloop.functions.times import timestamp_literal, seconds_between
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates

# (minimum age in seconds, state, display unit, seconds per unit), oldest first.
_FRESHNESS_LEVELS = (
    (86_400, "stale", "days", 86_400),
    (3_600, "warning", "hours", 3_600),
    (0, "fresh", "minutes", 60),
)

# 2**14 hashes per sketch give a standard error of 0.8%, and exact counts below that cardinality.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def select_batch(buffer: DataFrame, batch_id: str) -> DataFrame:
    """Return the rows of one batch, or no rows if it is unknown. Raise ``JobError`` if ``batch_id`` is empty."""
    if not batch_id:
        raise JobError("the name of the batch is empty")
    return buffer.filter(col("batch_id") == batch_id)


def count_rows_per_batch(buffer: DataFrame, name: str = "records") -> DataFrame:
    return buffer.groupBy("batch_id").agg(count("*").alias(name))


def buffer_status(buffer: DataFrame) -> DataFrame:
    """Return one row with the buffer's row count, labelled batch count, and latest batch and ingestion time."""
    batches = buffer.groupBy("batch_id").agg(
        count("*").alias("n"), F.max("ingested_at").alias("latest")
    )
    latest_batch = expr(
        "max(struct(latest, batch_id)) FILTER (WHERE latest IS NOT NULL)"
    )
    return batches.agg(
        total("n").alias("buffer_count"),
        count("batch_id").alias("batch_count"),
        coalesce(latest_batch["batch_id"], lit(NOT_AVAILABLE)).alias("latest_batch"),
        F.max("latest").alias("latest_ingestion"),
    )


def batch_statistics(buffer: DataFrame) -> DataFrame:
    """Return each batch's row, user and movie counts, rating mean and stddev, time range and first ingestion time."""
    rating = finite("rating")
    return buffer.groupBy("batch_id").agg(
        count("*").alias("ratings_count"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        avg(rating).alias("avg_rating"),
        stddev_samp(rating).alias("std_rating"),
        F.min("ts").alias("earliest_ts"),
        F.max("ts").alias("latest_ts"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def buffer_growth(buffer: DataFrame) -> DataFrame:
    """Return each batch's row count, running total in ``batch_id`` order and percentage of the grand total."""
    cumulative = with_running_aggregates(
        count_rows_per_batch(buffer),
        [asc_nulls_last("batch_id")],
        position=RunningAggregate("sum", lit(1)),
        running_total=RunningAggregate("sum", "records"),
        grand_total=RunningAggregate("sum", "records", "all"),
    )
    pct = percent("records", "grand_total", 1)
    return cumulative.select(
        "batch_id",
        "position",
        "records",
        "running_total",
        "grand_total",
        pct.alias("pct"),
    )


def buffer_freshness(buffer: DataFrame, as_of: datetime) -> DataFrame:
    """Return the freshness state and time since the last ingestion, per batch and for the whole buffer."""
    latest_ingestion = F.max("latest_ingestion").alias("latest_ingestion")
    batches = (
        buffer.withColumnRenamed("ingested_at", "latest_ingestion")
        .groupBy("batch_id")
        .agg(latest_ingestion)
    )
    age = greatest(
        floor(seconds_between("latest_ingestion", timestamp_literal(as_of))), lit(0)
    ).cast("long")
    when_clauses = " ".join(
        f"WHEN age >= {min_age} THEN struct('{state}' AS state, age DIV {unit_seconds} AS value, '{unit}' AS unit)"
        for min_age, state, unit, unit_seconds in _FRESHNESS_LEVELS
    )
    return (
        _with_total_row(batches, latest_ingestion)
        .withColumn("age", when(isnotnull("latest_ingestion"), age))
        .withColumn("grade", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            "is_total",
            "batch_id",
            "latest_ingestion",
            "coalesce(grade.state, 'no_data') AS state",
            "grade.value AS age_value",
            "grade.unit AS age_unit",
        )
    )


def approximate_distinct_counts(buffer: DataFrame) -> DataFrame:
    """Estimate the distinct users, movies and user-item pairs, per batch and for the whole buffer.

    Only sketches are shuffled. Theta sketches are used because their estimate depends only on the set
    of values. They are merged in two stages so that no single task receives all of a batch's sketches.
    """
    sketch_inputs = {
        "approx_users": "user_id",
        "approx_items": "item_id",
        "approx_pairs": expr(
            "if(user_id IS NULL OR item_id IS NULL, NULL, xxhash64(user_id, item_id))"
        ),
    }
    sketch_aggs = [
        theta_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in sketch_inputs.items()
    ]
    merge_aggs = [total("n_rows").alias("n_rows")]
    merge_aggs += [
        theta_union_agg(name, _SKETCH_BITS).alias(name) for name in sketch_inputs
    ]
    batches = (
        buffer.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("batch_id", "merger")
        .agg(count("*").alias("n_rows"), *sketch_aggs)
        .groupBy("batch_id")
        .agg(*merge_aggs)
    )
    return _with_total_row(batches, *merge_aggs).withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_inputs}
    )


def _with_total_row(batches: DataFrame, *aggregates: Column) -> DataFrame:
    """Append a grand total row. Unlike with ``rollup``, the row is present even when the buffer is empty."""
    total_row = batches.agg(lit(True).alias("is_total"), *aggregates)
    return batches.selectExpr("false AS is_total", "*").unionByName(
        total_row, allowMissingColumns=True
    )
