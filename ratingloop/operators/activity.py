"""User and movie activity statistics, and filters that drop low-activity users and movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from ratingloop.config import MinimumActivity
from ratingloop.execution import materialize, create_scratch_path
from ratingloop.operators.joins import lookup, join_users_and_items
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates
from ratingloop.sources.parquet import write_parquet
from ratingloop.tables import USER_ITEM_KEY

# Ids with fewer rows than this multiple of the minimum are watched, as they may soon drop below it.
_WATCHLIST_MULTIPLIER = 2


def count_rows_per_id(ratings: DataFrame) -> DataFrame:
    """Return ``is_user``, ``id`` and ``n_rows`` for every user and movie in a single scan."""
    ids = ratings.selectExpr("stack(2, true, user_id, false, item_id) AS (is_user, id)")
    return (
        ids.filter("id IS NOT NULL")
        .groupBy("is_user", "id")
        .agg(count("*").alias("n_rows"))
    )


def activity_distribution(ratings: DataFrame) -> DataFrame:
    """Return histograms of ratings per user and per movie, with the cumulative shares of ids and rows."""
    histogram = (
        count_rows_per_id(ratings)
        .groupBy(
            expr("if(is_user, 'user', 'movie') AS entity"),
            col("n_rows").alias("n_ratings"),
        )
        .agg(
            count("*").alias("n_ids"),
            F.min("id").alias("lowest_id"),
            F.sum("n_rows").alias("held"),
        )
    )
    cumulative = with_running_aggregates(
        histogram,
        ["n_ratings"],
        ["entity"],
        ids_so_far=RunningAggregate("sum", "n_ids"),
        all_ids=RunningAggregate("sum", "n_ids", "all"),
        rows_so_far=RunningAggregate("sum", "held"),
        all_rows=RunningAggregate("sum", "held", "all"),
    )
    return cumulative.selectExpr(
        "entity",
        "n_ratings",
        "n_ids",
        "lowest_id",
        "ids_so_far / all_ids AS cumulative_id_share",
        "rows_so_far / all_rows AS cumulative_row_share",
    )


def filter_low_activity(
    ratings: DataFrame, minimum: MinimumActivity = MinimumActivity()
) -> DataFrame:
    """Keep rows whose user and movie meet the minimum activity. Counts are computed once, before filtering."""
    active_counts = count_rows_per_id(ratings).filter(~_is_low_activity(minimum))
    return _join_activity_counts(ratings, materialize(active_counts))


def filter_to_k_core(
    ratings: DataFrame, minimum: MinimumActivity = MinimumActivity()
) -> DataFrame:
    """Return the k-core: the largest subset of rows in which every user and movie meets the minimum activity.

    Ids below the minimum are pruned iteratively, and their rows are subtracted from their neighbours' counts.
    Each iteration scans only the edges of *watched* ids (those near the minimum), a set that shrinks as ids
    are pruned. The full edge list is rescanned only when an unwatched id drops below the minimum.
    """
    pair_counts = materialize(
        ratings.dropna(subset=USER_ITEM_KEY)
        .groupBy(*USER_ITEM_KEY)
        .agg(count("*").alias("n_rows"))
    )
    all_edges = pair_counts.selectExpr(
        "true AS is_user", "user_id AS id", "item_id AS partner", "n_rows"
    ).union(pair_counts.selectExpr("false", "item_id", "user_id", "n_rows"))
    key = ["is_user", "id"]
    is_below_min = _is_low_activity(minimum)
    is_watched = col("watched")
    metric_conditions = {
        "leaving": is_below_min,
        "unwatched": is_below_min & ~is_watched,
        "watched": is_watched,
    }
    edges = all_edges
    n_watched = 0
    count_updates = all_edges.selectExpr(*key, "n_rows", "false AS watched")
    while True:
        # An id with no remaining rows has no remaining neighbours, so it can be dropped without another iteration.
        updated_counts = count_updates.groupBy(key).agg(
            F.sum("n_rows").alias("n_rows"), bool_or(is_watched).alias("watched")
        )
        path = create_scratch_path(ratings.sparkSession, "counts")
        metric_exprs = {
            name: count_if(condition) for name, condition in metric_conditions.items()
        }
        write_result = write_parquet(
            updated_counts.filter("n_rows > 0"), path, **metric_exprs
        )
        counts = write_result.rows
        metrics = write_result.measures
        if not metrics["leaving"]:
            return _join_activity_counts(ratings, counts)
        n_watched = max(n_watched, metrics["watched"])
        if metrics["unwatched"]:
            edges = all_edges
            counts = counts.withColumn(
                "watched", _is_low_activity(minimum, _WATCHLIST_MULTIPLIER)
            )
        if metrics["unwatched"] or 2 * metrics["watched"] < n_watched:
            edges = materialize(
                lookup(edges, counts.filter(is_watched).select(key), key, "semi")
            )
            n_watched = 0
        pruned_edges = lookup(
            edges,
            counts.filter(is_below_min).select(key),
            key,
            "semi",
            table_rows=metrics["leaving"],
        )
        count_updates = counts.filter(~is_below_min).union(
            pruned_edges.selectExpr("NOT is_user", "partner", "-n_rows", "false")
        )


def _is_low_activity(minimum: MinimumActivity, multiplier: int = 1) -> Column:
    return col("n_rows") < multiplier * when(
        col("is_user"), minimum.min_user_rows
    ).otherwise(minimum.min_item_rows)


def _join_activity_counts(ratings: DataFrame, counts: DataFrame) -> DataFrame:
    """Keep rows whose user and movie are both in ``counts``, adding ``user_rows`` and ``item_rows``."""
    users = counts.filter("is_user").selectExpr("id AS user_id", "n_rows AS user_rows")
    items = counts.filter("NOT is_user").selectExpr(
        "id AS item_id", "n_rows AS item_rows"
    )
    return join_users_and_items(ratings, users, items, "inner").select(
        *ratings.columns, "user_rows", "item_rows"
    )
