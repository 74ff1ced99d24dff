"""Join and deduplicate tables bucketed by user and movie without shuffling the bucketed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from ratingloop.execution import materialize
from ratingloop.functions.numbers import finite
from ratingloop.operators.joins import lookup
from ratingloop.operators.scoring import REQUEST_KEY, latest_answers
from ratingloop.sources.buckets import BucketSpec
from ratingloop.tables import USER_ITEM_KEY, RATING_COLUMNS, RATING_KEY

_BINS_PER_BUCKET = 16


@dataclass(frozen=True)
class Arranged:
    """A table split into ``bucketed`` rows, which need no shuffle, and unbucketed (``loose``) rows.

    Unbucketed rows were either appended after bucketing or belong to hot user-item keys too large for one bucket.
    """

    buckets: BucketSpec
    bucketed: DataFrame
    loose: DataFrame

    @classmethod
    def divide(cls, rows: DataFrame, n_rows: int, buckets: BucketSpec) -> "Arranged":
        """Split ``rows`` for storage. Hot keys, which would fill more than half a bucket, stay unbucketed.

        There are at most two hot keys per bucket, which bounds the lists collected to the driver. Rows are first
        counted per hash bin, then per key only in the bins large enough to contain a hot key.
        """
        key_hash = xxhash64(*USER_ITEM_KEY)
        skew_threshold = max(n_rows / buckets.count / 2, 1)

        def exceeds_threshold(df: DataFrame, key: Column) -> Column:
            return key.isin(
                [
                    value
                    for value, _ in df.groupBy(key)
                    .count()
                    .filter(col("count") > skew_threshold)
                    .collect()
                ]
            )

        is_hot_key = exceeds_threshold(
            rows.filter(
                exceeds_threshold(
                    rows, pmod(key_hash, _BINS_PER_BUCKET * buckets.count)
                )
            ),
            key_hash,
        )
        return cls(buckets, rows.filter(~is_hot_key), rows.filter(is_hot_key))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Arranged":
        """Apply a filter or projection to both parts. It must preserve ``user_id`` and ``item_id``."""
        return Arranged(self.buckets, transform(self.bucketed), transform(self.loose))

    def reduce(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an aggregation that groups by at least ``user_id`` and ``item_id`` and can be reapplied to its output.

        Unbucketed rows are pre-aggregated, then shuffled into their buckets. The result keeps the bucket partitioning.
        """
        # Spark preserves bucketing through a union only if the columns have no table qualifier.
        unqualified = self.bucketed.toDF(*self.bucketed.columns)
        return aggregate(
            unqualified.unionByName(self.buckets.deal(aggregate(self.loose)))
        )


def deduplicate(ratings: Arranged) -> DataFrame:
    """Return one row per user, movie and timestamp, with the highest rating and the input row count (``n_copies``)."""

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*RATING_KEY).agg(
            F.max("rating").alias("rating"), F.sum("n_copies").alias("n_copies")
        )

    with_counts = ratings.map(
        lambda rows: rows.selectExpr(*RATING_COLUMNS, "1L AS n_copies")
    )
    return with_counts.reduce(merge_duplicates).select(*RATING_COLUMNS, "n_copies")


def attach_predictions(rows: Arranged, responses: Arranged) -> DataFrame:
    """Add the service's latest response to each row as ``prediction``, if finite. No row is dropped or duplicated."""
    valid_responses = responses.reduce(latest_answers).filter(
        finite("predicted_rating").isNotNull()
    )
    predictions = valid_responses.selectExpr(
        *[f"{name} AS _{name}" for name in REQUEST_KEY],
        "predicted_rating AS prediction",
    )
    # Match batch_id with BETWEEN: making it an equi-join key would cause Spark to shuffle both sides.
    join_condition = expr(
        "user_id = _user_id AND item_id = _item_id AND batch_id BETWEEN _batch_id AND _batch_id"
    )

    def join_predictions(requests: DataFrame, how: str) -> DataFrame:
        return requests.join(predictions.hint("merge"), join_condition, how).select(
            *requests.columns, "prediction"
        )

    scored = join_predictions(rows.bucketed, "left")
    if rows.loose.isEmpty():
        return scored
    unbucketed_predictions = materialize(
        join_predictions(
            responses.buckets.deal(rows.loose.select(*REQUEST_KEY).distinct()), "inner"
        )
    )
    return scored.unionByName(lookup(rows.loose, unbucketed_predictions, REQUEST_KEY))
