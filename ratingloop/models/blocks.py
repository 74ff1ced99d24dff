"""Ratings partitioned into numbered blocks once and reused across message-passing iterations."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr

from ratingloop.execution import create_scratch_path
from ratingloop.sources.buckets import MAX_BUCKETS, BucketSpec

# Above this many blocks, a few bucket collisions have little effect on stage runtime.
_MAX_COLLISION_FREE_BLOCKS = 4_096
_CANDIDATE_KEYS_PER_BUCKET = 40


class BucketedBlockStore:
    """Stores each ``block`` of a DataFrame in a bucket of a scratch table, so it survives executor loss.

    Spark assigns buckets by hash, so each block gets a bucket key (``address``) chosen to avoid collisions.
    """

    def __init__(self, spark: SparkSession, count: int):
        self.count = count
        self._buckets = BucketSpec(min(count, MAX_BUCKETS), ["address"])
        self._address = (
            _collision_free_bucket_key(spark, count)
            if 1 < count <= _MAX_COLLISION_FREE_BLOCKS
            else col("block")
        )

    def lay_out(
        self, rows: DataFrame, *sort_cols: str, dealt: bool = False
    ) -> DataFrame:
        """Write ``rows`` to a bucketed scratch table and read them back, so later steps need no shuffle.

        The write shuffles once, unless ``dealt`` indicates that the rows were already repartitioned by ``deal``.
        """
        keyed_df = rows.withColumn("address", self._address)
        path = create_scratch_path(rows.sparkSession, "blocks")
        self._buckets.write(keyed_df, path, ["address", *sort_cols], dealt)
        return self._buckets.read(rows.sparkSession, path, keyed_df.schema)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by the bucket key (``address``) of their ``block``."""
        return self._buckets.deal(rows.withColumn("address", self._address))

    def send(self, messages: DataFrame) -> GroupedData:
        """Repartition and group messages by block, for cogrouping with bucketed rows grouped by ``address``."""
        return self.deal(messages).groupBy("address")

    def together(self, *dfs: DataFrame) -> GroupedData:
        """Union co-partitioned ``dfs`` and group them by block without a shuffle. Missing columns are null."""
        # Spark only preserves bucketing through a union if the columns have no table qualifier.
        unqualified_dfs = [df.toDF(*df.columns) for df in dfs]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), unqualified_dfs
        ).groupBy("address")


def _collision_free_bucket_key(spark: SparkSession, count: int) -> Column:
    candidates = spark.range(0, _CANDIDATE_KEYS_PER_BUCKET * count, 1, 1).selectExpr(
        f"pmod(hash(int(id)), {count})", "id"
    )
    return expr(
        f"get(array({', '.join(map(str, dict(candidates.collect()).values()))}), block)"
    )
