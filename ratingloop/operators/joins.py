"""Join helpers for large fact tables with skewed join keys."""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    desc,
    expr,
    first,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ratingloop.execution import create_local_df, materialize, get_shuffle_partitions
from ratingloop.tables import INT, LONG, schema_of

# Hot keys are detected by sampling. The sample affects only partition balance, never the join result.
_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4

# A Bloom filter has at most this many 64-bit words, one per row, or about 64 MB as a broadcast table. Above
# _MAX_KEYS_PER_WORD, its false positive rate is too high to be useful.
_BLOOM_FILTER_WORDS = 1 << 20
_MAX_KEYS_PER_WORD = 48

# Cache the hot keys of recently joined tables by query plan hash, so that a job samples each table once.
_HOT_KEY_CACHE_SIZE = 32
_hot_key_cache: deque[tuple[tuple, list[dict]]] = deque(maxlen=_HOT_KEY_CACHE_SIZE)


def fits_broadcast_threshold(
    df: DataFrame, n_rows: int | None = None, pieces: int = 1
) -> bool:
    """Check whether ``df``, split into ``pieces`` partitions, fits the session's broadcast threshold per partition.

    The size is derived from ``n_rows`` if the caller knows an upper bound, and from the optimizer's estimate otherwise.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if n_rows is not None:
        return n_rows * df._jdf.schema().defaultSize() <= threshold * pieces
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold * pieces
    )


def _find_hot_keys(key_hashes_df: DataFrame, n_buckets: int) -> list[dict]:
    cache_key = (key_hashes_df.semanticHash(), n_buckets)
    if (hot_keys := dict(_hot_key_cache.copy()).get(cache_key)) is not None:
        return hot_keys
    sample_df = key_hashes_df.sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample_df.rollup("_key").count().orderBy(desc("count")).take(n_buckets + 1)
    )
    rows_per_salt = max(counts.pop(None, 0) / n_buckets, 1)
    hot_keys = [
        {"_key": key, "_salts": math.ceil(n / rows_per_salt)}
        for key, n in counts.items()
        if n > rows_per_salt
    ]
    _hot_key_cache.append((cache_key, hot_keys))
    return hot_keys


class _KeySalter:
    """Salts the hot keys of a fact table, giving each a number of salts proportional to its row count.

    A key is hot if its row count exceeds a quarter of the average partition size. That allows at most
    four hot keys per shuffle partition, which bounds the list that is collected and broadcast here.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        spark = facts.sparkSession
        self._hash = xxhash64(*keys)
        hot_keys = _find_hot_keys(
            facts.select(self._hash.alias("_key")),
            _SALTS_PER_TASK * get_shuffle_partitions(spark),
        )
        self._hot = (
            broadcast(
                create_local_df(spark, hot_keys, schema_of(_key=LONG, _salts=INT))
            )
            if hot_keys
            else None
        )
        self.keys = [*keys, "_salt"] if hot_keys else list(keys)

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt by input partition ID, which also distributes duplicate rows and is stable across task retries."""
        return self._with_salt(facts, "pmod(spark_partition_id(), coalesce(_salts, 1))")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        return self._with_salt(
            lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self._hot is None:
            return rows
        joined_df = rows.withColumn("_key", self._hash).join(self._hot, "_key", "left")
        return joined_df.select(*rows.columns, expr(salt_expr).alias("_salt"))


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    table_rows: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    Uses a broadcast join if the lookup table is small enough, and ``salted_lookup_join`` otherwise.
    """
    if fits_broadcast_threshold(lookup_df, table_rows):
        return facts.join(broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(facts, lookup_df, keys, how, keys_like=keys_like)


def salted_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` as a shuffle join, salting hot keys to distribute them across tasks.

    Hot key detection scans the join key columns of ``facts``. Pass ``keys_like`` to scan a cheaper
    source of the same keys instead.
    """
    salter = _KeySalter(facts if keys_like is None else keys_like, keys)
    replicated_df = salter.replicate(lookup_df)
    if fits_broadcast_threshold(
        lookup_df, pieces=get_shuffle_partitions(facts.sparkSession)
    ):
        # A shuffle hash join avoids sorting the fact table.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salter.scatter(facts).join(replicated_df, salter.keys, how).drop("_salt")


def split_by_bloom_filter(
    facts: DataFrame, lookup_df: DataFrame, n_rows: int, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling it, into rows whose keys may be in ``lookup_df`` and rows whose keys are not.

    ``n_rows`` is the row count of ``lookup_df``. Broadcasts a Bloom filter of bounded size in which each key sets two
    bits of one word. All-zero words are omitted.
    """
    if n_rows > _BLOOM_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return facts, facts.limit(0)

    def hash_to_word_and_mask(rows: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *(rows[key].try_cast(lookup_df.schema[key].dataType) for key in keys)
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
        )
        first_bit, second_bit = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        return pmod(key_hash, _BLOOM_FILTER_WORDS), first_bit.bitwiseOR(second_bit)

    word_index, bit_mask = hash_to_word_and_mask(lookup_df)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = hash_to_word_and_mask(facts)
    might_contain = (word_index == bloom_df["word"]) & (
        bit_mask.bitwiseAND(bloom_df["bits"]) == bit_mask
    )
    return facts.join(broadcast(bloom_df), might_contain, "semi"), facts.join(
        broadcast(bloom_df), might_contain, "anti"
    )


def bloom_semi_join(
    facts: DataFrame, lookup_df: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Run a selective semi join of ``facts`` with the ``n_rows`` of ``lookup_df``, shuffling few unmatched rows."""
    keys_df = lookup_df.select(*keys)
    candidates_df = (
        facts
        if fits_broadcast_threshold(keys_df, n_rows)
        else split_by_bloom_filter(facts, keys_df, n_rows, keys)[0]
    )
    return lookup(candidates_df, keys_df, keys, "semi", table_rows=n_rows).select(
        facts.columns
    )


def join_users_and_items(
    facts: DataFrame,
    users_df: DataFrame,
    items_df: DataFrame,
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``users_df`` on ``user_id`` and to ``items_df`` on ``item_id``."""
    keys_like = facts if keys_like is None else keys_like
    with_users_df = lookup(facts, users_df, ["user_id"], how, keys_like=keys_like)
    return lookup(with_users_df, items_df, ["item_id"], how, keys_like=keys_like)


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str], like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner joins ``facts`` to lookup tables no larger than ``like``.

    ``facts`` is shuffled at most once, and the shuffled data stays cached until the ``with`` block exits.
    """
    if fits_broadcast_threshold(like):
        yield lambda lookup_df: facts.join(broadcast(lookup_df), list(keys))
        return
    salter = _KeySalter(facts, keys)
    partitioned_df = (
        salter.scatter(facts)
        .repartition(*salter.keys)
        .sortWithinPartitions(*salter.keys)
        .persist()
    )
    try:
        yield lambda lookup_df: partitioned_df.join(
            salter.replicate(lookup_df), salter.keys
        ).drop("_salt")
    finally:
        partitioned_df.unpersist()


def union_with_label(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union all tables, recording each row's source table name in ``label_col``."""
    labelled_dfs = [
        rows.select(lit(name).alias(label_col), "*") for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return union_df.agg(
        *[first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )
