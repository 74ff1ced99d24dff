import pytest
from pyspark.sql.functions import spark_partition_id

from ratingloop.operators.joins import (
    fits_broadcast_threshold,
    lookup,
    repeated_lookup,
    combine_summaries,
)
from tests.building import count_rows, get_physical_plan, session_settings
from tests.comparing import assert_same_table

N_FACTS = 120_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one join key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 5000 END"
    )
    return spark.range(N_FACTS, numPartitions=32).selectExpr(f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(4_000).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(either_size, facts, table, how):
    assert_same_table(lookup(facts, table, ["key"], how), facts.join(table, "key", how))


def test_hot_keys_are_spread_across_partitions(as_if_huge, facts, table):
    def get_max_partition_fraction(joined_df) -> float:
        return (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            / N_FACTS
        )

    assert get_max_partition_fraction(facts.join(table, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(facts, table, ["key"])) < 1 / 4


def test_only_tables_within_the_threshold_are_broadcast(spark, table):
    uniform_df = spark.range(N_FACTS).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_physical_plan(lookup(uniform_df, table, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_physical_plan(lookup(uniform_df, table, ["key"]))
        assert fits_broadcast_threshold(table, n_rows=10)


def test_repeated_lookup_joins_multiple_tables_and_releases_cache(
    spark, either_size, facts, table
):
    with repeated_lookup(facts, ["key"], like=table) as join:
        for lookup_df in (table, table.filter("key < 10")):
            assert_same_table(join(lookup_df), facts.join(lookup_df, "key"))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_combine_summaries_returns_a_row_when_one_input_is_empty(spark):
    single_row_df = spark.range(1).selectExpr("5 AS a")
    empty_df = spark.range(0).selectExpr("6 AS b")
    assert count_rows(combine_summaries(single_row_df, empty_df)) == {(5, None): 1}
