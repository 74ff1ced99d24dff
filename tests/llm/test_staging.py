import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratingloop.llm.arrays import with_small_batches, small_batches
from ratingloop.llm.staging import lookup_join, lookup_join_texts, stage
from tests.building import ACTION, count_rows, rows_moved
from tests.llm.texts import documents, table


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_texts_matches_lookup_join(spark, never_broadcast, how):
    rows = [(doc_id, f"text {doc_id}") for doc_id in [*range(300), 7, None]]
    docs = documents(spark, rows).withColumns(
        {"doc_id": col("doc_id").cast("int"), "word": lit("extra")}
    )
    lookup = stage(
        table(
            spark,
            "doc_id bigint, cuts bigint",
            [(None, 0), *((n, -n) for n in range(0, 400, 7))],
        )
    )
    actual_df = lookup_join_texts(docs, lookup, ["doc_id"], how)
    expected_df = lookup_join(docs, lookup, ["doc_id"], how)
    assert actual_df.dtypes == expected_df.dtypes
    assert count_rows(actual_df) == count_rows(expected_df)


def test_large_lookup_join_does_not_shuffle_unmatched_texts(
    spark, never_broadcast, tmp_path
):
    docs = spark.range(20_000).selectExpr("id as doc_id", "string(id) as text")
    lookup = stage(spark.range(0, 20_000, 20).selectExpr("id as doc_id", "-id as cuts"))
    joined_df = lookup_join_texts(docs, lookup, ["doc_id"])
    with rows_moved(spark, tmp_path / "log", ACTION) as row_counts:
        assert len(joined_df.collect()) == 20_000
    assert 2 * lookup.count <= row_counts.total() < 2.5 * lookup.count


def test_limits_arrow_batch_size_and_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = session.conf.getAll
    texts = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) || id AS text")

    def get_batch_sizes() -> DataFrame:
        return texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )

    with small_batches(session):
        assert max(get_batch_sizes().collect()).n < 35
        assert with_small_batches(texts) is texts
    batch_sizes_df = with_small_batches(get_batch_sizes())
    assert max(batch_sizes_df.collect()).n < 35
    assert batch_sizes_df.sparkSession is session
    assert (max(get_batch_sizes().collect()).n, session.conf.getAll) == (
        100,
        original_conf,
    )
