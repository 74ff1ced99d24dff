"""The hybrid model's content-based component matches its formula and avoids shuffling a vector with every row."""

import numpy as np
import pytest
from ratingloop.functions.vectors import weighted_sum
from ratingloop.tables import RAW_RATINGS
from tests.building import frame, get_physical_plan


@pytest.mark.parametrize("width", [70, 128])
def test_weighted_sum_of_wide_vectors_avoids_object_hash_aggregate(spark, width):
    vectors_df = spark.range(600).selectExpr(
        "id % 200 AS key", f"transform(sequence(1, {width}), n -> 1D * n) AS vector"
    )
    sums_df = vectors_df.groupBy("key").agg(weighted_sum("vector", "key", width))
    assert "ObjectHashAggregate" not in get_physical_plan(sums_df)
    assert dict(sums_df.collect()) == {
        key: [3 * key * n for n in range(1, width + 1)] for key in range(200)
    }
