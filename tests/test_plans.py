"""Check physical plans for properties that affect performance at scale."""

import re

import pytest

from ratingloop.queries import dashboard, drift, preparation, quality
from tests.building import get_physical_plan, session_settings


@pytest.fixture
def plan(spark, data_root):
    def explain_query(query) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(query(spark, str(data_root / "sf0.001")))

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_overview,
        preparation.explore_ratings,
        quality.orphan_ratings,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(as_if_huge, plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(query))


def test_drift_query_prunes_columns_and_pushes_down_filters(plan):
    physical_plan = plan(drift.histogram_difference)
    assert "EqualTo(data_split,train)" in physical_plan
    assert set(re.findall("ReadSchema: struct<(.*)>", physical_plan)) == {
        "rating:double,data_split:string",
        "rating:double",
    }
    assert physical_plan.count("Exchange") == 1


def test_rating_range_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan(
        preparation.clean_ratings
    )
