"""Tiled predictions match direct computation, and long training runs leave little data on disk."""

import numpy as np
import pytest
from ratingloop.models import grid
from ratingloop.tables import BUFFER, RAW_RATINGS
from tests.building import ACTION, NOW, count_rows, frame, rows_moved


def test_rows_are_packed_for_shuffle_and_unpacked_losslessly(spark, tmp_path):
    records = [
        (n % 7, 2**40 + n % 5, n / 8, n, f"w{n % 3}" if n % 4 else None, NOW)
        for n in range(3_000)
    ]
    extra_columns = (
        "array(ts, NULL) AS list",
        "struct(ts, batch_id) AS pair",
        "timestamp(ts) AS seen",
        "int(ts) AS small",
    )
    ratings_df = frame(
        spark, BUFFER, [*records, (None, 2**40), (0, None)]
    ).selectExpr("*", *extra_columns)
    users_df = spark.range(7).selectExpr(
        "id AS user_id", "0 AS segment", "array(double(id), 1D) AS vector"
    )
    items_df = spark.range(5).selectExpr(
        f"id + {2**40} AS item_id", "0 AS segment", "array(10D, double(id)) AS vector"
    )
    with rows_moved(spark, tmp_path / "log", per=ACTION) as rows_transferred:
        actual_df = grid.TileGrid(ratings_df, users_df, items_df, 2).products(
            users_df, items_df, "product"
        )
        actual_json = count_rows(actual_df.selectExpr("to_json(struct(*))"))
    expected_df = ratings_df.selectExpr(
        "*", f"10D * user_id + (item_id - {2**40}) AS product"
    )
    assert actual_json == count_rows(expected_df.selectExpr("to_json(struct(*))"))
    assert rows_transferred.total() < len(records) / 10


def test_sums_and_products_cover_tile_unpacked_in_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(grid, "_MIN_ROWS_PER_TILE", 900_000)
    ratings_df = spark.range(900_000).selectExpr(
        "id % 3 AS user_id", "id % 2 AS item_id", "2D AS rating"
    )
    users_df = spark.range(3).selectExpr(
        "id AS user_id", "0 AS segment", "array(double(id), 10D) AS vector"
    )
    items_df = spark.range(2).selectExpr(
        "id AS item_id", "0 AS segment", "array(1D, double(id)) AS vector"
    )
    tiles = grid.TileGrid(ratings_df, users_df, items_df, 2)
    sums_df = tiles.weighted_sums(items_df, "rating").selectExpr(
        "user_id", "vector[0] AS x", "vector[1] AS y"
    )
    assert count_rows(sums_df.groupBy("user_id").sum("x", "y")) == {
        (user, 600_000, 300_000): 1 for user in range(3)
    }
    product_counts_df = (
        tiles.products(users_df, items_df, "product").groupBy("product").count()
    )
    assert count_rows(product_counts_df) == {
        (product, 150_000): 1 for product in (0, 1, 2, 10, 11, 12)
    }
