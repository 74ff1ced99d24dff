"""Computing nearest neighbours does not shuffle a row for every (user, tile) pair."""

from ratingloop.models.neighbours import nearest_movies
from ratingloop.tables import RAW_RATINGS
from tests.building import ACTION, count_rows, frame, rows_moved


def test_small_tiles_do_not_inflate_shuffle_volume(spark, as_if_huge, tmp_path):
    likes = [(user, movie, 5.0) for user in range(100) for movie in range(30)]
    with rows_moved(spark, tmp_path / "log", per=ACTION) as rows_transferred:
        actual = count_rows(
            nearest_movies(frame(spark, RAW_RATINGS, likes), k=1, pairs_per_tile=100)
        )
    assert actual == {(movie, 1, int(movie == 0), 100, 1.0): 1 for movie in range(30)}
    assert rows_transferred.total() < 6 * len(likes)
