from ratingloop.config import MinimumActivity
from ratingloop.operators.activity import filter_to_k_core, filter_low_activity
from ratingloop.tables import RAW_RATINGS
from tests.building import count_rows, frame

MIN_TWO_RATINGS = MinimumActivity(min_user_rows=2, min_item_rows=2)


def test_k_core_removes_chain_that_single_pass_only_shortens(spark):
    core_pairs = [(user, item) for user in (-1, 0) for item in (-1, 0)]
    chain_pairs = [(user, item) for user in range(1, 7) for item in (user - 1, user)]
    ratings = frame(
        spark, RAW_RATINGS, [(*pair, 3.0, 0) for pair in core_pairs + chain_pairs]
    )
    assert (
        filter_low_activity(ratings, MIN_TWO_RATINGS).count()
        == len(core_pairs + chain_pairs) - 1
    )
    k_core_df = filter_to_k_core(ratings, MIN_TWO_RATINGS)
    assert count_rows(k_core_df) == {(*pair, 3.0, 0, 2, 2): 1 for pair in core_pairs}


def test_k_core_counts_duplicate_rows(spark):
    ratings = frame(
        spark, RAW_RATINGS, [(1, 1, 3.0, 0), (1, 1, 3.0, 0), (2, 2, 3.0, 0)]
    )
    assert count_rows(filter_to_k_core(ratings, MIN_TWO_RATINGS)) == {
        (1, 1, 3.0, 0, 2, 2): 2
    }


def test_k_core_removes_active_user_when_their_items_are_removed(spark):
    pairs = [(1, item) for item in range(10)] + [(2, 0), (2, 20), (3, 20), (3, 20)]
    assert count_rows(
        filter_to_k_core(frame(spark, RAW_RATINGS, pairs), MIN_TWO_RATINGS)
    ) == {(3, 20, None, None, 2, 2): 2}
