from pathlib import Path

import numpy as np
import pytest

from ratingloop.errors import JobError
from ratingloop.operators import catalogue
from ratingloop.plans import preparation
from ratingloop.sources.database import Database
from ratingloop.sources.landing import read_landing
from ratingloop.tables import (
    ALERTS,
    BUFFER,
    LEDGER,
    MODEL_METRICS,
    MOVIES,
    MOVIES_WITH_FEATURES,
    RATINGS,
    RAW_CSV_LINES,
    RAW_RATINGS,
)
from tests.building import NAN, count_rows, frame, read_output, write_parquet_file


def make_raw_lines_df(spark, files: dict[str, list[str]]):
    lines = [(name, line) for name, content in files.items() for line in content]
    return frame(
        spark, RAW_CSV_LINES, [(line_no, *line) for line_no, line in enumerate(lines)]
    )


def test_load_delivery_casts_types_quarantines_bad_lines_and_overwrites_only_when_complete(
    spark, tmp_path
):
    def list_tables() -> set[str]:
        return {path.stem for path in (tmp_path / "delivery").glob("*.parquet")}

    partial_files = {
        "ratings.csv": ["1,2,3.5,4", "1,2"],
        "movies.csv": [""],
        "genome-scores.csv": [""],
    }
    required_files = partial_files | {"genome-tags.csv": ["1,slow"]}
    preparation.load_delivery(
        make_raw_lines_df(spark, required_files | {"links.csv": ["2,somewhere"]}),
        tmp_path,
    )
    with pytest.raises(JobError, match="absent: genome-tags.csv$"):
        preparation.load_delivery(
            make_raw_lines_df(spark, partial_files), tmp_path
        ).raise_on_failure()
    assert "links" in list_tables()

    assert (
        preparation.load_delivery(
            make_raw_lines_df(spark, required_files), tmp_path
        ).failure
        is None
    )
    assert list_tables() == {
        "ratings",
        "movies",
        "genome_scores",
        "genome_tags",
        "quarantined_lines",
    }
    assert count_rows(read_output(spark, tmp_path / "delivery/ratings.parquet")) == {
        (1, 2, 3.5, 4): 1
    }
    assert count_rows(
        read_output(spark, tmp_path / "delivery/quarantined_lines.parquet")
    ) == {(1, "ratings.csv", "1,2"): 1}


def test_prepared_sets_account_for_every_row(spark, tmp_path):
    valid_rows = [(1, n, 3.0, n) for n in range(10)]
    history_df = frame(
        spark,
        RAW_RATINGS,
        [*valid_rows, (1, 0, 4.5, 0), (None, 1, 9.0, 1), (1, 1, NAN, None)],
    )
    for _ in range(2):
        outcome = preparation.prepare_rating_sets(history_df, tmp_path)
    assert outcome.report == {
        "rows_read": 13,
        "rows_rejected": 2,
        "repeats_dropped": 1,
        "rows_written": {"train": 7, "test": 2, "buffer": 1},
    }
    assert count_rows(outcome.result.filter("ts = 0")) == {(1, 0, 4.5, 0, "train"): 1}
    assert count_rows(
        read_output(spark, tmp_path / "prepared/sets/portion=buffer")
    ) == {valid_rows[-1]: 1}
    reasons = count_rows(
        read_output(spark, tmp_path / "prepared/quarantine"), "reasons"
    )
    assert reasons == {
        ("null_user_id,rating_out_of_range",): 1,
        ("null_rating,null_ts",): 1,
    }


def test_recent_sample_has_exact_size_despite_timestamp_ties(spark, tmp_path):
    history_df = frame(
        spark, RAW_RATINGS, [(1, 1, 3.0, ts) for ts in (None, 1, 5, 5, 5, 9)]
    )
    outcome = preparation.extract_recent_sample(history_df, tmp_path / "sample", size=3)
    assert outcome.report == {
        "source_rows": 6,
        "sample_rows": 3,
        "first_ts": 5,
        "last_ts": 9,
    }
    assert count_rows(outcome.result, "ts") == {(5,): 2, (9,): 1}


def test_read_landing_accepts_batch_files_and_directories(spark, tmp_path):
    holdout_df = frame(spark, RAW_RATINGS, [(1, 1, 3.0, ts) for ts in range(5)])
    landing_dir = Path(
        preparation.split_buffer_batches(holdout_df, tmp_path / "batch_w9", 2).folder
    )
    write_parquet_file(landing_dir / "batch_w12.parquet", RAW_RATINGS, [(1, 1, 3.0, 7)])
    write_parquet_file(landing_dir / "other.parquet", RAW_RATINGS, [(1, 1, 3.0, 8)])
    assert count_rows(read_landing(spark, landing_dir), "file_no", "batch_id") == {
        (1, None): 2,
        (2, None): 3,
        (12, None): 1,
    }


@pytest.mark.parametrize(
    "genres, features, shares",
    [
        ([], [], []),
        ([None, ""], [[], []], []),
        (["A|B"], [[0, 0]], [None, None]),
        (["A|B", "B|A|A"], [[0, 0], [0, 0]], [None, None]),
        (["A", None], [[0.5], [-0.5]], [1.0]),
    ],
)
def test_genre_pca_handles_degenerate_catalogues(spark, genres, features, shares):
    movies_df = frame(
        spark,
        MOVIES,
        [(movie_id, "t", movie_genres) for movie_id, movie_genres in enumerate(genres)],
    )
    projection = catalogue.compute_genre_pca(movies_df)
    assert [row.pca_features for row in sorted(projection.rows.collect())] == features
    assert projection.variance_shares == shares


def test_large_genre_vocabulary_is_fully_encoded_and_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = np.zeros((400, 5_020))
    vectors[:, :20] = rng.random((400, 20)) < np.linspace(0.05, 0.5, 20)
    vectors[rng.integers(0, 400, (2, 5_000)), np.arange(20, 5_020)] = 1
    genres = [
        "|".join(f"{genre:04d}" for genre in np.flatnonzero(vector))
        for vector in vectors
    ]
    movies_df = frame(
        spark,
        MOVIES,
        [(movie_id, "t", movie_genres) for movie_id, movie_genres in enumerate(genres)],
    )
    encoding = catalogue.encode_genres(movies_df)
    assert sorted(encoding.vocabulary.collect()) == [
        (f"{genre:04d}", genre + 1) for genre in range(5_020)
    ]
    assert [
        row.genre_vector for row in sorted(encoding.movies.collect())
    ] == vectors.tolist()

    centred = vectors - vectors.mean(axis=0)
    _, singular_values, loadings = np.linalg.svd(centred, full_matrices=False)
    top_components = loadings[:10].T * np.sign(
        loadings[range(10), np.abs(loadings[:10]).argmax(axis=1)]
    )
    projection = catalogue.compute_genre_pca(movies_df)
    features = np.array([row.pca_features for row in sorted(projection.rows.collect())])
    assert features == pytest.approx(centred @ top_components, abs=1e-7)
    assert projection.variance_shares == pytest.approx(
        singular_values[:10] ** 2 / (singular_values**2).sum()
    )


def test_missing_database_connection_raises(spark):
    with pytest.raises(JobError, match="no database connection"):
        Database.from_session(spark)
