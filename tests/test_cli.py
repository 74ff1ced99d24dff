import json

import pytest

from ratingloop.cli import main
from ratingloop.plans.reports import REPORTS
from ratingloop.sources.database import JDBC_URL_KEY, Database
from ratingloop.sources.store import Store
from ratingloop.tables import (
    BUFFER,
    MOVIES_WITH_FEATURES,
    RATINGS,
    RAW_RATINGS,
    SERVED_PREDICTIONS,
)
from tests.building import NOW, populate_store, session_settings, write_parquet_file

BUFFER_ROWS = [
    (user, movie, 4.0 + movie % 2, user, "batch_w1")
    for user in range(3)
    for movie in range(2)
]
PREDICTION_ROWS = [(user, "batch_w1", user, 0, 3.5) for user in range(3)]


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a function that runs a CLI command and returns its report. ``@`` expands to the test's temp directory."""

    def run_command(command: str, status: int = 0) -> dict:
        assert main(command.replace("@", f"{tmp_path}/").split()) == status
        captured = capsys.readouterr()
        return json.loads(captured.out or "{}") | {"errors": captured.err}

    return run_command


def write_raw_csv_files(output_dir) -> None:
    ratings = [
        f"{n % 20},{n % 13},{1 + n % 20 % 3 + n % 13 % 2},{n}" for n in range(500)
    ]
    output_dir.mkdir()
    (output_dir / "ratings.csv").write_text(
        "\r\n".join(["userId,movieId,rating,timestamp", *ratings, "oops"])
    )
    (output_dir / "movies.csv").write_text(
        "\n".join(f'{n},"Film {n}, The",G{n % 2}|G{n % 3}' for n in range(13))
    )
    (output_dir / "genome-scores.csv").write_text("1,1,0.5")


def test_end_to_end_from_raw_csv_to_recommendations(spark, run, tmp_path):
    write_raw_csv_files(tmp_path / "raw")
    assert (
        "genome-tags.csv"
        in run("load-delivery --source @raw --target @typed", status=1)["errors"]
    )
    (tmp_path / "raw" / "genome-tags.csv").write_text("1,slow")
    assert (
        run("load-delivery --source @raw --target @typed")["files"][0]["loaded_lines"]
        == 500
    )
    run("prepare-sets --source @typed/delivery/ratings.parquet --target @work")
    run(
        "extract-sample --source @work/prepared/sets/portion=train --target @work --size 300"
    )
    run(
        "split-batches --source @work/prepared/sets/portion=buffer --target @landing --batches 3"
    )
    run("build-features --source @typed/delivery/movies.parquet --target @work")

    store_args = "--store @store --as-of 2024-01-31T01:00+01:00"
    assert (
        run(
            f"initial-load {store_args} --ratings @work/sample --movies @work/features"
        )["train"]
        == 210
    )
    assert (
        len(
            Store(spark, tmp_path / "store")
            .read(MOVIES_WITH_FEATURES)
            .first()
            .pca_features
        )
        == 3
    )
    assert run(f"ingest-next {store_args} --landing @landing")["batch_id"] == "batch_w1"
    threshold_args = "--min-rows 50 --ks-statistic 0 --min-buffer-rows 50"
    cycle = run(
        f"cycle {store_args} --landing @landing --export-to @sets {threshold_args} --train"
    )
    assert (cycle["records_ingested"], cycle["buffer_size"], cycle["retrain"]) == (
        34,
        50,
        True,
    )
    assert (
        "no file for batch_w4"
        in run(f"ingest-next {store_args} --landing @landing", status=1)["errors"]
    )

    assert run("validate-model --store @store")["failed_checks"] == []
    assert run("score --store @store")["rows_updated"] == 50
    assert run("recommend --store @store --target @lists --length 1")["rows"] > 0
    assert run("recommend-to-newcomers --store @store --target @lists")["rows"] == 0
    [decision] = run(f"report {store_args} --name decision-history")["first_rows"]
    assert (decision["decision"], decision["date_text"]) == (
        "trigger_actual",
        "2024-01-31 00:00",
    )
    assert run(f"merge-buffer {store_args}")["rows_moved"] == 50
    assert run("compact --store @store --table ratings")["rows"] == 350

    run("stream --store @store --job ingest --source @landing")
    batches = run(f"report {store_args} --name reconciliation")["first_rows"]
    assert {batch["verdict"] for batch in batches} == {"match"}

    assert run("clear-buffer --store @store")["rows_removed"] == 50
    run("cycle --store @store --as-of 2024-03-01 --landing @landing --export-to @sets")
    assert (
        Store(spark, tmp_path / "store")
        .read(BUFFER)
        .filter("predicted_rating IS NOT NULL")
        .count()
        == 50
    )
    assert (
        run(f"build-store {store_args} --source @raw --landing @landing")["train"]
        == 315
    )


def test_every_report_runs_on_imported_tables(spark, run, data_root, tmp_path):
    assert (
        "ratings_buffer"
        in run(f"adopt-tables --store @store --source {data_root}/sf0.001")["adopted"]
    )
    store = Store(spark, tmp_path / "store")
    assert [
        name
        for name, build_report in REPORTS.items()
        if build_report(store, NOW).isEmpty()
    ] == []


def test_remaining_commands_run_on_imported_tables(run, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    write_parquet_file(
        tmp_path / "landing" / "batch_w6.parquet", RAW_RATINGS, [(1, 1, 3.0, 0)]
    )
    write_parquet_file(
        tmp_path / "landing" / "batch_w8.parquet", RAW_RATINGS, [(1, 1, 3.0, 1)]
    )
    as_of_arg = "--as-of 2024-01-31"
    predictions_arg = f"--answers {source_dir}/served_predictions.parquet"
    for command in (
        f"adopt-tables --source {source_dir}",
        "validate-ratings --target @validated",
        f"reload-failed {as_of_arg} --landing @landing",
        f"ingest-and-score {as_of_arg} {predictions_arg} --landing @landing",
        f"request-predictions {predictions_arg} --target @requests",
        f"log-performance {as_of_arg} --tolerance 0.2",
        "export-alerts --target @alerts --features rating_mean --untriggered",
        f"archive-alerts {as_of_arg} --days 10",
        f"trigger-retraining {as_of_arg} --export-to @sets --no-train",
        "release --as-of 2024-02-01 --export-to @sets",
        f"score-batch {predictions_arg} --batch batch_w7 --target @listed",
        "export-sets --target @sets",
        "stream --job unique --source @landing",
        "fold-unique-ratings",
        "drop-batches --batches batch_w6 batch_w8",
        f"stream --job score --source @landing {predictions_arg}",
        "stream --job drift --source @landing --files-per-trigger 1",
        f"stream --job alert-status --source {source_dir}/drift_alerts.parquet",
    ):
        run(f"{command} --store @store")


def test_predefined_query_accepts_any_as_of_date(spark, run, data_root):
    report = run(
        f"query --name alert_summary --source {data_root}/sf0.001 --as-of 2030-01-01 --target @summary"
    )
    assert [row["triggered_last_day"] for row in report["first_rows"]] == [0]
    assert spark.read.parquet(report["folder"]).count() == 1


def test_fails_on_missing_options_and_inputs(run):
    with pytest.raises(SystemExit):
        run("initial-load --store @store --ratings @ratings --movies @movies")
    report = run(
        "initial-load --store @store --ratings @ratings --movies @movies --as-of 2024-01-31",
        status=1,
    )
    assert "PATH_NOT_FOUND" in report["errors"]
    assert (
        "no table ratings"
        in run("monitor-drift --store @store --as-of 2024-01-31", status=1)["errors"]
    )


def test_database_backed_buffer_commands(spark, run, store, tmp_path):
    populate_store(store, {BUFFER: BUFFER_ROWS})
    write_parquet_file(
        tmp_path / "answers" / "first.parquet", SERVED_PREDICTIONS, PREDICTION_ROWS
    )
    write_parquet_file(
        tmp_path / "landing" / "batch_w2.parquet",
        RAW_RATINGS,
        [(7, 7, 3.0, 7), (7, 7, 9.0, 7)],
    )
    assert JDBC_URL_KEY in run("database-set-up --store @store", status=1)["errors"]
    with session_settings(spark, {JDBC_URL_KEY: Database.embedded(spark).url}):
        run("database-set-up --store @store")
        [loaded] = run("database-ingest --landing @landing --as-of 2024-01-31")["files"]
        assert (loaded["batch_id"], loaded["accepted"]) == ("batch_w2", 1)
        assert run("database-write-back --answers @answers")["rows_updated"] == {
            "batch_w1": 3
        }


def test_scoring_search_and_stream_join_after_maintenance(run, store, tmp_path):
    movies = [(0, "The Quiet Year", "Drama"), (1, "Yearning", None)]
    train = [(9, 0, 5.0, 0, "train", NOW)]
    populate_store(
        store,
        {
            RATINGS: train,
            BUFFER: BUFFER_ROWS,
            SERVED_PREDICTIONS: PREDICTION_ROWS,
            MOVIES_WITH_FEATURES: movies,
        },
    )
    assert run("summarise --store @store")["counted"] == ["ratings", "ratings_buffer"]
    assert run("maintain --store @store")["rows"]["ratings_buffer"] == len(BUFFER_ROWS)
    assert run("score --store @store --answers stored")["rows_updated"] == 3
    assert run("summarise --store @store")["counted"] == []
    assert run("similar-movies --store @store --target @out")["rows"] == 2

    (tmp_path / "phrases.txt").write_text("YEAR\ndrama\nnothing")
    run("build-search-index --store @store --target @out")
    hits = run("search --index @out/search_index --phrases @phrases.txt")["first_rows"]
    assert sorted((hit["phrase"], hit["item_id"]) for hit in hits) == [
        ("YEAR", 0),
        ("YEAR", 1),
        ("drama", 0),
    ]

    write_parquet_file(tmp_path / "ratings" / "first.parquet", BUFFER, BUFFER_ROWS)
    write_parquet_file(
        tmp_path / "answers" / "first.parquet", SERVED_PREDICTIONS, PREDICTION_ROWS
    )
    [metrics] = run(
        "match-streams --store @store --ratings @ratings --answers @answers"
    )["first_rows"]
    assert (metrics["n_waiting"], metrics["mae"]) == (3, 0.5)
