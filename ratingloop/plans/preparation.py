"""Jobs that turn a raw delivery into input files for the initial load and incremental ingestion.

Each job writes to a fixed subfolder of its ``target``, which is overwritten on rerun.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if
from pyspark.sql.types import StructType

from ratingloop.config import TEST, TRAIN
from ratingloop.execution import (
    run_concurrently,
    run_with_scratch_cleanup,
    create_local_df,
    create_scratch_path,
)
from ratingloop.functions.numbers import total
from ratingloop.functions.ratings import format_batch_name
from ratingloop.operators import catalogue, cleaning, splitting
from ratingloop.operators.delivery import DELIVERY_FILES, CsvFileSpec, parse_records
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.sources.csv_records import CsvRecords, read_records
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import WriteResult, write_parquet
from ratingloop.tables import BOOLEAN, LONG, RAW_CSV_LINES, STRING, schema_of

# Cumulative upper bound of each split of the cleaned history: 70% train, 20% test and 10% holdout.
SPLIT_BOUNDARIES = {TRAIN: 0.7, TEST: 0.9, "buffer": 1.0}
RECENT_SAMPLE_ROWS = 1_000_000
NUM_HOLDOUT_BATCHES = 5

_FILE_COUNTS_SCHEMA = schema_of(
    file_name=STRING,
    required=BOOLEAN,
    present=BOOLEAN,
    loaded_lines=LONG,
    rejected_lines=LONG,
    skipped_lines=LONG,
)


def load_delivery(
    lines: DataFrame, target: str, file_specs: Sequence[CsvFileSpec] = DELIVERY_FILES
) -> Outcome:
    """Write one typed table per delivered file to ``delivery`` and quarantine malformed lines.

    The result counts the loaded, rejected and skipped lines of each file. The job fails if a required file is missing.
    """
    spark = lines.sparkSession
    output = Output(spark, target, "delivery")
    line_counts, record_counts = lines.select(
        array(*[count_if(col("file_name") == spec.name) for spec in file_specs]),
        array(*[count_if(spec.is_record()) for spec in file_specs]),
    ).first()
    parsed_dfs = [parse_records(lines, spec) for spec in file_specs]

    def load_file(spec: CsvFileSpec, records_df: DataFrame, n_lines: int) -> int:
        if not n_lines:
            return 0
        valid_df = records_df.filter("well_formed").select(spec.schema.names)
        return write_parquet(valid_df, output.draft(f"{spec.table_name}.parquet")).count

    *loaded_counts, _ = run_concurrently(
        spark,
        *[
            partial(load_file, *args)
            for args in zip(file_specs, parsed_dfs, line_counts)
        ],
        partial(_quarantine_lines, parsed_dfs, output),
    )
    file_stats = [
        dict(
            zip(
                _FILE_COUNTS_SCHEMA.names,
                (
                    spec.name,
                    spec.required,
                    n_lines > 0,
                    n_loaded,
                    n_records - n_loaded,
                    n_lines - n_records,
                ),
            )
        )
        for spec, n_lines, n_records, n_loaded in zip(
            file_specs, line_counts, record_counts, loaded_counts
        )
    ]
    missing_files = [
        stats["file_name"]
        for stats in file_stats
        if stats["required"] and not stats["present"]
    ]
    failure = (
        f"required files are absent: {', '.join(missing_files)}"
        if missing_files
        else None
    )
    return finish_job(
        "load_delivery",
        create_local_df(spark, file_stats, _FILE_COUNTS_SCHEMA),
        failure,
        files=file_stats,
    ).published(output)


def read_delivered_file(lines: DataFrame, spec: CsvFileSpec, target: str) -> Outcome:
    """Parse one file into typed records, flagging and quarantining the malformed ones."""
    output = Output(lines.sparkSession, target, f"{spec.table_name}_check")
    records_df = parse_records(lines, spec)
    quarantine_result = _quarantine_lines([records_df], output)
    typed_df = records_df.select("line_id", "well_formed", *spec.schema.names)
    return finish_job(
        "read_delivered_file",
        typed_df,
        file=spec.name,
        malformed_lines=quarantine_result.count,
    ).published(output)


def _quarantine_lines(parsed: Sequence[DataFrame], output: Output) -> WriteResult:
    malformed_dfs = [
        df.filter("NOT well_formed").select(RAW_CSV_LINES.columns) for df in parsed
    ]
    return write_parquet(
        reduce(DataFrame.union, malformed_dfs),
        output.draft("quarantined_lines.parquet"),
    )


def prepare_rating_sets(
    history: DataFrame, target: str, boundaries: Mapping[str, float] = SPLIT_BOUNDARIES
) -> Outcome:
    """Clean the history and divide it by time into ``prepared/sets/portion=<name>`` and ``prepared/quarantine``."""
    spark = history.sparkSession
    output = Output(spark, target, "prepared")
    invalid_df = cleaning.select_rejected(cleaning.flag_invalid_rows(history))
    deduplicated_df = cleaning.deduplicate(cleaning.valid_rows(history))
    quarantine_result, cleaned_result = run_concurrently(
        spark,
        lambda: write_parquet(invalid_df, output.draft("quarantine")),
        lambda: write_parquet(
            deduplicated_df,
            create_scratch_path(spark, "cleaned"),
            valid=total("n_copies"),
        ),
    )
    splits_df = splitting.split_by_time(
        cleaned_result.rows, boundaries, "portion", cleaned_result.count
    )
    split_counts = {name: count_if(col("portion") == name) for name in boundaries}
    splits_result = write_parquet(
        splits_df, output.draft("sets"), "portion", **split_counts
    )
    return finish_job(
        "prepare_rating_sets",
        splits_result.rows,
        rows_read=quarantine_result.count + cleaned_result.measures["valid"],
        rows_rejected=quarantine_result.count,
        repeats_dropped=cleaned_result.measures["valid"] - cleaned_result.count,
        rows_written=splits_result.measures,
    ).published(output, splits_result)


def extract_recent_sample(
    history: DataFrame, target: str, size: int = RECENT_SAMPLE_ROWS
) -> Outcome:
    """Write the ``size`` most recent rows of the history to ``sample``."""
    output = Output(history.sparkSession, target, "sample")
    n_rows = history.count()
    recent_df = splitting.most_recent(history, size, n_rows)
    write_result = write_parquet(
        recent_df, output.draft(), first_ts=F.min("ts"), last_ts=F.max("ts")
    )
    return finish_job(
        "extract_recent_sample",
        write_result.rows,
        source_rows=n_rows,
        sample_rows=write_result.count,
        **write_result.measures,
    ).published(output, write_result)


def split_buffer_batches(
    holdout_df: DataFrame, target: str, n_batches: int = NUM_HOLDOUT_BATCHES
) -> Outcome:
    """Split holdout ratings into consecutive batches under ``batches``, so ``target`` can serve as a landing folder."""
    output, write_result = stage_batches(holdout_df, target, n_batches)
    return finish_job(
        "split_buffer_batches", write_result.rows, rows_per_batch=write_result.measures
    ).published(output, write_result)


def stage_batches(
    holdout_df: DataFrame, target: str, n_batches: int = NUM_HOLDOUT_BATCHES
) -> tuple[Output, WriteResult]:
    """Write the batches to staging and record their row counts. The caller is responsible for publishing them."""
    output = Output(holdout_df.sparkSession, target, "batches")
    batch_names = [format_batch_name(i + 1) for i in range(n_batches)]
    batch_counts = {name: count_if(col("batch_id") == name) for name in batch_names}
    return output, write_parquet(
        splitting.split_into_batches(holdout_df, n_batches),
        output.draft(),
        "batch_id",
        **batch_counts,
    )


def build_movie_features(
    movies: DataFrame, target: str, n_components: int = 10
) -> Outcome:
    """Write each movie to ``features``, with the principal components of its genres in ``pca_features``."""
    output = Output(movies.sparkSession, target, "features")
    features = catalogue.compute_genre_pca(
        movies.select("item_id", "title", "genres"), n_components
    )
    write_result = write_parquet(features.rows, output.draft())
    return finish_job(
        "build_movie_features",
        write_result.rows,
        movies=write_result.count,
        variance_shares=features.variance_shares,
    ).published(output, write_result)


def load_csv(
    spark: SparkSession, source: str, schema: StructType, target: str, name: str = "csv"
) -> Outcome:
    """Load CSV files of any size into ``<name>/records.parquet``, supporting multiline quoted fields.

    Malformed records go to ``<name>/quarantine.parquet`` with their starting line, raw text and rejection reason.
    """
    output = Output(spark, target, name)

    def write_outputs(csv_records: CsvRecords) -> list[WriteResult]:
        tables = {
            "records.parquet": csv_records.records,
            "quarantine.parquet": csv_records.malformed,
        }
        return run_concurrently(
            spark,
            *[
                partial(write_parquet, df, output.draft(file_name))
                for file_name, df in tables.items()
            ],
        )

    records_result, quarantine_result = run_with_scratch_cleanup(
        spark, partial(read_records, spark, source, schema), write_outputs
    )
    outcome = finish_job(
        "load_csv",
        records_result.rows,
        records=records_result.count,
        quarantined=quarantine_result.count,
    )
    return outcome.published(output, records_result)
