"""Names and schemas of all tables.

``ts`` is event time in Unix seconds. Timestamps are timezone-naive and represent UTC.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)
SUM_DECIMAL = DecimalType(38, 16)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and schema. ``slice_column`` defines logical partitions that can be overwritten independently."""

    name: str
    schema: StructType
    slice_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def without(self, column_name: str) -> StructType:
        return StructType(
            [column for column in self.schema if column.name != column_name]
        )


_RATING_FIELDS = {"user_id": LONG, "item_id": LONG, "rating": DOUBLE, "ts": LONG}
RATING_COLUMNS = tuple(_RATING_FIELDS)
RATING_KEY = ("user_id", "item_id", "ts")
USER_ITEM_KEY = ("user_id", "item_id")

# External inputs.
RAW_CSV_LINES = Table(
    "raw_csv_lines", schema_of(line_id=LONG, file_name=STRING, line=STRING)
)
RAW_RATINGS = Table("raw_ratings", schema_of(**_RATING_FIELDS))
BATCH_FEED = Table(
    "batch_feed", schema_of(file_no=INT, **_RATING_FIELDS, batch_id=STRING)
)
SERVED_PREDICTIONS = Table(
    "served_predictions",
    schema_of(
        prediction_id=LONG,
        batch_id=STRING,
        user_id=LONG,
        item_id=LONG,
        predicted_rating=DOUBLE,
    ),
    slice_column="batch_id",
)
GENOME_SCORES = Table(
    "genome_scores", schema_of(item_id=LONG, tag_id=LONG, relevance=DOUBLE)
)
EVENTS = Table(
    "events",
    schema_of(event_id=LONG, ts=TIMESTAMP_NTZ, event_type=STRING, value=DOUBLE),
)

# Data tables.
MOVIES = Table("movies", schema_of(item_id=LONG, title=STRING, genres=STRING))
# The same table including feature vectors, which are null if the source file had none.
MOVIES_WITH_FEATURES = Table(
    MOVIES.name, StructType([*MOVIES.schema, *schema_of(pca_features=VECTOR)])
)
RATINGS = Table(
    "ratings", schema_of(**_RATING_FIELDS, data_split=STRING, loaded_at=TIMESTAMP_NTZ)
)
BUFFER = Table(
    "ratings_buffer",
    schema_of(
        **_RATING_FIELDS,
        batch_id=STRING,
        ingested_at=TIMESTAMP_NTZ,
        predicted_rating=DOUBLE
    ),
    slice_column="batch_id",
)
# The same table including the ID of the service response that each prediction came from.
BUFFER_WITH_PREDICTION_ID = Table(
    BUFFER.name,
    StructType([*BUFFER.schema, *schema_of(prediction_id=LONG)]),
    "batch_id",
)
QUARANTINE = Table(
    "quarantined_ratings",
    schema_of(
        **_RATING_FIELDS,
        batch_id=STRING,
        claimed_batch_id=STRING,
        ingested_at=TIMESTAMP_NTZ,
        reasons=STRING
    ),
    slice_column="batch_id",
)
QUARANTINED_LINES = Table(
    "quarantined_lines", StructType([*RAW_CSV_LINES.schema, *schema_of(reasons=STRING)])
)

# Precomputed statistics that avoid scanning the data tables.
BASELINE_SUMMARY = Table("baseline_summary", schema_of(rating=DOUBLE, n_rows=LONG))
BATCH_SUMMARIES = Table(
    "batch_summaries",
    schema_of(batch_id=STRING, rating=DOUBLE, n_rows=LONG),
    "batch_id",
)
COLUMN_STATISTICS = Table(
    "column_statistics",
    schema_of(
        table_name=STRING,
        column_name=STRING,
        n_rows=LONG,
        n_missing=LONG,
        n_distinct=LONG,
        top_count=LONG,
    ),
    slice_column="table_name",
)

# Audit tables.
LEDGER = Table(
    "ingestion_metadata",
    schema_of(
        id=LONG,
        batch_id=STRING,
        ingestion_date=TIMESTAMP_NTZ,
        record_count=LONG,
        status=STRING,
        notes=STRING,
    ),
    slice_column="batch_id",
)
ALERTS = Table(
    "drift_alerts",
    schema_of(
        id=LONG,
        alert_date=TIMESTAMP_NTZ,
        feature_name=STRING,
        drift_score=DOUBLE,
        threshold=DOUBLE,
        alert_triggered=BOOLEAN,
        notes=STRING,
    ),
)
ALERT_ARCHIVE = Table("drift_alerts_archive", ALERTS.schema)
DRIFT_HISTOGRAMS = Table(
    "drift_histograms",
    schema_of(
        checked_at=TIMESTAMP_NTZ,
        source=STRING,
        rating=DOUBLE,
        n_rows=LONG,
        share=DOUBLE,
        pct_of_rows=DOUBLE,
    ),
)
BATCH_STATUS = Table(
    "batch_status",
    schema_of(
        batch_id=STRING, n_predicted=LONG, mae=DOUBLE, rmse=DOUBLE, status=STRING
    ),
    slice_column="batch_id",
)
MODEL_METRICS = Table(
    "model_metrics",
    schema_of(
        id=LONG,
        model_version=STRING,
        training_date=TIMESTAMP_NTZ,
        rmse=DOUBLE,
        mae=DOUBLE,
        precision_at_10=DOUBLE,
        data_size=LONG,
        notes=STRING,
    ),
)
TUNING_TRIALS = Table(
    "tuning_trials",
    schema_of(
        tuned_at=TIMESTAMP_NTZ,
        factors=INT,
        penalty=DOUBLE,
        fit_rows=LONG,
        scored_rows=LONG,
        rmse=DOUBLE,
        mae=DOUBLE,
        mean_only_rmse=DOUBLE,
        is_best=BOOLEAN,
    ),
)
VALIDATIONS = Table(
    "model_validations",
    schema_of(
        model_version=STRING,
        check_name=STRING,
        value=DOUBLE,
        comparison=STRING,
        threshold=DOUBLE,
        passed=BOOLEAN,
    ),
    slice_column="model_version",
)
DECISIONS = Table(
    "retraining_decisions",
    schema_of(
        id=LONG,
        decision_date=TIMESTAMP_NTZ,
        decision=STRING,
        reason=STRING,
        buffer_size=LONG,
        drift_score=DOUBLE,
        notes=STRING,
    ),
)

# Tables maintained by the streaming jobs.
BUFFER_SIZES = Table("buffer_sizes", schema_of(batch_id=STRING, records=LONG))
SCORED_RATINGS = Table(
    "scored_ratings",
    schema_of(**_RATING_FIELDS, batch_id=STRING, predicted_rating=DOUBLE),
)
BATCH_ERRORS = Table(
    "batch_errors",
    schema_of(
        batch_id=STRING,
        n_rows=LONG,
        n_predicted=LONG,
        mae=DOUBLE,
        rmse=DOUBLE,
        status=STRING,
    ),
)
MATCHED_RATINGS = Table("matched_ratings", BUFFER_WITH_PREDICTION_ID.schema, "batch_id")
LATE_ANSWERS = Table("late_answers", SERVED_PREDICTIONS.schema)
REQUEST_TALLIES = Table(
    "request_tallies",
    StructType(
        [
            *SERVED_PREDICTIONS.schema,
            *schema_of(rating=DOUBLE, n_rows=LONG, n_answers=LONG),
        ]
    ),
    slice_column="batch_id",
)
_COVERAGE_FIELDS = {
    "batch_id": STRING,
    "n_rows": LONG,
    "n_waiting": LONG,
    "n_predicted": LONG,
    "unmatched_answers": LONG,
}
ERROR_SUMS = Table(
    "error_sums",
    schema_of(
        **_COVERAGE_FIELDS,
        magnitude=INT,
        n_evaluated=LONG,
        absolute=SUM_DECIMAL,
        squared=SUM_DECIMAL
    ),
)
LIVE_ERRORS = Table(
    "live_errors", schema_of(**_COVERAGE_FIELDS, mae=DOUBLE, rmse=DOUBLE, status=STRING)
)
UNIQUE_RATINGS = Table(
    "unique_ratings",
    schema_of(**_RATING_FIELDS, n_copies=LONG, first_file_no=INT, week_slot=LONG),
    slice_column="week_slot",
)
UNIQUE_ARRIVALS = Table("unique_rating_arrivals", UNIQUE_RATINGS.schema)
DRIFT_STATUS = Table(
    "drift_status",
    schema_of(
        feature_name=STRING,
        new_rows=LONG,
        drift_score=DOUBLE,
        threshold=DOUBLE,
        alert_triggered=BOOLEAN,
    ),
)
DAILY_RATINGS = Table(
    "daily_ratings", schema_of(day=DATE, n_rows=LONG, n_valid=LONG, mean_rating=DOUBLE)
)
ALERT_STATUS = Table(
    "alert_status",
    schema_of(
        feature_name=STRING,
        n_checks=LONG,
        n_triggered=LONG,
        max_score=DOUBLE,
        latest_id=LONG,
        latest_date=TIMESTAMP_NTZ,
        latest_score=DOUBLE,
        latest_triggered=BOOLEAN,
    ),
)

# CORE_TABLES exist in every store after the initial load; STORE_TABLES lists all tables a store can contain.
CORE_TABLES = (RATINGS, BUFFER, MOVIES_WITH_FEATURES, LEDGER, MODEL_METRICS, ALERTS)
STORE_TABLES = (
    *CORE_TABLES,
    SERVED_PREDICTIONS,
    BASELINE_SUMMARY,
    BATCH_SUMMARIES,
    COLUMN_STATISTICS,
    QUARANTINE,
    QUARANTINED_LINES,
    ALERT_ARCHIVE,
    DRIFT_HISTOGRAMS,
    BATCH_STATUS,
    TUNING_TRIALS,
    VALIDATIONS,
    DECISIONS,
    BUFFER_SIZES,
    SCORED_RATINGS,
    BATCH_ERRORS,
    MATCHED_RATINGS,
    LATE_ANSWERS,
    REQUEST_TALLIES,
    ERROR_SUMS,
    LIVE_ERRORS,
    UNIQUE_RATINGS,
    UNIQUE_ARRIVALS,
    DRIFT_STATUS,
    DAILY_RATINGS,
    ALERT_STATUS,
)
