"""Read and write the JSON Lines files exchanged with an external scoring service, using its field names."""

from pyspark.sql import DataFrame, SparkSession

from ratingloop.sources.external import OUR_NAMES

_REQUEST_SCHEMA = "userId LONG, movieId LONG, batch_id STRING"
_RESPONSE_SCHEMA = "prediction_id LONG, batch_id STRING, userId LONG, movieId LONG, predicted_rating DOUBLE"


def write_requests(requests_df: DataFrame, path: str) -> None:
    column_mapping = {internal: external for external, internal in OUR_NAMES.items()}
    requests_df.withColumnsRenamed(column_mapping).write.json(str(path))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, _REQUEST_SCHEMA)


def read_served_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the service's responses into the ``served_predictions`` schema."""
    return _read(spark, path, _RESPONSE_SCHEMA)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON, failing on malformed records so that a broken service is not mistaken for an idle one."""
    return spark.read.json(str(path), schema, mode="FAILFAST").withColumnsRenamed(
        OUR_NAMES
    )
