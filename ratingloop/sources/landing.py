"""Readers for the landing directory, where numbered batch files arrive for ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract

from ratingloop.config import BATCH_PREFIX
from ratingloop.sources.external import OUR_NAMES
from ratingloop.tables import BATCH_FEED, schema_of

# Maps each feed column to its accepted names in a batch file. Spark reads missing columns as null.
_COLUMN_ALIASES = {
    name: [
        name,
        *[
            external_name
            for external_name, internal_name in OUR_NAMES.items()
            if internal_name == name
        ],
    ]
    for name in BATCH_FEED.without("file_no").names
}
_FILE_SCHEMA = schema_of(
    **{
        alias: BATCH_FEED.schema[name].dataType
        for name, aliases in _COLUMN_ALIASES.items()
        for alias in aliases
    }
)

# Matches .../batch_w3.parquet, and the files in a directory named batch_w3[.parquet] or batch_id=batch_w3.
_BATCH_PATH_PATTERN = rf"[/=]{BATCH_PREFIX}(\d{{1,9}})(?:\.parquet)?(?:/[^/]+)?$"


def read_landing(spark: SparkSession, directory: str) -> DataFrame:
    """Read all batch files as a single feed, with each file's number as ``file_no``."""
    return _load_feed(spark.read, str(directory))


def stream_landing(
    spark: SparkSession, directory: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Like ``read_landing``, as a stream that picks up files as they arrive."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _load_feed(reader, str(directory))


def _load_feed(reader, directory: str) -> DataFrame:
    df = reader.schema(_FILE_SCHEMA).parquet(
        directory, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    file_no = regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1).try_cast(
        "int"
    )
    columns = [
        coalesce(*aliases).alias(name) for name, aliases in _COLUMN_ALIASES.items()
    ]
    return df.select(file_no.alias("file_no"), *columns).filter("file_no IS NOT NULL")
