"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "ratingloop",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rows sent to Python may contain large text values, and each task would buffer several 64 MB Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    conf = SparkConf().setAll(list((_DEFAULT_SPARK_CONF | (settings or {})).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
