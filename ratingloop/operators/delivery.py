"""Parse the lines of a raw CSV delivery into typed rows.

Spark's CSV reader accepts unclosed quotes and parses tokens like ``NaN`` as numbers. Deliveries must
comply with RFC 4180, so each line is first validated against a regex built from its file's schema.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, when
from pyspark.sql.types import StructType

from ratingloop.functions.columns import evaluate_once
from ratingloop.tables import (
    DOUBLE,
    GENOME_SCORES,
    LONG,
    MOVIES,
    RAW_RATINGS,
    STRING,
    schema_of,
)


@dataclass(frozen=True)
class CsvFileSpec:
    """The name, header line and target schema of a CSV file in a delivery."""

    name: str
    header: str
    schema: StructType
    required: bool = True

    @property
    def table_name(self) -> str:
        return self.name.removesuffix(".csv").replace("-", "_")

    def is_record(self) -> Column:
        """Return a predicate matching this file's lines, excluding empty lines and headers."""
        return (col("file_name") == self.name) & ~col("line").isin("", self.header)


RATINGS_CSV = CsvFileSpec(
    "ratings.csv", "userId,movieId,rating,timestamp", RAW_RATINGS.schema
)
MOVIES_CSV = CsvFileSpec("movies.csv", "movieId,title,genres", MOVIES.schema)
DELIVERY_FILES = (
    RATINGS_CSV,
    MOVIES_CSV,
    CsvFileSpec("genome-scores.csv", "movieId,tagId,relevance", GENOME_SCORES.schema),
    CsvFileSpec("genome-tags.csv", "tagId,tag", schema_of(tag_id=LONG, tag=STRING)),
    CsvFileSpec(
        "tags.csv",
        "userId,movieId,tag,timestamp",
        schema_of(user_id=LONG, item_id=LONG, tag=STRING, ts=LONG),
        required=False,
    ),
    CsvFileSpec(
        "links.csv",
        "movieId,link",
        schema_of(item_id=LONG, link=STRING),
        required=False,
    ),
)

# Regexes for quoted and unquoted fields of each data type. Any field may be empty.
_INTEGER_PATTERN = r"(?:[+-]?\d++)?"
_DECIMAL_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++))?"
_FIELD_PATTERNS = {
    LONG: f'"{_INTEGER_PATTERN}"|{_INTEGER_PATTERN}',
    DOUBLE: f'"{_DECIMAL_PATTERN}"|{_DECIMAL_PATTERN}',
    STRING: r'"(?:[^"]++|"")*+"|[^",]*+',
}


def parse_records(lines_df: DataFrame, file_spec: CsvFileSpec) -> DataFrame:
    """Parse one file's records, returning the input columns, ``well_formed`` and the typed fields.

    Empty fields are null, as are all fields of a malformed line. Whitespace is not trimmed.
    """
    line_pattern = ",".join(
        f"(?:{_FIELD_PATTERNS[column.dataType]})" for column in file_spec.schema
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": "_unreadable"}
    fields = from_csv(
        "line", f"{file_spec.schema.toDDL()}, _unreadable STRING", options
    )
    records_df = lines_df.filter(file_spec.is_record()).withColumn(
        "_fields",
        evaluate_once(when(col("line").rlike(rf"\A{line_pattern}\z"), fields)),
    )
    # A line that matches the regex still fails to parse if an integer overflows 64 bits.
    well_formed = "_fields IS NOT NULL AND _fields._unreadable IS NULL"
    return records_df.selectExpr(
        *lines_df.columns,
        f"{well_formed} AS well_formed",
        *[
            f"if({well_formed}, _fields.{name}, NULL) AS {name}"
            for name in file_spec.schema.names
        ],
    )
