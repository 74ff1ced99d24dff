"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(result, connection.sql(sql).to_arrow_table())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by all columns. Floats are the last sort keys because their final digits may differ."""
    sort_keys = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
