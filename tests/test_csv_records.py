"""Parsed records match Python's csv module regardless of split boundaries. All test files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from ratingloop.errors import JobError
from ratingloop.plans.preparation import load_csv
from ratingloop.sources import csv_records
from ratingloop.sources.csv_records import read_records
from ratingloop.tables import STRING, schema_of
from tests.building import session_settings

TEXT_SCHEMA = schema_of(a=STRING, b=STRING)
FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "é😀",
    "a,b\n",
    '1,"x',
    "text",
]


def parse_with_python_csv(content: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(content, newline="\n"))
    records = []
    lines_before = 0
    for record_no, fields in enumerate(reader):
        records.append((record_no, lines_before + 1, *fields))
        lines_before = reader.line_num
    return records[1:]


def make_edge_case_csv(seed: int, line_end: str) -> str:
    rng, content = random.Random(seed), io.StringIO()
    rows = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(2)]
        for _ in range(40)
    ]
    csv.writer(content, lineterminator=line_end).writerows(
        [TEXT_SCHEMA.names, *rows, ["a long line " * 20 + "\n" * 90, "z"]]
    )
    return content.getvalue()


@pytest.mark.parametrize(
    "split_bytes, rows_per_batch", [(61, 10_000), (397, 7), (None, 1)]
)
def test_records_match_python_csv_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, rows_per_batch
):
    contents = {
        "unix.csv": make_edge_case_csv(1, "\n").removesuffix("\n"),
        "windows.csv": make_edge_case_csv(2, "\r\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    original_chain, splits = csv_records._chain, {}
    monkeypatch.setattr(
        csv_records,
        "_chain",
        lambda summaries: splits.update(original_chain(summaries)) or splits,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        parsed = read_records(spark, tmp_path, TEXT_SCHEMA, split_bytes)
    rows = sorted(parsed.records.fillna("").collect())
    for name, content in contents.items():
        assert [
            row[1:] for row in rows if row.file.endswith(name)
        ] == parse_with_python_csv(content)
    assert parsed.malformed.isEmpty()
    assert len(splits) > 4 if split_bytes else len(splits) == 2


def test_malformed_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path
):
    lines = [
        'id,"at",notes',
        '1,2024-01-31 00:00:00.000001,"two\nlines"',
        '2,,a 5" disk',
        '3,,""',
        '4,,"closed"early',
        "5,,",
        "6,yesterday,",
        "",
        '7,,"one\ntoo",many',
        '8,,"never closed\n9,,swallowed',
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines) + "\n")
    schema = StructType.fromDDL("id bigint, at timestamp_ntz, notes string")
    outcome = load_csv(spark, tmp_path / "log.csv", schema, tmp_path / "out")
    assert sorted(outcome.result.drop("file").collect()) == [
        (1, 2, 1, datetime(2024, 1, 31, microsecond=1), "two\nlines"),
        (3, 5, 3, None, ""),
        (5, 7, 5, None, None),
    ]
    errors = {
        2: (4, "syntax"),
        4: (6, "syntax"),
        6: (8, "type"),
        7: (9, "field_count"),
        8: (10, "field_count"),
    }
    errors[9] = (12, "syntax")
    expected = [
        (record_no, line_no, lines[record_no], reason)
        for record_no, (line_no, reason) in errors.items()
    ]
    assert (
        sorted(
            spark.read.parquet(f"{outcome.folder}/quarantine.parquet")
            .drop("file")
            .collect()
        )
        == expected
    )


def test_oversized_record_is_quarantined_in_chunks_without_data_loss(spark, tmp_path):
    oversized_record = 'x,"never closed' + "\nmore,text" * 100
    (tmp_path / "file.csv").write_text(f"a,b\ngood,record\n{oversized_record}\n")
    parsed = read_records(
        spark, tmp_path, TEXT_SCHEMA, split_bytes=300, max_record_bytes=500
    )
    chunks = sorted(parsed.malformed.collect())
    assert parsed.records.drop("file").collect() == [(1, 2, "good", "record")]
    assert {(chunk.record_no, chunk.reason) for chunk in chunks} == {(2, "too_long")}
    assert (
        len(chunks) > 2
        and "\n".join(chunk.text for chunk in chunks) == oversized_record
    )


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "file.csv").write_text("b,a\n1,2\n")
    with pytest.raises(JobError, match="does not name the columns a, b"):
        read_records(spark, tmp_path, TEXT_SCHEMA)
