"""A small snapshot with edge-case values in nearly every column that allows them. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from ratingloop import tables
from ratingloop.tables import Table
from tests.building import INF, NAN, NOW, write_parquet_file

USERS = [None, -3, 0, 1, 2, 2**32 + 1, 2**32 + 2, 2**62, *range(10, 30)]
COLD_START_USER = -(2**63)
MOVIES = [-1, 0, 5, 2**32 + 5, 2**63 - 1, *range(100, 125)]
RATINGS = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    0.49,
    3.7,
    5.5,
    *[step / 2 for step in range(1, 11)] * 4,
]
TIMES = [
    None,
    -(2**63),
    -62135596801,
    -62135596800,
    -86401,
    -1,
    0,
    253402300799,
    1_700_000_000_000,
    2**63 - 1,
]
TIMES += [1_678_587_000, *range(1_705_000_000, 1_706_000_000, 40_000)]
BATCH_IDS = [
    None,
    "",
    "batch_w1",
    "batch_w2",
    "batch_w2",
    "batch_w10",
    "BATCH_W3",
    "a/b c%",
    "é",
    "😀",
    "\uffff",
]
GENRES = [
    None,
    "",
    "|",
    "Heist",
    "heist|Heist|Heist",
    " Heist||Folk Tale",
    "MELODRAMA|é|😀",
    "A|B|C|D|E|F|G",
    "B|G",
]
TITLES = [
    "HARBOR",
    "Harbored, The",
    "ÉTOILE",
    "Etoile",
    " ",
    "İstanbul harbor",
    "Same",
    "Same",
]
SCORES = [None, NAN, INF, 0.0, 0.03125, 0.09375, 0.05, 0.123456, -0.2, 1234.5]
NOTES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "ends\r\nwith return\r",
    "back\\slash\\",
    "#écart",
]
FEATURES = [
    None,
    "",
    "rating_mean",
    "rating_std",
    "rating_distribution_ks",
    "Rating_Mean",
]

# The third timestamp falls in New York's daylight saving time gap.
DATES = [None, datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(2023, 3, 12, 2, 30)]
DATES += [
    NOW - timedelta(hours=hours, microseconds=offset)
    for hours in (-1, 0, 1, 24, 168, 720, 1416)
    for offset in (-1, 0, 1)
]

CSV_LINES = {
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        "",
        " ",
        ",,,",
        '"","","",""',
        "1,2,3.5,4",
        "1,2,3.5,4",
        '"1","2","-.5","+4"',
        "9223372036854775807,-9223372036854775808,11.,007",
        "9223372036854775808,2,3.5,4",
        "1,2,NaN,4",
        "1,2,4d,4",
        "1.0,2,3.5,4",
        " 1,2,3.5,4",
        "1,2,3.5,4\r",
        "1,2,3.5,4,",
        "1,2,3.5",
        '1,2,"3,5",4',
        '1,2,3.5,"4',
        "1;2;3.5;4",
        "١,2,3.5,4",
    ],
    "movies.csv": [
        "movieId,title,genres",
        '1,"Bridge, The",A|B|A||a',
        '2,"""Quoted"", she said",',
        "3, spaced ,  ",
        ",,",
        '4,"",""""',
        "5,back\\slash\\,#hash",
        '6,"ends in a slash\\",😀',
        '7,"unclosed,A',
        '8,"closed"early,A',
        "x,Title,A",
        "9,too,many,fields",
    ],
    "genome-tags.csv": ["tagId,tag", ""],
    "links.csv": ["1,somewhere"],
    "Ratings.csv": ["1,2,3.5,4"],
}


def make_edge_case_rows() -> dict[Table, list[tuple]]:
    rng = random.Random(5)

    def sample_rows(n: int, *choices: list) -> list[tuple]:
        return [tuple(rng.choice(values) for values in choices) for _ in range(n)]

    def add_ids(rows: list[tuple]) -> list[tuple]:
        return [(3 * i + 1, *row) for i, row in enumerate(rows)]

    def make_ratings(n: int, *extra_choices: list) -> list[tuple]:
        """Generate rating rows, a third of which are duplicates of a single row."""
        rows = sample_rows(
            n, USERS, [None, 999, *MOVIES], RATINGS, TIMES, *extra_choices
        )
        return rows + [(1, 5, 4.0, 1_705_600_000, *rows[0][4:])] * (n // 2)

    buffer = make_ratings(7_000, BATCH_IDS, DATES, RATINGS)
    feed = [
        (rng.choice([-1, 2, 3, 3, 5, 10]), *row)
        for row in make_ratings(600, [None, None, "batch_w3", "batch_w3 "])
    ]
    ledger_batch_ids = [
        "",
        "batch_w1",
        "batch_w2",
        "batch_w3",
        "batch_w03",
        "batch_w4",
        "batch_w10",
        "batch_w-1",
        "é",
    ]
    statuses = [
        "failed",
        "completed",
        "in_progress",
        "completed",
        "failed",
        "failed",
        None,
        "failed",
        "Failed",
    ]
    ledger = zip(
        ledger_batch_ids, sample_rows(9, DATES, [None, 0, 5, 700]), statuses, NOTES * 2
    )
    return {
        tables.RAW_CSV_LINES: add_ids(
            [(name, line) for name, lines in CSV_LINES.items() for line in lines]
        ),
        tables.RAW_RATINGS: make_ratings(900),
        tables.RATINGS: make_ratings(
            500, ["train", "train", "train", "test", "test", "Train", ""], DATES[1:]
        ),
        tables.BUFFER: [
            *buffer,
            (10, 5, NAN, 0, "unrated"),
            (10, 5, 3.0, 0, "single"),
            (COLD_START_USER, 5, 0.5, 0),
        ],
        tables.BATCH_FEED: [*feed, (4, None, 5, 3.0, 0)],
        tables.SERVED_PREDICTIONS: add_ids(
            sample_rows(
                2_500, [*BATCH_IDS[1:5], "batch_w3"], USERS[1:], MOVIES, RATINGS
            )
        ),
        tables.MOVIES: [
            (movie, *sample_rows(1, TITLES, GENRES)[0]) for movie in MOVIES
        ],
        tables.GENOME_SCORES: sample_rows(
            90,
            [999, *MOVIES[:20]],
            [-7, 0, 3, 2**40],
            [None, NAN, INF, 0.0, 0.0, 0.25, 1.0],
        ),
        tables.LEDGER: add_ids(
            [
                (batch_id, *load_info, status, notes)
                for batch_id, load_info, status, notes in ledger
            ]
        ),
        tables.ALERTS: add_ids(
            sample_rows(
                400, DATES, FEATURES, SCORES, SCORES, [None, True, False], NOTES
            )
        ),
        tables.MODEL_METRICS: add_ids(
            sample_rows(
                60, ["v1", "v2"], DATES, SCORES, SCORES, SCORES, [None, 9], NOTES
            )
        ),
        tables.DECISIONS: add_ids(
            sample_rows(
                60,
                DATES,
                [None, "no_action", "No_Action", "trigger_failed", "manual TRIGGER"],
                NOTES,
                [None, 0, -52_300, 2**62],
                SCORES,
                NOTES,
            )
        ),
        tables.EVENTS: [
            *add_ids(sample_rows(300, DATES, [None, "a", "b"], SCORES + RATINGS)),
            (0, NOW, "new", 1.0),
        ],
    }


def write_snapshot(output_dir: Path, rows: dict[Table, list[tuple]]) -> str:
    """Write each table as a directory of two Parquet part files."""
    for table, table_rows in rows.items():
        for part in range(2):
            write_parquet_file(
                output_dir / f"{table.name}.parquet" / f"part-{part}.parquet",
                table,
                table_rows[part::2],
            )
    return str(output_dir)
