"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from struct import pack

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratingloop.execution import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """id size rank draw pool sources doc kept digest version cuts statistics component members fit
file match passages directory stretches key lowest _fact _salt _key a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 42°C,  isn't it?\r\n\r\n  We'll see...\n",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß e\u0301 é ﬁ a<\u0338",
    "no\u00a0break \u2028 line\u0085 \u3000 日本語のテキスト 😀👩\u200d👩\u200d👧 \x00\x1c\x7f\ufeff",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>!",
    "#*$%&|<> " * 30,
    "ab" * 20_000,
]


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghjklmpqrvwxz", k=6)) for _ in range(n)]


def make_prose(n: int, seed: int) -> str:
    """Generate a text of ``n`` words in which every third word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        word if i % 3 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(words(n, seed))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def spark_hash(*values: int | str | bytes) -> int:
    """Compute Spark's ``xxhash64`` for 64-bit integers, strings and bytes."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            pack("<q", value) if isinstance(value, int) else value, state
        )
    return state - (state >> 63 << 64)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples in schema order. Omitted trailing columns are null."""
    struct_type = StructType.fromDDL(schema)
    return create_local_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def reference_components(sets: dict[int, set], threshold_pct: int) -> dict[int, int]:
    """Map each set id to the smallest id in its connected component. Edges need Jaccard similarity >= ``threshold_pct``%."""
    labels = {set_id: set_id for set_id in sets}
    for left in sets:
        for right in sets:
            if (
                left < right
                and labels[left] != labels[right]
                and not sets[left].isdisjoint(sets[right])
            ):
                if 100 * len(sets[left] & sets[right]) >= threshold_pct * len(
                    sets[left] | sets[right]
                ):
                    low, high = sorted((labels[left], labels[right]))
                    labels = {
                        set_id: low if label == high else label
                        for set_id, label in labels.items()
                    }
    return labels


def make_near_duplicates(original: list[str], n: int, max_edits: int) -> list[str]:
    rng, copies = random.Random(n), []
    for i in range(n):
        copy = list(original)
        for pos in rng.sample(range(len(copy)), rng.randint(1, max_edits)):
            copy[pos] = f"edit{rng.choice([i, 0])}"
        copies.append(" ".join(copy))
    return copies
