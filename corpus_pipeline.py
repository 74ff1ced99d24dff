"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages but the last
preserve the columns of ``docs``, including any extra ones. Empty input produces empty output at every stage,
and texts are never truncated, regardless of length.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from ratingloop.execution import run_with_scratch_cleanup
from ratingloop.llm import bpe
from ratingloop.llm.arrays import with_small_batches, small_batches
from ratingloop.llm.expressions import WORD_PATTERN, unpack, word_count
from ratingloop.llm.minhash import drop_near_duplicates
from ratingloop.llm.pieces import read_tokenizer
from ratingloop.llm.quality import fit_quality_rules, drop_low_quality
from ratingloop.llm.queries import WORD_TOKENIZER, plan_source_mix, read_corpus
from ratingloop.llm.repeats import remove_repeats
from ratingloop.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive, or rejected by the quality rules fitted on ``labels``.

    Null and empty texts count as very short. The filter depends only on the text, so duplicate rows are kept or
    dropped together, and nulls in other columns have no effect.
    """
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Texts that are null or contain no words never match another text and are kept, as are all rows with a null id.
    Rows that share an id are deduplicated to one, whether or not they are identical.
    """
    return drop_near_duplicates(docs)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated occurrences of long or frequent lines and passages.

    Modified documents get an updated ``n_chars``, or are dropped if no words remain. The occurrence in the document
    with the lowest id is kept, with null ids sorted last. Texts that are null or contain no words are unchanged.
    Duplicate rows count as one document and receive the same edits.
    """
    row_without_text = struct("*").withField("text", lit(""))
    cleaned_df = remove_repeats(
        docs.select("doc_id", "text", row_without_text.alias("given"))
    )
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("given.n_chars")).otherwise(length("text"))
    return unpack(
        cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        "given",
        text=col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source's share of words matches its weight.

    A null source is treated as its own source. Rows with the same id and source are sampled together, whether or
    not they are identical. Texts that are null or contain no words are never sampled.
    """
    return plan_source_mix(docs, word_count("text")).apply(
        docs, has_size=col("text").rlike(WORD_PATTERN)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count, and the SHA-256 hash of the decoded tokens.

    Returns one row per input row, including duplicates, and preserves the other columns. Null and empty texts
    produce no tokens.
    """
    decoded_df = bpe.round_trip(docs, read_tokenizer(WORD_TOKENIZER))
    return with_small_batches(
        decoded_df.withColumn("decoded_sha256", sha2("text", 256)).drop("text")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, sf_dir)
    with small_batches(spark):
        for _, apply_stage in STAGES:
            docs = run_with_scratch_cleanup(
                spark, partial(apply_stage, spark, docs, sf_dir)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.target)
