"""Queries that run each corpus operator on a directory of tables with its production settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratingloop.execution import (
    collect_at_most,
    create_local_df,
    materialize,
    create_scratch_path,
)
from ratingloop.llm import bpe
from ratingloop.llm.alignment import TokenizerPair, align_tokens
from ratingloop.llm.arrays import small_batches
from ratingloop.llm.expressions import null_to_empty, word_count
from ratingloop.llm.language import (
    fit_text_model,
    identify_languages,
    extract_page_evidence,
)
from ratingloop.llm.minhash import SimilaritySettings, find_near_duplicates
from ratingloop.llm.mixing import MAX_POOLS, MixPlan, plan_mix
from ratingloop.llm.pieces import read_tokenizer
from ratingloop.llm.quality import fit_quality_rules, evaluate_quality
from ratingloop.llm.repeats import remove_repeats
from ratingloop.llm.sharding import Records, SlotMap, plan_shards
from ratingloop.llm.spotsigs import cluster_by_signatures
from ratingloop.llm.staging import lookup_join, stage
from ratingloop.llm.token_counts import CountCache, TokenizerFile, count_tokens
from ratingloop.llm.token_store import TokenStore
from ratingloop.operators.ordering import with_row_number
from ratingloop.sources import files

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
N_SHARDS = 40
RECORD_HEADER_BYTES = 16
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
CONTEXT_TOKENS = 512


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def plan_source_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan the standard mix, assigning ``SOURCE_WEIGHTS`` round-robin to the sorted sources (nulls last)."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = collect_at_most(sorted_sources, MAX_POOLS, "sources")
    weights = {
        row.source: weight for row, weight in zip(sources, cycle(SOURCE_WEIGHTS))
    }
    return plan_mix(
        docs, array("source"), size, weights, volume=MIX_VOLUME, max_epochs=MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``size`` in words, its source's size and ``target``, and the words sampled (``taken``)."""
    doc_sizes = stage(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    ).rows
    plan = plan_source_mix(doc_sizes, col("size"))
    records = [
        {"source": name, "source_size": size, "target": plan.targets[name]}
        for name, size in plan.sizes.items()
    ]
    totals = create_local_df(
        spark,
        records,
        StructType.fromDDL("source string, source_size bigint, target double"),
    )
    join_key = to_json(array("source")).alias("key")
    with_copies = plan.with_draws(doc_sizes).select(
        "*", join_key, F.size("draws").alias("copies")
    )
    joined = lookup_join(
        with_copies, stage(totals.select(join_key, "source_size", "target")), ["key"]
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its verdict under the rules learned from ``labels``."""
    docs = read_corpus(spark, data_dir)
    verdicts = evaluate_quality(
        docs, fit_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a digest of each document's spot signatures and its cluster at a similarity threshold of 0.8."""
    return cluster_by_signatures(read_corpus(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` (one of 40, balanced by bytes) and a zero-based ``slot`` within it.

    Identical texts share a shard unless that would skew the shard sizes. ``grown_shard`` is null because the shard
    in a larger layout depends on the sizes at rebalancing time, not on the key.
    """
    text = null_to_empty("text").cast("binary")
    size = octet_length(text).cast("long") + RECORD_HEADER_BYTES
    metadata_cols = [
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    ]
    metadata = stage(read_corpus(spark, data_dir).select("doc_id", *metadata_cols)).rows
    records = Records(col("doc_id"), col("content"), col("size"))
    slot_map_path = create_scratch_path(spark, "slot_maps")
    plan_shards(metadata, records, N_SHARDS).save(spark, slot_map_path)
    assigned = with_row_number(
        SlotMap.load(spark, slot_map_path).assign(metadata, records),
        ["virtual_slot", "doc_id"],
        ["shard"],
    )
    layout_cols = [
        "'bytes' as law",
        "shard",
        "position - 1 as slot",
        "int(null) as grown_shard",
        "virtual_slot",
    ]
    return assigned.selectExpr("doc_id", "size", "text_crc32", *layout_cols)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the ``language`` of every web page (``page_id``) and document (``doc_id``), with its evidence.

    The text model is fitted on a sample of the documents. Documents have no markup and use their source as the host.
    """
    docs = read_corpus(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id", *extract_page_evidence()
    )
    evidence = pages.unionByName(
        docs.selectExpr("doc_id", "text", "source as host"), allowMissingColumns=True
    )
    return identify_languages(evidence, fit_text_model(docs), ["doc_id", "page_id"])


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of long or common lines and of passages from each ``text``, and report the bytes ``removed``."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    cleaned = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("removed_bytes", removed_bytes)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    decoded = bpe.round_trip(
        read_corpus(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]
    with small_batches(spark):
        return materialize(decoded.select("doc_id", "n_tokens", *digests))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, length and checksum."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        read_corpus(spark, data_dir),
        create_scratch_path(spark, "tokens"),
        tokenizer,
        END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens; return counts and a digest of its groups, if any."""
    tokenizers = TokenizerPair.from_files(
        BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_dir
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    with small_batches(spark):
        aligned = align_tokens(read_corpus(spark, data_dir), tokenizers)
        return materialize(
            aligned.select(
                "doc_id",
                "n_a",
                "n_b",
                "n_groups",
                "n_links",
                "n_best",
                "count_sum",
                digest,
            )
        )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, flagging context overflow. Uses a fresh cache if ``cache_dir`` is unset."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    cache = CountCache(
        spark, cache_dir or create_scratch_path(spark, "token_counts"), tokenizer
    )
    counts = count_tokens(read_corpus(spark, data_dir), cache)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
