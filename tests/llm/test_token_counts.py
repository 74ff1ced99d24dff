"""Token counts match the tokenizer libraries, and only cache misses are encoded."""

import hashlib
from collections import Counter
from collections.abc import Callable
from dataclasses import replace

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratingloop.llm import queries
from ratingloop.llm.token_counts import CountCache, TokenizerFile, count_tokens
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, table


def make_reference_counter(tokenizer: TokenizerFile) -> Callable[[str | None], int]:
    if tokenizer.is_sentence_piece:
        model = SentencePieceProcessor(model_proto=tokenizer.contents)
        return lambda text: len(model.encode(text or ""))
    hf_tokenizer = Tokenizer.from_buffer(tokenizer.contents)
    return lambda text: len(
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture
def cache(spark, tmp_path) -> CountCache:
    return CountCache(
        spark, str(tmp_path / "cache"), TokenizerFile.read(queries.BYTE_TOKENIZER)
    )


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER, queries.PIECE_TOKENIZER]
)
def test_counts_match_reference_for_edge_case_and_duplicate_rows(spark, cache, name):
    cache = replace(cache, tokenizer=TokenizerFile.read(name))
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(100_000, 1),
        "two words",
        "two \n words",
        *["a hot text"] * 8,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    reference_count = make_reference_counter(cache.tokenizer)
    docs = documents(spark, rows).selectExpr(
        "*", "'' AS n_tokens", "0 AS cached", "0 AS copies"
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), reference_count(text), False)
        for doc_id, text in rows
    )
    assert count_rows(count_tokens(docs, cache)) == expected
    merges_whitespace_variants = name == queries.WORD_TOKENIZER
    assert (
        cache.read().count()
        == len({text or "" for _, text in rows}) - merges_whitespace_variants
    )


def test_subsequent_runs_append_only_distinct_cache_misses(
    spark, cache, never_broadcast
):
    old_rows = [(doc_id, make_prose(9, doc_id % 6)) for doc_id in range(8)]
    new_rows = [(20, "lone"), (21, "twice"), (22, "twice")]
    reference_count = make_reference_counter(cache.tokenizer)
    count_tokens(documents(spark, old_rows), cache)
    assert cache.read().count() == 6
    for all_cached in (False, True):
        counts_df = count_tokens(documents(spark, old_rows + new_rows), cache)
        expected = Counter(
            (doc_id, reference_count(text), all_cached or doc_id < 20)
            for doc_id, text in old_rows + new_rows
        )
        assert count_rows(counts_df, "doc_id", "n_tokens", "cached") == expected
        assert cache.read().count() == 8


def test_cached_counts_are_scoped_to_tokenizer(spark, cache):
    # Append a fake count twice to simulate two concurrent runs.
    cache.append(
        table(
            spark,
            "digest binary, n_tokens bigint",
            [(hashlib.sha256(b"one").digest(), 99)] * 2,
        )
    )
    docs = documents(spark, [(1, "one")])
    assert count_tokens(docs, cache).collect() == [(1, 3, 99, True)]
    other_cache = replace(
        cache, tokenizer=TokenizerFile(cache.tokenizer.contents + b"\n")
    )
    assert count_tokens(docs, other_cache).collect() == [(1, 3, 1, False)]


def test_empty_input_does_not_write_to_cache(spark, cache, tmp_path):
    assert count_tokens(documents(spark, []), cache).isEmpty()
    assert not (tmp_path / "cache").exists()


def test_token_counts_query_covers_entire_corpus(spark, corpus_dir, corpus, cache):
    reference_count = make_reference_counter(cache.tokenizer)
    sizes = [
        (doc["doc_id"], len((doc["text"] or "").encode()), reference_count(doc["text"]))
        for doc in corpus
    ]
    assert count_rows(queries.token_counts(spark, corpus_dir)) == Counter(
        (*size, size[2] > 512) for size in sizes
    )
