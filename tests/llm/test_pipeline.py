from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from ratingloop.execution import materialize
from ratingloop.llm.pieces import TOKEN_ID_DTYPE, read_tokenizer
from ratingloop.llm.queries import WORD_TOKENIZER
from tests.building import count_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    split_words,
    table,
)


def write_labels(spark, data_dir, rows: list[tuple]) -> None:
    table(spark, "doc_id bigint, quality int", rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_prose(60, 100)
    clean = {doc_id: make_prose(100, doc_id) for doc_id in range(30)} | {
        30: f"{make_prose(99, 30)} {passage}"
    }
    uppercase = {doc_id: make_prose(100, doc_id).upper() for doc_id in range(40, 50)}
    duplicates = {
        50: clean[0],
        51: f"{clean[1]} more",
        52: f"{make_prose(40, 52)} {passage} end",
        53: passage,
    }
    texts = clean | uppercase | duplicates | dict(enumerate(EDGE_CASE_TEXTS, 60))
    rows = [
        (doc_id, text, None, ["a", None][doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_labels(
        spark,
        tmp_path,
        [(doc_id, int(doc_id in clean)) for doc_id in [*range(20), *range(40, 46)]],
    )

    docs = input_df = documents(spark, [*rows, rows[2]])
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(apply_stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, cleaned, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == sorted([*clean, 2, *duplicates])
    assert sorted(row.doc_id for row in deduplicated) == [*clean, 52, 53]
    expected_texts = clean | {52: f"{make_prose(40, 52)} end"}
    assert {row.doc_id: (row.text, row.n_chars) for row in cleaned} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    sample_counts = Counter(row.doc_id for row in mixed)
    assert {sample_counts[doc_id] for doc_id in expected_texts if doc_id % 2 == 0} == {
        2
    }
    assert sum(sample_counts[doc_id] for doc_id in expected_texts if doc_id % 2) == 14
    assert Counter(row.doc_id for row in encoded) == sample_counts
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    assert all(
        np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()
        == tokenizer.encode(expected_texts[row.doc_id]).ids
        for row in encoded
    )


def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path):
    header = make_prose(9, 100)
    texts = [*(f"{header}\n{make_prose(30, doc_id)}" for doc_id in range(9)), header]
    docs = documents(
        spark,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
    )
    cleaned = corpus_pipeline.remove_repeated_text(spark, docs, str(tmp_path)).collect()
    expected_texts = {0: texts[0]} | {
        doc_id: make_prose(30, doc_id) for doc_id in range(1, 9)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in cleaned} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def make_edge_case_documents(spark) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` with their indices as IDs, plus a duplicated row and a duplicated long text with a null ID."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, make_prose(40, 1))] * 2,
        *[(None, make_prose(30_000, 2))] * 2,
    ]
    return documents(spark, rows)


def test_quality_stage_drops_edge_cases_and_keeps_duplicates_and_null_ids(
    spark, tmp_path
):
    write_labels(spark, tmp_path, [(None, 0), (20, None)])
    docs = make_edge_case_documents(spark)
    filtered_df = corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    assert count_rows(filtered_df) == count_rows(
        docs.filter("doc_id IS NULL OR doc_id = 20")
    )


def test_near_duplicate_stage_keeps_edge_cases_and_drops_duplicate_row(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path))
    assert count_rows(deduplicated_df) == count_rows(docs) - count_rows(
        docs.filter("doc_id = 20").limit(1)
    )


def test_substring_stage_preserves_edge_cases_and_duplicate_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    assert count_rows(
        corpus_pipeline.remove_repeated_text(spark, docs, str(tmp_path))
    ) == count_rows(docs)


def test_mixing_stage_drops_blank_texts_and_samples_duplicates_together(
    spark, tmp_path
):
    docs = make_edge_case_documents(spark)
    input_counts = count_rows(docs)
    mixed_counts = count_rows(corpus_pipeline.mix_sources(spark, docs, str(tmp_path)))
    assert set(mixed_counts) == {row for row in input_counts if split_words(row[1])}
    assert {mixed_counts[row] / input_counts[row] for row in mixed_counts} <= {1, 2}


def test_tokenize_stage_matches_reference_tokenizer_on_edge_cases(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    encoded_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    expected = [
        (row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    assert count_rows(encoded_df, "doc_id", "token_ids") == Counter(
        (doc_id, np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
        for doc_id, token_ids in expected
    )
    assert set(docs.columns) - set(encoded_df.columns) == {"text"}


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
