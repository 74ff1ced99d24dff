from collections import Counter

from pyspark.sql.functions import col, lit

from ratingloop.llm import queries
from ratingloop.llm.repeats import DedupSettings, remove_repeats
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, split_words, words


def make_line(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def casefold_lines(text: str) -> list[tuple[str, ...]]:
    return [tuple(split_words(line.casefold())) for line in text.split("\n")]


def reference_remaining_words(
    texts: list[str], settings: DedupSettings
) -> list[list[str]]:
    doc_frequency = Counter(key for text in texts for key in set(casefold_lines(text)))
    seen_lines = set()
    seen_ngrams = set()
    remaining_words = []
    for text in texts:
        all_words, in_duplicate_line = split_words(text), []
        for key in casefold_lines(text):
            meets_threshold = (
                len(key) >= settings.min_words
                or doc_frequency[key] >= settings.min_documents
            )
            in_duplicate_line += [meets_threshold and key in seen_lines] * len(key)
            seen_lines.add(key)
        removal_mask, doc_ngrams, casefolded_words = (
            list(in_duplicate_line),
            set(),
            split_words(text.casefold()),
        )
        for start in range(len(all_words) - settings.passage_words + 1):
            span = slice(start, start + settings.passage_words)
            if not all(in_duplicate_line[span]):
                doc_ngrams.add(key := " ".join(casefolded_words[span]))
                if key in seen_ngrams:
                    removal_mask[span] = [True] * settings.passage_words
        seen_ngrams |= doc_ngrams
        remaining_words.append(
            [word for word, removed in zip(all_words, removal_mask) if not removed]
        )
    return remaining_words


def test_corpus_deduplication_matches_reference_and_reported_offsets(
    spark, corpus_dir, corpus
):
    rows = sorted(queries.texts_without_repeats(spark, corpus_dir).collect())
    expected = reference_remaining_words(
        [doc["text"] for doc in corpus], DedupSettings()
    )
    assert [split_words(row.text) for row in rows] == expected
    for row, doc in zip(rows, corpus):
        text_bytes = bytearray(doc["text"].encode())
        for start, end in reversed(row.removed):
            del text_bytes[start:end]
        assert (text_bytes.decode(), len(doc["text"].encode()) - len(text_bytes)) == (
            row.text,
            row.removed_bytes,
        )


def test_removes_only_duplicate_lines_and_passages(spark, never_broadcast):
    long_line = make_line(20, 1)
    short_line = make_line(19, 2)
    passage = make_line(50, 3)
    short_passage = make_line(49, 4)
    long_passage = make_line(200_000, 5)
    cases = [
        (
            f"{long_line}\n{short_line}\n{long_line}\né {passage} b {short_passage} c",
            f"{long_line}\n{short_line}\né {passage} b {short_passage} c",
        ),
        (
            f"first\r\n  {long_line.upper().replace(' ', '  ')} \r\n\t{short_line}",
            f"first\r\n\t{short_line}",
        ),
        (f"ü😀 {passage} y {short_passage} z", f"ü😀 y {short_passage} z"),
        (f"x\n{passage.replace(' ', chr(10), 30)}\nw", "x\nw"),
        (f"{long_line}\n{passage}", ""),
        (f"a {long_passage} b", f"a {long_passage} b"),
        (f"c {long_passage} d", "c d"),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, input_text) for doc_id, (input_text, _) in enumerate(cases)]
    docs = documents(
        spark,
        [
            *reversed(rows),
            rows[0],
            (2, "same id, other text"),
            (None, f"{long_line}\nlast"),
        ],
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == [*docs.columns, "removed"]
    expected_rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    expected_df = documents(
        spark,
        [*expected_rows, expected_rows[0], (2, "same id, other text"), (None, "last")],
    )
    assert count_rows(cleaned_df.drop("removed")) == count_rows(expected_df)


def test_deduplicates_short_lines_found_in_at_least_ten_documents(
    spark, never_broadcast
):
    footer = make_line(19, 1)
    rare_line = make_line(9, 2)
    single_doc_line = make_line(3, 3)
    cases = [
        (
            f"{footer}\nhome\n{rare_line}\n{footer}\n{rare_line}",
            f"{footer}\nhome\n{rare_line}\n{rare_line}",
        ),
        *(
            (f"Home\nown {i}\n\n{footer}\n{rare_line}", f"own {i}\n\n{rare_line}")
            for i in range(8)
        ),
        (f"  {footer.upper()} \r\nhome", ""),
        (f"home {footer}",) * 2,
        (f"{single_doc_line}\n" * 12,) * 2,
    ]
    rows, expected_rows = (list(enumerate(texts)) for texts in zip(*cases))
    cleaned_df = remove_repeats(documents(spark, [*reversed(rows), rows[1]]))
    assert count_rows(cleaned_df.drop("removed")) == count_rows(
        documents(spark, [*expected_rows, expected_rows[1]])
    )


def test_removes_all_duplicate_lines_when_min_documents_is_one(spark):
    cleaned_df = remove_repeats(
        documents(spark, [(1, "a\nb\na\nc"), (2, "b\nd\nc\ne")]),
        DedupSettings(min_documents=1),
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == ["a\nb\nc", "d\ne"]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    docs = documents(spark, [(1, "a b\nc\n\nd"), (2, "x\n \nA\nb c")]).withColumn(
        "removed", lit(0)
    )
    cleaned_df = remove_repeats(
        docs, DedupSettings("paragraph", min_words=3), rank=-col("doc_id")
    )
    assert [(row.text, row.removed) for row in sorted(cleaned_df.collect())] == [
        ("\nd", [(0, 6)]),
        ("x\n \nA\nb c", []),
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
