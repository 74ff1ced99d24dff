"""Check token alignments and link counts against a brute-force reference using both tokenizer libraries."""

import hashlib
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratingloop.llm import alignment, queries
from ratingloop.llm.alignment import TokenizerPair, align_tokens, count_pairs
from ratingloop.llm.perfect_hash import PerfectHash
from ratingloop.llm.pieces import byte_alphabet, pack_ids
from ratingloop.llm.token_links import TokenAligner
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

SPACE_SIGN = chr(0x2581)
FRAGMENTS = [
    *" \n\r\t'sAé9.;)!<|>ß語😀",
    SPACE_SIGN,
    chr(0xFDD0),
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=15
).map("".join)


@dataclass
class Alignment:
    a: list[int]
    b: list[int]
    groups: list[str]
    links: list[tuple[int, int]]


class BruteForceAligner:
    def __init__(self, tokenizers: TokenizerPair):
        self.a = Tokenizer.from_str(tokenizers.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=tokenizers.sentence_piece)
        self.alphabet = byte_alphabet()

    def align(self, text: str | None) -> Alignment:
        if not text:
            return Alignment([], [], [], [])
        a_ids = self.a.encode(" " + text, add_special_tokens=False).ids
        b_ids = self.b.encode(text)
        a_bytes = [
            bytes(self.alphabet[char] for char in self.a.id_to_token(token_id))
            for token_id in a_ids
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace(SPACE_SIGN, " ").encode()
            )
            for piece in self.b.id_to_piece(b_ids)
        ]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return Alignment([], [], [], [])
        a_byte_to_token, b_byte_to_token = (
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in (a_bytes, b_bytes)
        )
        boundaries = sorted(
            {
                0,
                *set(accumulate(map(len, a_bytes)))
                & set(accumulate(map(len, b_bytes))),
            }
        )

        def format_span(
            ids: list[int], byte_to_token: list[int], start: int, end: int
        ) -> str:
            return ",".join(
                map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1])
            )

        groups = [
            f"{format_span(a_ids, a_byte_to_token, *span)}|{format_span(b_ids, b_byte_to_token, *span)}"
            for span in pairwise(boundaries)
        ]
        return Alignment(
            a_ids,
            b_ids,
            groups,
            [
                (a_ids[i], b_ids[j])
                for i, j in sorted(set(zip(a_byte_to_token, b_byte_to_token)))
            ],
        )

    def counts(self, texts: list[str | None]) -> Counter:
        return Counter(link for text in texts for link in self.align(text).links)

    def rows(self, docs: list[tuple], counts: Counter) -> Counter:
        max_counts = max_counts_by_b(counts)
        rows = Counter()
        for doc_id, text in docs:
            aligned = self.align(text)
            sizes = map(len, (aligned.a, aligned.b, aligned.groups, aligned.links))
            n_best = sum(
                0 < counts[link] == max_counts[link[1]] for link in aligned.links
            )
            scores = (n_best, sum(counts[link] for link in aligned.links))
            rows[
                doc_id,
                pack_ids(aligned.a),
                pack_ids(aligned.b),
                ";".join(aligned.groups),
                *sizes,
                *scores,
            ] += 1
        return rows


def max_counts_by_b(counts: Counter) -> Counter:
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    return max_counts


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.from_files(queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def brute_force(tokenizers) -> BruteForceAligner:
    return BruteForceAligner(tokenizers)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    random_keys = np.random.default_rng(n_keys).integers(
        -(2**63), 2**63 - 1, n_keys + 1_000
    )
    keys = random_keys[:n_keys]
    unknown_keys = random_keys[n_keys:]
    index = PerfectHash.of(np.concatenate([keys, keys[:3]]))
    assert sorted(index.slots(keys)) == list(range(n_keys))
    assert (index.slots(unknown_keys) == -1).all()
    assert (PerfectHash.of(keys[::-1]).slots(keys) == index.slots(keys)).all()
    assert 64 * len(index.words) <= 4 * n_keys + 512


def test_alignment_matches_brute_force_on_arbitrary_text(tokenizers, brute_force):
    aligner = TokenAligner(tokenizers.byte_level, tokenizers.sentence_piece)

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(st.lists(TEXT | st.none(), min_size=1))
    def check(texts: list[str | None]) -> None:
        links = aligner.align(pa.array(texts, pa.string()))
        expected = list(map(brute_force.align, texts))
        assert aligner.write_groups(links).to_pylist() == [
            ";".join(aligned.groups) for aligned in expected
        ]
        assert links.pairs().tolist() == [
            b << 32 | a for aligned in expected for a, b in aligned.links
        ]
        assert np.diff(links.offsets).tolist() == [
            len(aligned.links) for aligned in expected
        ]

    check()


def test_sharded_tree_aggregation_handles_edge_cases_and_duplicates(
    spark, tokenizers, brute_force, monkeypatch
):
    monkeypatch.setattr(alignment, "_VECTORS_PER_SUM", 2)
    monkeypatch.setattr(alignment, "_TALLIED_PAIRS", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        f"not{SPACE_SIGN}spelt alike",
        make_prose(60_000, 1),
        *["one hot text"] * 9,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows).repartition(3)
    expected = brute_force.counts([text for _, text in rows])
    counts = count_pairs(docs, tokenizers, pairs_per_shard=len(expected) * 2 // 5)
    max_counts = max_counts_by_b(expected)
    assert counts.shards.count() == 3
    assert count_rows(counts.pairs()) == Counter(
        (a, b, n, n == max_counts[b]) for (a, b), n in expected.items()
    )
    assert (
        max(Counter(b for (_, b), n in expected.items() if n == max_counts[b]).values())
        > 1
    )
    conflicting_df = docs.selectExpr("*", "0 AS groups", "'' AS n_best", "1 AS pair")
    assert count_rows(
        align_tokens(conflicting_df, tokenizers, counts)
    ) == brute_force.rows(rows, expected)


def test_unseen_pairs_have_zero_count(spark, tokenizers, brute_force):
    counts = count_pairs(documents(spark, [(1, "the known words")]), tokenizers)
    rows = [(2, "the unheard-of words"), (3, "xyzzy")]
    expected = brute_force.rows(rows, brute_force.counts(["the known words"]))
    assert (
        count_rows(align_tokens(documents(spark, rows), tokenizers, counts)) == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_yields_empty_alignments(spark, tokenizers, rows):
    expected = Counter((doc_id, b"", b"", "", 0, 0, 0, 0, 0, 0) for doc_id, _ in rows)
    assert count_rows(align_tokens(documents(spark, rows), tokenizers)) == expected


def test_alignment_query_matches_brute_force_on_corpus(
    spark, corpus_dir, corpus, brute_force
):
    docs = [(doc["doc_id"], doc["text"]) for doc in corpus]
    expected = brute_force.rows(docs, brute_force.counts([text for _, text in docs]))
    assert count_rows(queries.token_alignment(spark, corpus_dir)) == Counter(
        (doc_id, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, _, _, groups, *metrics in expected
    )
