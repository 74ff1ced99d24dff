"""Encoding matches the tokenizers library, and token ids round-trip through storage unchanged."""

import hashlib
import json
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingloop.errors import JobError
from ratingloop.llm import bpe, pieces, queries
from ratingloop.llm.pieces import TOKEN_ID_DTYPE, read_tokenizer
from ratingloop.llm.token_store import TokenStore
from ratingloop.llm.wavelet import WaveletMatrix
from tests.building import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

FRAGMENTS = [
    *" \n\t'sAé9.!<|>ßΣ×\u0301\u00a0\u0085\u2003",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


def encode_ids(hf_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(request) -> str:
    return read_tokenizer(request.param)


def test_encoding_matches_reference_with_small_piece_cache(tokenizer, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 2_000)
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    bpe_encoder = bpe._Encoder(tokenizer)
    cached_encoder = pieces.library_encoder(tokenizer)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(TEXTS)
    def check_encoders(texts: list[str]) -> None:
        expected = [pack_ids(encode_ids(hf_tokenizer, text)) for text in texts]
        assert bpe_encoder(pa.array(texts)).to_pylist() == expected
        assert cached_encoder(pa.array(texts))[0].tobytes() == b"".join(expected)

    check_encoders()


def test_encode_and_decode_match_reference_for_edge_case_rows(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, make_prose(200_000, 1)]
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    docs = documents(spark, [*enumerate(texts), (4, texts[4])]).selectExpr(
        "*", "0 AS token_ids", "'' AS n_tokens"
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = encode_ids(hf_tokenizer, texts[row.doc_id])
        assert (row.token_ids, row.n_tokens, row["a.b"]) == (
            pack_ids(ids),
            len(ids),
            "extra",
        )
        assert row.text == hf_tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()


def test_equal_ranks_merge_from_the_left_and_stale_merges_are_skipped():
    assert bpe.merge_symbols(
        [1, 1, 1, 2], {(1, 1): (0, 5), (1, 2): (2, 6), (5, 1): (1, 7)}
    ) == [7, 2]


def test_rejects_unsupported_tokenizer(spark, tokenizer):
    spec = json.loads(tokenizer)
    with pytest.raises(JobError, match="byte_fallback"):
        bpe.encode(
            documents(spark, []),
            json.dumps(spec | {"model": spec["model"] | {"byte_fallback": True}}),
        )


def test_corpus_digests_match_reference(spark, corpus_dir, corpus):
    hf_tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    for row, doc in zip(
        sorted(queries.bpe_round_trip(spark, corpus_dir).collect()), corpus, strict=True
    ):
        ids = encode_ids(hf_tokenizer, doc["text"])
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), hf_tokenizer.decode(ids, False).encode())
        ]
        assert row == (doc["doc_id"], len(ids), *digests)


def test_corpus_round_trips_through_shards(spark, corpus_dir, corpus, never_broadcast):
    hf_tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    encoded = [[*encode_ids(hf_tokenizer, doc["text"]), 2] for doc in corpus]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(pack_ids(ids)))
        for doc, start, ids in zip(corpus, starts, encoded)
    ]
    assert sorted(queries.stored_tokens(spark, corpus_dir).collect()) == expected


def test_store_reads_and_searches_edge_case_rows(spark, tmp_path, never_broadcast):
    tokenizer = read_tokenizer(queries.BYTE_TOKENIZER)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, make_prose(200_000, 1)]),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    store = TokenStore.write(
        documents(spark, reversed(rows)),
        str(tmp_path),
        tokenizer,
        70_000,
        shard_tokens=100,
    )
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    encoded = [
        (doc_id, [*encode_ids(hf_tokenizer, text), 70_000]) for doc_id, text in rows
    ]
    stored = store.documents().orderBy("start").select("doc_id", "token_ids").collect()
    assert stored == [(doc_id, pack_ids(ids)) for doc_id, ids in encoded]
    assert (
        len(list(tmp_path.glob("shards/*.parquet")))
        == spark.read.parquet(f"{tmp_path}/shards").count()
        > 3
    )

    tokens = [
        (doc_id, offset, token)
        for doc_id, ids in encoded
        for offset, token in enumerate(ids)
    ]
    positions = [0, 3, 4, 30_000, len(tokens) - 1]
    search_token = hf_tokenizer.token_to_id("Ġthe")
    assert sorted(store.tokens_at([-1, *positions, len(tokens)]).collect()) == [
        (pos, *tokens[pos]) for pos in positions
    ]
    first_token = store.tokens_at([0])
    assert first_token.collect() == [(0, *tokens[0])] and store.tokens_at([]).isEmpty()
    assert re.search(
        r"DataFilters: \[[^]]*file_name", get_physical_plan(first_token)
    ), "other shards are not even opened"
    matches = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(tokens)
        if token == search_token
    ]
    assert sorted(store.occurrences(search_token).collect()) == matches
    assert dict(store.counts([search_token, 70_000, 2**40]).collect()) == {
        search_token: len(matches),
        70_000: len(rows),
        2**40: 0,
    }


def test_empty_store_has_no_documents(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), read_tokenizer(queries.BYTE_TOKENIZER), 2
    )
    assert store.documents().isEmpty()


@pytest.mark.parametrize(
    "length, limit",
    [(0, 1), (1, 1), (512, 2), (513, 256), (5_000, 2**32), (140_000, 50_257)],
)
def test_wavelet_matrix_queries_match_numpy(length, limit):
    rng = np.random.default_rng(length)
    ids = (limit * rng.random(length) ** 6).astype(np.uint32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    positions = rng.permutation(length)[:600]
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(positions).tolist() == ids[positions].tolist()
    for token in {0, 1, limit - 1, limit, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )
