"""Byte-pair encoding (BPE) and decoding with a trained vocabulary.

Both are row-wise transformations and need no shuffle. Normalization and pre-tokenization are delegated to the
``tokenizers`` library, as configured in the tokenizer file; merging and decoding are implemented here.
"""

import json
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ratingloop.errors import JobError
from ratingloop.llm.arrays import (
    to_binary_array,
    iter_chunks,
    flatten_bytes,
    cache_per_worker,
)
from ratingloop.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    byte_alphabet,
    is_literal,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TEXT = StructField("text", StringType())
_TOKEN_IDS = StructField("token_ids", BinaryType())
_N_TOKENS_SQL = f"octet_length(token_ids) div {TOKEN_ID_DTYPE.itemsize}"
_REMOVED_SYMBOL = -1


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (packed little-endian 32-bit integers) and ``n_tokens``.

    ``tokenizer`` is the JSON content of a tokenizer file. Special tokens in the text map to their ids, and none
    are added. Null text is treated as empty. All rows and other columns are preserved, except that existing
    output columns are overwritten. Empty input yields no rows. Texts and words are never truncated, and
    equal-rank merges are applied leftmost first. To minimize memory use, evaluate the result under
    ``arrays.small_batches``.
    """
    encoded = _apply_converters(
        docs, tokenizer, [("text", _Encoder, _TOKEN_IDS)], dropped=["text"]
    )
    return encoded.withColumn("n_tokens", expr(_N_TOKENS_SQL))


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens.

    With a byte-level decoder, tokens are mapped back to their bytes; without a decoder, they are joined with
    spaces. Null decodes to an empty string, and an id outside the vocabulary raises an error.
    """
    return _apply_converters(rows, tokenizer, [("token_ids", _Decoder, _TEXT)])


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and then decode each text in a single Python worker, to show it as a model will see it."""
    decoded = _apply_converters(
        docs,
        tokenizer,
        [("text", _Encoder, _TOKEN_IDS), ("token_ids", _Decoder, _TEXT)],
    )
    return decoded.withColumn("n_tokens", expr(_N_TOKENS_SQL))


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a mapping of pair -> (rank, merged symbol), in rank order, breaking ties leftmost first.

    Symbols are stored in a doubly linked list and candidate merges in a heap, so a word of n symbols takes
    O(n log n) time. Stale heap entries, whose symbols have changed since they were pushed, are skipped.
    """
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    symbols = [*symbols, _REMOVED_SYMBOL]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols) - 1))
    while heap:
        merge, pos = heappop(heap)
        right_pos = next_indices[pos]
        if get_merge((symbols[pos], symbols[right_pos])) is not merge:
            continue
        merged = symbols[pos] = merge[1]
        symbols[right_pos] = _REMOVED_SYMBOL
        prev_pos = prev_indices[pos]
        next_pos = next_indices[right_pos]
        next_indices[pos], prev_indices[next_pos] = next_pos, pos
        if merge := get_merge((symbols[prev_pos], merged)):
            heappush(heap, (merge, prev_pos))
        if merge := get_merge((merged, symbols[next_pos])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class _Encoder:
    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        spec_without_vocab = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._pieces = PieceEncoder(spec, self._encode_piece)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self._pieces(texts))

    def _encode_piece(self, piece: str) -> bytes:
        ids = []
        for part in self._special.split(piece):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for word in self._words(part):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                ids += merge_symbols(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text) if word]


class _Decoder:
    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        if spec["decoder"]:
            char_to_byte = byte_alphabet()
            token_bytes = [
                (
                    bytes(map(char_to_byte.get, s))
                    if char_to_byte.keys() >= set(s)
                    else s.encode()
                )
                for s in tokens
            ]
        else:
            token_bytes = [b" " + token.encode() for token in tokens]
        self._separator_bytes = 0 if spec["decoder"] else 1
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        packed_ids, offsets = flatten_bytes(token_ids)
        data, token_offsets = flatten_bytes(
            self._spellings.take(packed_ids.view(TOKEN_ID_DTYPE))
        )
        spans = pairwise(token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        texts = [
            data[start + self._separator_bytes : end].tobytes() for start, end in spans
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _apply_converters(
    rows: DataFrame,
    tokenizer: str,
    steps: Sequence[tuple[str, type, StructField]],
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Apply each (source column, converter class, target field) step in order, appending the target columns last."""
    _check_supported(json.loads(tokenizer))
    converters = [
        (source, cache_per_worker(rows.sparkSession, cls, tokenizer), target.name)
        for source, cls, target in steps
    ]
    input_columns = rows.columns
    targets = [target for _, _, target in steps]
    output_schema = StructType(
        [*rows.drop(*dropped, *(target.name for target in targets)).schema, *targets]
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            (batch.rename_columns(input_columns) for batch in batches), converters[0][0]
        ):
            columns = dict(zip(input_columns, chunk.columns))
            for source, get_converter, target in converters:
                columns[target] = get_converter()(columns[source])
            yield pa.record_batch({name: columns[name] for name in output_schema.names})
            # Arrow's memory pool would otherwise retain old copies of the growing piece cache until the worker exits.
            pa.default_memory_pool().release_unused()

    # Use positional column names because ``mapInArrow`` parses a dot in a name as nested field access.
    return rows.toDF(*map(str, range(len(input_columns)))).mapInArrow(
        convert_batches, output_schema
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise JobError(
            f"the tokenizer must be a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise JobError("the tokenizer must have a byte-level decoder or none")
    if not all(map(is_literal, spec["added_tokens"])):
        raise JobError("the tokenizer's added tokens must match literally")
