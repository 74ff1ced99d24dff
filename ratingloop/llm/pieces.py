"""Tokenize texts piece by piece, so that each word is encoded once and then served from a cache."""

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratingloop.errors import JobError
from ratingloop.llm.arrays import to_binary_array, flatten_bytes

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Split pattern used by tokenizers that drop whitespace and mark word ends.
_WORD_END_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Normalizer and pre-tokenizer steps that never cross a word boundary.
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    _COLLAPSE_WHITESPACE_STEP,
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

# Size limit of the cache, which holds pieces and their ids in two flat arrays: about 750,000 words.
_REMEMBERED_BYTES = 28 << 20

# Each call scans the whole cache, so pass about this much text at a time to amortize the cost.
BYTES_PER_CALL = 3 << 20


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition for the ``tokenizers`` library as a JSON string."""
    return read_tokenizer_file(name, folder).decode()


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Non-printable bytes are remapped from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def make_library_encoder(
    spec: dict, hf_tokenizer: Tokenizer
) -> Callable[[str], list[int]]:
    """Return a function that encodes a piece to token ids, without special tokens, truncation or padding.

    A byte-level pre-tokenizer never splits a plain word, so those are passed directly to the tokenizer's model.
    """
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    preserves_words = (
        not spec["normalizer"]
        and {"type": "ByteLevel", "add_prefix_space": False}.items()
        <= (spec["pre_tokenizer"] or {}).items()
        and all(re.search(r"[<\[]", token["content"]) for token in spec["added_tokens"])
    )
    tokenize = hf_tokenizer.model.tokenize
    charmap = "".join(sorted(byte_alphabet(), key=byte_alphabet().get))

    def encode(piece: str) -> list[int]:
        if preserves_words and _PLAIN_WORD_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(piece.encode(), "strict", charmap)[0]
                )
            ]
        return hf_tokenizer.encode(piece, add_special_tokens=False).ids

    return encode


class PieceEncoder:
    """Splits texts at word boundaries that no token can span, and encodes only the pieces not yet cached.

    ``encode`` converts a piece to its packed ids. If such splits are not known to be safe for the tokenizer
    described by ``spec``, each text is a single piece. Strings in ``whole`` are never split.
    """

    def __init__(
        self, spec: dict, encode: Callable[[str], bytes], whole: Iterable[str] = ()
    ):
        self._encode = encode
        self._known = pa.record_batch(
            {name: pa.array([], pa.binary()) for name in ("piece", "ids")}
        )
        self._cut_between = _build_split_table(spec, whole)
        self._may_begin = self._cut_between.any(axis=0)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._borders(data, text_offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _borders(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(self._may_begin[data[2:]]) + 2
        # Characters from U+00C0 to U+07FF are never whitespace, so treat them like any printable character.
        lead_bytes = data[positions - 2]
        prev_bytes = np.where(
            (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF),
            np.uint8(ord("!")),
            data[positions - 1],
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = self._cut_between[prev_bytes, data[positions]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed ids of distinct ``pieces``, encoding and caching any misses."""
        piece_indices = pc.index_in(self._known["piece"], pieces)
        cache_rows = np.full(len(pieces), -1)
        cache_rows[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        misses = pieces.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        encoded = (
            self._encode(piece.decode(errors="replace"))
            for piece in misses.to_numpy(zero_copy_only=False)
        )
        new_entries = pa.record_batch(
            {"piece": misses, "ids": pa.array(encoded, pa.binary())}
        )
        cache = self._known = pa.concat_batches([self._known, new_entries])
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to appear early, so evict the newest entries.
            self._known = cache.slice(0, len(self._known) * 7 // 8)
        return cache["ids"].take(cache_rows)


def library_encoder(tokenizer: str) -> PieceEncoder:
    """Build a caching encoder backed by the ``tokenizers`` library from a JSON tokenizer definition."""
    spec = json.loads(tokenizer)
    encode_ids = make_library_encoder(spec, Tokenizer.from_str(tokenizer))
    return PieceEncoder(spec, lambda piece: pack_ids(encode_ids(piece)))


def _build_split_table(spec: dict, whole: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split: printable then whitespace, or letter then punctuation."""
    table = np.zeros((256, 256), bool)
    if _is_word_level(spec):
        table[np.ix_(range(0x21, 0x7F), list(string.whitespace.encode()))] = True
        table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for content in [*(token["content"] for token in spec["added_tokens"]), *whole]:
            for pair in pairwise(
                re.sub(r"[\u00c0-\u07ff](?=\s)", "!", content).encode()
            ):
                table[pair] = False
    return table


def _is_word_level(spec: dict) -> bool:
    steps = _flatten_steps(spec["normalizer"]) + _flatten_steps(spec["pre_tokenizer"])
    return (
        all(
            any(allowed.items() <= step.items() for allowed in _WORD_LEVEL_STEPS)
            for step in steps
        )
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and all(
            is_literal(token) and token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )


def collapses_whitespace(spec: dict) -> bool:
    """Return whether the tokenizer is known to treat every run of whitespace as a single space."""
    return _is_word_level(spec) and _COLLAPSE_WHITESPACE_STEP in _flatten_steps(
        spec["normalizer"]
    )


def is_literal(added_token: dict) -> bool:
    """Return whether an added token matches exactly its own characters, regardless of context."""
    return not any(
        added_token[option]
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    )


def _flatten_steps(part: dict | None) -> list[dict]:
    if part and part["type"] == "Sequence":
        return [
            step
            for child in part.get("normalizers", part.get("pretokenizers"))
            for step in _flatten_steps(child)
        ]
    return [part] if part else []
