"""Laying two tokenizations of a batch of texts side by side, inside a task."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratingloop.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from ratingloop.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    byte_alphabet,
    make_library_encoder,
    pack_ids,
)

# SentencePiece writes a space as this character.
_METASPACE = chr(0x2581)

# SentencePiece puts a space before whatever it is given. A piece from the middle of a text is shielded from
# that by this noncharacter, which merges with nothing.
_METASPACE_PLACEHOLDER = chr(0xFDD0)


@dataclass(frozen=True)
class Tokens:
    """The token ``ids`` of some texts back to back, and the ``offsets`` between the texts."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Tokens":
        data, offsets = flatten_bytes(packed)
        return cls(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)

    def pack(self) -> pa.Array:
        return to_binary_array(self.ids, self.offsets)

    def spell(self, vocabulary: pa.Array) -> pa.Array:
        """For each text, its tokens' entries in ``vocabulary`` joined together."""
        data, offsets = flatten_bytes(vocabulary.take(self.ids))
        return to_binary_array(data, offsets[self.offsets])

    def only_of(self, texts: np.ndarray) -> "Tokens":
        """The same texts, with no tokens left in those that are not flagged."""
        counts = np.diff(self.offsets)
        return (
            self
            if texts.all()
            else Tokens(
                self.ids[np.repeat(texts, counts)], lengths_to_offsets(counts * texts)
            )
        )


@dataclass(frozen=True)
class TokenLinks:
    """All pairs of an A and a B token whose bytes overlap, in the order of the texts.

    Each link has the places of its two tokens, and tells whether it ``closes`` a group: both end at one byte.
    """

    a: Tokens
    b: Tokens
    a_places: np.ndarray
    b_places: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    def pairs(self) -> np.ndarray:
        """Each link's ids as one key, with that of B in the upper half."""
        return (self.b.ids[self.b_places].astype(np.int64) << 32) | self.a.ids[
            self.a_places
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's links."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


class TokenAligner:
    """A byte-level tokenizer (A), given as JSON text, and a SentencePiece model (B)."""

    def __init__(self, byte_level: str, sentence_piece: bytes):
        spec = json.loads(byte_level)
        a_library = Tokenizer.from_str(byte_level)
        a_library.encode_special_tokens = True
        b_library = SentencePieceProcessor(model_proto=sentence_piece)
        a_bytes = _byte_level_vocab(a_library)
        b_bytes = _sentence_piece_vocab(b_library)
        self._entries = [
            pa.array(entries, pa.large_binary()) for entries in (a_bytes, b_bytes)
        ]
        self._lengths = [
            pc.binary_length(entries).to_numpy() for entries in self._entries
        ]
        numbers = range(max(len(a_bytes), len(b_bytes)))
        self._numerals = pa.array(
            [f"{n}{sign}" for n in numbers for sign in (",", "|", ";", "")],
            pa.large_binary(),
        )

        # Both tokenizers share one memory of pieces, in which the ids of B are moved up beyond those of A.
        b_shift = self._b_shift = len(a_bytes)
        a_ids = make_library_encoder(spec, a_library)
        n_shielding = len(b_library.encode(_METASPACE_PLACEHOLDER))

        def encode(piece: str) -> bytes:
            return pack_ids(
                a_ids(piece)
                + [
                    b + b_shift
                    for b in b_library.encode(_METASPACE_PLACEHOLDER + piece)[
                        n_shielding:
                    ]
                ]
            )

        self._encode = PieceEncoder(
            spec, encode, whole=(entry.decode(errors="ignore") for entry in b_bytes)
        )

    def align(self, texts: pa.Array) -> TokenLinks:
        """The links of each text with a space before it. It has none unless both sides spell it exactly."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        spaced = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        ids, offsets = self._encode(spaced)
        of_b = ids >= self._b_shift
        b_offsets = np.searchsorted(np.flatnonzero(of_b), offsets)
        a = Tokens(ids.compress(~of_b), offsets - b_offsets)
        b = Tokens(ids.compress(of_b) - self._b_shift, b_offsets)
        spelt = [
            pc.equal(side.spell(entries), spaced)
            for side, entries in zip((a, b), self._entries)
        ]
        faithful = pc.and_(*spelt).to_numpy(zero_copy_only=False)
        return self.link(a.only_of(faithful), b.only_of(faithful))

    def link(self, a: Tokens, b: Tokens) -> TokenLinks:
        """Every byte at which a token of either side ends is the end of exactly one overlap."""
        a_ends, b_ends = (
            np.cumsum(lengths[side.ids]) for side, lengths in zip((a, b), self._lengths)
        )
        ending = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        ending[a_ends] = 1
        ending[b_ends] |= 2
        ending = ending.compress(ending > 0)
        a_places = lengths_to_offsets(ending & 1)[:-1]
        b_places = lengths_to_offsets(ending >> 1)[:-1]
        return TokenLinks(
            a, b, a_places, b_places, ending == 3, np.searchsorted(a_places, a.offsets)
        )

    def write_groups(self, links: TokenLinks) -> pa.Array:
        """Each text's groups in the form ``a1,a2|b1;a3|b2,b3``."""
        a_through, b_through = (
            places.compress(links.closes) + 1
            for places in (links.a_places, links.b_places)
        )
        sizes = np.column_stack(
            [np.diff(a_through, prepend=0), np.diff(b_through, prepend=0)]
        ).ravel()
        of_b = np.repeat(np.tile([False, True], len(a_through)), sizes)
        numerals = np.empty(len(of_b), TOKEN_ID_DTYPE)
        numerals[np.flatnonzero(~of_b)], numerals[np.flatnonzero(of_b)] = (
            4 * links.a.ids,
            4 * links.b.ids,
        )
        lasts = np.cumsum(sizes) - 1
        offsets = links.a.offsets + links.b.offsets
        numerals[lasts[0::2]] += 1
        numerals[lasts[1::2]] += 2
        numerals[offsets[offsets > 0] - 1] |= 3
        return Tokens(numerals, offsets).spell(self._numerals).view(pa.string())


def _byte_level_vocab(library: Tokenizer) -> list[bytes]:
    alphabet = byte_alphabet()
    added = library.get_added_tokens_decoder()
    vocabulary = library.get_vocab()
    entries = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        is_literal = number in added or not alphabet.keys() >= set(token)
        entries[number] = (
            token.encode() if is_literal else bytes(map(alphabet.get, token))
        )
    return entries


def _sentence_piece_vocab(library: SentencePieceProcessor) -> list[bytes]:
    """Control tokens and the unknown token stand for no bytes."""

    def entry(number: int) -> bytes:
        piece = library.id_to_piece(number)
        if library.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        is_special = library.is_control(number) or library.is_unknown(number)
        return b"" if is_special else piece.replace(_METASPACE, " ").encode()

    return [entry(number) for number in range(library.get_piece_size())]
