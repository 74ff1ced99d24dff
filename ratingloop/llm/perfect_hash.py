"""Minimal perfect hashing of 64-bit keys using a cascade of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from ratingloop.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Bits allocated per remaining key at each level. About 60% of those keys are placed without a collision.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys to the slots 0 to ``n - 1``.

    A key sets a bit in the first level where it has no collision, and its slot is that bit's rank: the number
    of set bits before it. ``keys`` stores the keys in slot order so that unknown keys can be detected.
    """

    level_offsets: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash of the distinct ``keys``. The result does not depend on their order."""
        remaining = np.unique(keys.astype(np.int64))
        levels, keys_by_level = [], []
        while len(remaining) or not levels:
            n_bits = 64 * (_BITS_PER_KEY * len(remaining) // 64 + 1)
            positions = _bit_positions(remaining, len(levels), n_bits)
            level_bits = np.bincount(positions, minlength=n_bits) == 1
            collision_free = level_bits[positions]
            levels.append(np.packbits(level_bits, bitorder="little").view("<i8"))
            keys_by_level.append(
                remaining[collision_free][np.argsort(positions[collision_free])]
            )
            remaining = remaining[~collision_free]
        words = np.concatenate(levels)
        ranks = lengths_to_offsets(np.bitwise_count(words.view(np.uint64)))
        return cls(
            lengths_to_offsets([len(level) for level in levels]),
            words,
            ranks,
            np.concatenate(keys_by_level),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_offsets)):
            word, bit = np.divmod(
                _bit_positions(keys[remaining], level, 64 * n_words), 64
            )
            word += self.level_offsets[level]
            shifted = self.words[word] << (63 - bit)
            is_set = shifted < 0
            slots[remaining[is_set]] = (
                self.ranks[word[is_set]]
                + np.bitwise_count(shifted[is_set].view(np.uint64))
                - 1
            )
            remaining = remaining[~is_set]
        found = np.flatnonzero(slots >= 0)
        slots[found[self.keys[slots[found]] != keys[found]]] = -1
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(keys.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(level))
        % np.uint64(n_bits)
    ).astype(np.int64)
