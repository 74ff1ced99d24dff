"""A wavelet matrix that stores one shard's token ids as searchable bit planes.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after a stable sort
of the ids by the previous bit. Per-block popcounts support the rank and select queries that map a position
between planes.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8

# Planes are built and decoded in chunks that fit in the CPU cache.
_STRIDE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes[level, block]`` holds 512 bits, and ``ranks[level, block]`` counts the set bits in earlier blocks."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), _num_blocks(len(ids)) * _BLOCK_BYTES), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            zero_chunks, one_chunks = [ids[:0]], []
            for start in range(0, len(ids), _STRIDE):
                chunk = ids[start : start + _STRIDE]
                is_set = (chunk & (1 << shift)) != 0
                plane[start // 8 : (start + len(chunk) + 7) // 8] = np.packbits(is_set)
                zero_chunks.append(chunk.compress(~is_set))
                one_chunks.append(chunk.compress(is_set))
            np.concatenate(zero_chunks + one_chunks, out=ids)
        planes = planes.reshape(len(planes), -1, _BLOCK_BYTES)
        popcounts = np.bitwise_count(planes.view(np.uint64)).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        block_ranks = np.frombuffer(ranks, "<u4").reshape(-1, _num_blocks(length))
        return cls(
            length,
            np.frombuffer(planes, np.uint8).reshape(*block_ranks.shape, _BLOCK_BYTES),
            block_ranks,
        )

    def decode(self) -> np.ndarray:
        """Return all ids in their original order."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(ids)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            plane = self.planes[level].ravel()
            zero_pos = 0
            one_pos = self._zeros(level)
            ids[one_pos:] |= 1 << shift
            for start in range(0, self.length, _STRIDE):
                chunk = buffer[start : start + _STRIDE]
                bits = np.unpackbits(
                    plane[start // 8 : (start + _STRIDE) // 8], count=len(chunk)
                ).view(bool)
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                chunk[zeros], chunk[ones] = (
                    ids[zero_pos : zero_pos + len(zeros)],
                    ids[one_pos : one_pos + len(ones)],
                )
                zero_pos = zero_pos + len(zeros)
                one_pos = one_pos + len(ones)
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.ravel()[positions // 8] >> (7 - positions % 8) & 1
            ids = ids << 1 | bits
            positions = self._descend(level, positions, bits)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in the range ``[start, end)``."""
        lo, hi = self._bottom_range(
            token_id, start, self.length if end is None else end
        )
        return int(hi - lo)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._bottom_range(token_id, 0, self.length))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token_id >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _bottom_range(self, token_id: int, start: int, end: int) -> np.ndarray:
        in_range = 0 <= token_id < 1 << len(self.planes)
        bounds = np.array([start, end if in_range else start])
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._descend(level, bounds, token_id >> shift & 1)
        return bounds

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones_before = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones_before, positions - ones_before)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(bit_offsets[:, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8)
        popcounts = np.bitwise_count(
            self.planes[level, blocks] >> (8 - prefix_bits)
        ).sum(axis=1, dtype=np.int64)
        return self.ranks[level, blocks] + popcounts

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th (zero-based) occurrence of ``bit`` for each n in ``ordinals``.

        Only blocks that contain a result are unpacked.
        """
        ones_before = self.ranks[level].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(ones_before)) - ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ordinals, side="right") - 1,
            return_inverse=True,
        )
        matches = np.flatnonzero(np.unpackbits(self.planes[level, blocks]) == bit)
        first_matches = np.searchsorted(matches, _BLOCK_BITS * np.arange(len(blocks)))
        return (
            blocks[inverse] * _BLOCK_BITS
            + matches[(first_matches - block_ranks[blocks])[inverse] + ordinals]
            % _BLOCK_BITS
        )


def _num_blocks(length: int) -> int:
    return length // _BLOCK_BITS + 1
