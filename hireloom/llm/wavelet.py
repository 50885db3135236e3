"""Wavelet matrix over token ids (Claude, Navarro and Ordóñez, 2015).

The matrix stores one bit plane per id bit, most significant first. Each plane orders the tokens by
a stable sort on the preceding planes, so equal tokens end up contiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array(
    [(1 << bits) - 1 for bits in range(_WORD_BITS + 1)], np.uint64
)

# Tokens processed per chunk, sized so that index arrays stay in the CPU cache.
_CHUNK_SIZE = 1 << 15


class BitPlane:
    """A bit vector with rank and select, backed by one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed = packed
        self.length = length
        self._bytes = np.frombuffer(packed, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, _BLOCK_WORDS)
        self.zeros = length - int(np.bitwise_count(self._blocks).sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a plane from a boolean array, padded so the one-past-end position has a block."""
        size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(size, b"\0"), len(bits)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(self._bytes, count=self.length, bitorder="little").view(
            bool
        )

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._bytes[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), 0, _WORD_BITS
        )
        ones = np.bitwise_count(self._blocks[block] & _LOW_BIT_MASKS[mask_widths])
        return self._ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word, word_ranks = _locate_ranks_in_rows(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        word_bytes = np.take_along_axis(words, word[:, None], axis=1).view(np.uint8)
        bit_offset, _ = _locate_ranks_in_rows(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), word_ranks
        )
        return block * _BLOCK_BITS + word * _WORD_BITS + bit_offset

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A token id sequence that supports random access, counting and search without unpacking."""

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from token ids, with one plane per bit of the largest id."""
        bit_width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(_smallest_uint_dtype(bit_width))
        planes = []
        for shift in reversed(range(bit_width)):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            partitioned_ids = np.empty_like(ids)
            for chunk, indices, destination, _ in _stable_partition(
                bits, planes[-1].zeros
            ):
                # Indices are always in range; "wrap" only avoids the bounds check and a copy.
                ids[chunk].take(indices, out=partitioned_ids[destination], mode="wrap")
            ids = partitioned_ids
        return cls(planes)

    def unpacked(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each plane's stable partition."""
        ids = np.zeros(self.length, _smallest_uint_dtype(len(self.planes)))
        for shift, plane in enumerate(reversed(self.planes)):
            restored_ids = np.empty_like(ids)
            for chunk, indices, source, bit in _stable_partition(
                plane.unpacked(), plane.zeros
            ):
                restored_ids[chunk][indices] = ids[source] | (bit << shift)
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for chunk in _chunk_slices(len(positions)):
            plane_positions = positions[chunk]
            for plane in self.planes:
                bits = plane.bits_at(plane_positions)
                ids[chunk] = ids[chunk] << 1 | bits
                plane_positions = plane.descend(plane_positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the token's occurrences in the range ``[start, end)``."""
        return len(
            self._bottom_range(token, start, self.length if end is None else end)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the token's positions in ascending order."""
        token_range = self._bottom_range(token, 0, self.length)
        positions = np.arange(token_range.start, token_range.stop)
        for chunk in _chunk_slices(len(positions)):
            for shift, plane in enumerate(reversed(self.planes)):
                bit = token >> shift & 1
                positions[chunk] = plane.select(
                    bit, positions[chunk] - bit * plane.zeros
                )
        return positions

    def _bottom_range(self, token: int, start: int, end: int) -> range:
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(bounds, token >> shift & 1)
        return range(*bounds)


def _smallest_uint_dtype(bit_width: int) -> np.dtype:
    return np.min_scalar_type((1 << bit_width) - 1)


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )


def _stable_partition(bits: np.ndarray, zero_count: int) -> Iterator[tuple]:
    """Yield ``(chunk, matching indices, destination slice, bit)`` for each chunk and bit value."""
    write_offsets = [0, zero_count]
    for chunk in _chunk_slices(len(bits)):
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            ), bit
            write_offsets[bit] += len(indices)


def _locate_ranks_in_rows(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the column containing its rank and the rank within it."""
    is_before = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
