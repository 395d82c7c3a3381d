"""Directly addressable codes (Brisaboa, Ladra and Navarro, IPM 2013).

Each value is split into chunks of bits. Level 1 stores every value's least significant chunk and
a continuation bitmap; level 2 stores the next chunk of only the values that continue, and so on.
The number of set bits before a position, its *rank*, is the value's position in the next level. A
rank directory makes this lookup constant-time, so small values are stored compactly while all
values support random access.

The serialized format is a sequence of little-endian 64-bit words: the number of levels, each
level's chunk width and count, then each level's chunks, bitmap and directory. The last level has
only chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")

# Bitmap words per block. The directory stores the rank at the start of each block.
BLOCK_WORDS = 8
_BLOCK_BITS = 64 * BLOCK_WORDS
_VALUES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        words = self.bitmap.reshape(-1, BLOCK_WORDS)[blocks]
        n_bits = np.clip(offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64).astype(
            WORD_DTYPE
        )
        popcounts = np.bitwise_count(words << (np.uint64(64) - n_bits)).sum(axis=1)
        return (self.directory[blocks] + popcounts).astype(np.int64)


@dataclass(frozen=True)
class DirectlyAddressableCodes:
    """A compressed, random-access sequence of unsigned integers of up to 32 bits."""

    levels: list[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> DirectlyAddressableCodes:
        levels, widths = [], find_optimal_widths(values)
        for depth, width in enumerate(widths, 1):
            n_chunks, n_bitmap, _ = _section_words(
                width, len(values), depth == len(widths)
            )
            chunks = _pack(values, width, n_chunks)
            high_bits = values >> width
            has_next = high_bits != 0
            bitmap = (
                _pack(has_next.view(np.uint8), 1, n_bitmap) if n_bitmap else chunks[:0]
            )
            counts = (
                np.bitwise_count(bitmap)
                .reshape(-1, BLOCK_WORDS)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            levels.append(
                Level(width, len(values), chunks, bitmap, np.cumsum(counts) - counts)
            )
            values = high_bits[has_next]
        return cls(levels)

    @classmethod
    def from_words(cls, words: np.ndarray) -> DirectlyAddressableCodes:
        """Create a zero-copy view of serialized codes without decoding them."""
        n_levels = int(words[0])
        levels, offset = [], 1 + 2 * n_levels
        for width, count in words[1:offset].reshape(-1, 2).tolist():
            sections = []
            for size in _section_words(width, count, len(levels) + 1 == n_levels):
                sections.append(words[offset : offset + size])
                offset += size
            levels.append(Level(width, count, *sections))
        if offset != len(words):
            raise ValueError(
                "the codes do not have the length that their header states"
            )
        return cls(levels)

    def to_words(self) -> np.ndarray:
        header = [
            field for level in self.levels for field in (level.width, level.count)
        ]
        sections = [
            part
            for lvl in self.levels
            for part in (lvl.chunks, lvl.bitmap, lvl.directory)
        ]
        return np.concatenate(
            [np.array([len(self.levels), *header], WORD_DTYPE), *sections]
        )

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, using one rank query per value per level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError("position outside the sequence")
        return self._read(positions, consecutive=False)

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the values at positions ``[start, end)``, using one rank query per level."""
        if not 0 <= start <= end <= len(self):
            raise IndexError("range outside the sequence")
        return self._read(np.arange(start, end), consecutive=True)

    def _read(
        self, positions: np.ndarray, consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        level = self.levels[depth]
        values = _unpack(level.chunks, level.width, positions)
        if depth + 1 < len(self.levels):
            continued = np.flatnonzero(_unpack(level.bitmap, 1, positions))
            if consecutive and len(continued):
                next_positions = level.rank(positions[:1]) + np.arange(len(continued))
            else:
                next_positions = level.rank(positions[continued])
            values[continued] |= (
                self._read(next_positions, consecutive, depth + 1) << level.width
            )
        return values


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size, including bitmaps and directories."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    flag_bits = 1 + 1 / BLOCK_WORDS
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                counts[low] * (high - low + flag_bits * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _section_words(width: int, count: int, is_last: bool) -> tuple[int, int, int]:
    """Return the sizes of the chunk, bitmap and directory sections, in words.

    A padding word keeps a 64-bit read in bounds from any bit offset.
    """
    n_blocks = 0 if is_last else (count + 64) // _BLOCK_BITS + 1
    return count * width // 64 + 2, n_blocks * BLOCK_WORDS, n_blocks


def _pack(values: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Bit-pack the lowest ``width`` bits of each value."""
    packed = np.zeros(8 * n_words, np.uint8)
    for start in range(0, len(values), _VALUES_PER_BATCH):
        batch = values[start : start + _VALUES_PER_BATCH]
        bits = np.empty((len(batch), width), np.uint8)
        for bit in range(width):
            bits[:, bit] = (batch >> bit) & 1
        packed_batch = np.packbits(bits, bitorder="little")
        offset = start * width // 8
        packed[offset : offset + len(packed_batch)] = packed_batch
    return packed.view(WORD_DTYPE)


def _unpack(words: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(words.nbytes - 7, WORD_DTYPE, words, strides=(1,))
    bit_offsets = positions * width
    shifted = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return shifted.astype(np.uint32) & np.uint32((1 << width) - 1)
