"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013).

Each value is split into bit chunks, least significant first. Level 0 holds every value's first
chunk, level 1 the second chunk of those that need one, and so on. Each level has a continuation
bitmap, and a value's rank (the number of set bits before it) is its position in the next level. A
rank directory makes this lookup constant-time, allowing random access to any value.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from watchtally.llm.arrays import sliding_uint64_view, sizes_to_offsets

WORDS_PER_RANK = 8


class Level(NamedTuple):
    """Chunks of ``width`` bits, their continuation bitmap and its rank directory."""

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        bit_offsets = positions * self.width
        shifted = sliding_uint64_view(self.chunks)[bit_offsets >> 3] >> (
            bit_offsets & 7
        ).view(np.uint64)
        return shifted.astype(np.uint32) & np.uint32((1 << self.width) - 1)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the value at each position has a chunk in the next level."""
        return (
            self.continues[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        block, word = np.divmod(positions >> 6, WORDS_PER_RANK)
        popcounts = np.bitwise_count(self.continues.reshape(-1, WORDS_PER_RANK)[block])
        rank_in_block = (popcounts * (np.arange(WORDS_PER_RANK) < word[:, None])).sum(
            1, np.int64
        )
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        rank_in_word = np.bitwise_count(self.continues[positions >> 6] & low_bits_mask)
        return self.ranks[block] + rank_in_block + rank_in_word


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 32 / (64 * WORDS_PER_RANK)
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << start) if start else len(values)
        best[start] = min(
            (
                count * (end - start + flag_bits * (end < max_bits)) + cost,
                [end - start, *widths],
            )
            for end, (cost, widths) in best.items()
        )
    return best[0][1]


def encode_levels(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers. The last level's bitmap is empty."""
    levels = []
    for width in find_optimal_widths(values):
        high_bits = values >> (width - 1) >> 1
        has_next = high_bits > 0
        bitmap = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (8 * WORDS_PER_RANK))).view("<u8")
        ranks = sizes_to_offsets(np.bitwise_count(bitmap))[:-1:WORDS_PER_RANK].astype(
            "<u4"
        )
        levels.append(Level(width, _pack_bits(values, width), bitmap, ranks))
        values = high_bits.compress(has_next)
    return levels


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at the given positions, reading a few bytes per value and level."""
    level, *next_levels = levels
    values = level.chunks_at(positions)
    if next_levels:
        has_next = level.continues_at(positions)
        values[has_next] |= (
            decode_at(next_levels, level.rank(positions[has_next])) << level.width
        )
    return values


def decode_all(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values sequentially, without rank lookups."""
    level, *next_levels = levels
    values = np.empty(count, np.uint32)
    # Every eighth chunk starts at the same bit offset within a byte.
    for lane in range(min(8, count)):
        byte_offset, bit_offset = divmod(lane * level.width, 8)
        words = sliding_uint64_view(level.chunks)[byte_offset :: level.width][
            : len(values[lane::8])
        ]
        values[lane::8] = (words >> bit_offset) & ((1 << level.width) - 1)
    if next_levels:
        flags = np.unpackbits(level.continues.view(np.uint8), bitorder="little")
        continued_positions = np.flatnonzero(flags.view(bool))
        values[continued_positions] |= (
            decode_all(next_levels, len(continued_positions)) << level.width
        )
    return values


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value, padded so that 8-byte reads stay in bounds."""
    lanes = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte_offset, bit_offset = divmod(lane * width, 8)
        chunks = (lanes[:, lane].astype(np.uint64) & ((1 << width) - 1)) << bit_offset
        for byte_index in range((bit_offset + width + 7) // 8):
            packed[:, byte_offset + byte_index] |= (chunks >> 8 * byte_index).astype(
                np.uint8
            )
    return np.pad(packed.ravel(), (0, 8))
