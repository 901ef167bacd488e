"""Vectorised word tokenisation and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa

from watchtally.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Separator bytes for the two tokenisation modes.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class Words:
    """ASCII-lowercased words from a batch of texts, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``. ``starts`` and
    ``ends`` are the words' byte offsets in the concatenated ``texts``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.texts = Ragged.of_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        folded = self.texts.values.tobytes().translate(translation_table) + b" " * 8
        self._folded = np.frombuffer(folded, np.uint8)

        in_word = self._folded != ord(" ")
        is_continuation = np.concatenate(([False], in_word[1:] & in_word[:-1]))
        is_continuation[self.texts.offsets] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation)
        self.ends = np.flatnonzero(in_word[:-1] & ~is_continuation[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.firsts)

        # Polynomial rolling hash: prefix sums over word hashes give any n-gram's hash in O(1).
        powers = np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(self.starts), _INVERSE_HASH_BASE, np.uint64)
        )
        self._sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers, out=self._sums[1:])

    def run_hashes(self, indices: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return 64-bit hashes of the n-grams of ``lengths`` words starting at word ``indices``."""
        return mix64(
            (self._sums[indices + lengths] - self._sums[indices])
            * self._inverse_powers[indices]
        )

    def windows(self, width: int) -> Ragged:
        """Return the start word indices of each text's sliding windows of ``width`` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        return Ragged(concat_ranges(self.firsts[:-1], counts), sizes_to_offsets(counts))

    def shingle_sets(self, width: int) -> Ragged:
        """Return distinct ``width``-word shingle hashes per text; a shorter text is one shingle."""
        widths = np.minimum(self.counts, width)
        counts = self.counts - widths + (widths > 0)
        hashes = self.run_hashes(
            concat_ranges(self.firsts[:-1], counts), np.repeat(widths, counts)
        )
        shingles = Ragged(hashes, sizes_to_offsets(counts))
        for row in shingles.rows():
            row.sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[shingles.offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return Ragged(
            hashes[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self._folded[concat_ranges(self.starts[indices], lengths)]
        offsets = sizes_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(indices), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks; most words fit in a single chunk."""
        chunks = sliding_uint64_view(self._folded)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = chunks[self.starts[indices] + offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offsets, 8)]
        tails = mix64(mix64(tails) + offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(tails, sizes_to_offsets(tail_counts)[:-1])
        return mix64(hashes + lengths.view(np.uint64))
