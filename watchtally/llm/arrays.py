"""Ragged arrays backed by a flat NumPy array, with conversions to and from Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose item ``i`` is bytes ``i`` to ``i + 7`` as a little-endian integer."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class Ragged(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from Arrow strings or binaries, which must not be null."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [
            self.values[start:end]
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]

    def as_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array holding the raw bytes of each row."""
        byte_offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), _to_spark_compatible_array(values)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [_to_spark_compatible_array(v) for v in fields.values()], list(fields)
    )


def _to_spark_compatible_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to Arrow, reinterpreting NumPy uint64 as int64 since Spark has no unsigned types."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
