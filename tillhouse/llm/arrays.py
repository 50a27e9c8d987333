"""Vectorized NumPy operations on text batches, avoiding Python loops over bytes or words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text, so process it in slices to limit memory use.
SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.rows, buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def slices(self, size: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield slices of about ``size`` bytes without splitting any text. Always yields at least one slice."""
        split_points = np.flatnonzero(np.diff(self.offsets[:-1] // size)) + 1
        for start, end in pairwise([0, *split_points, self.rows]):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup = np.zeros(256, np.uint8)
        lookup[np.frombuffer(byte_values, np.uint8)] = 1
        return np.frombuffer(self.data.tobytes().translate(lookup.tobytes()), bool)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of the maximal true runs in ``mask``. Runs never cross text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[:-1] & mask[1:]
        continues[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(self.rows), self.tally(positions))

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Copy byte ranges, which may overlap, into a binary array."""
        ranges = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(self.data))
        return (
            Texts(ranges.flatten().to_numpy(), sizes_to_offsets(sizes))
            .to_arrow()
            .cast(pa.binary())
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        chunk_counts = (ends - starts + 7) >> 3
        chunk_offsets = indices_within_segments(chunk_counts) << 3
        positions = np.repeat(starts, chunk_counts) + chunk_offsets
        widths = np.minimum(np.repeat(ends, chunk_counts) - positions, 8)
        chunks = sliding_uint64(self.data)[positions] << (64 - 8 * widths).view(
            np.uint64
        )
        chunk_hashes = mix64(mix64(chunks) + (chunk_offsets + widths).view(np.uint64))
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, plus ``beyond`` zero-padded offsets past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based indices within each segment: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Compute run lengths from a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
