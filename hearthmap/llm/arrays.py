"""Vectorized NumPy and Arrow helpers for processing batches of text within a task.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this many bytes, so that task memory does not grow with input size.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    is_non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices at which a list starts or the value changes."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    unique_indices = run_starts(sorted_values, offsets)
    return sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_arrow_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array containing the raw bytes of each list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_arrow_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group the lists into balanced index ranges of up to about ``size`` values. Longer lists are not split."""
    split_points = np.linspace(0, offsets[-1], 2 + int(offsets[-1]) // size)[1:-1]
    return pairwise(
        np.unique(
            [0, *np.searchsorted(offsets, split_points), len(offsets) - 1]
        ).tolist()
    )


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``size`` bytes of whole texts, with nulls as empty. A longer text gets its own chunk."""
    # After a block this large has been freed, the C allocator reuses one chunk's memory for the next chunk.
    np.empty(31 * 2**20, np.uint8)
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for slice_start, slice_end in slices(lengths_to_offsets(lengths), size):
        oversized_indices = slice_start + np.flatnonzero(
            lengths[slice_start:slice_end] > size
        )
        for start, end in pairwise(
            np.unique(
                [slice_start, *oversized_indices, *(oversized_indices + 1), slice_end]
            ).tolist()
        ):
            yield texts[start:end].fill_null("")


def get_oversized_text(texts: pa.Array) -> pa.Buffer | None:
    """Return the chunk's bytes if it is a single text larger than ``CHUNK_BYTES``, otherwise None."""
    data = texts[0].as_buffer() if len(texts) == 1 else b""
    return data if len(data) > CHUNK_BYTES else None


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch once ``column`` reaches ``size`` bytes, regardless of the input batching."""
    pending, remaining_bytes = [], size
    for batch in batches:
        # Count one extra byte per row so that empty texts cannot accumulate without limit.
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        start = 0
        while (
            end := int(
                np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
            )
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining_bytes, start = [], size, end
        pending.append(batch[start:])
        remaining_bytes -= byte_offsets[-1] - byte_offsets[start]
    if remaining_bytes < size:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The input must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def make_byte_table(byte_values: bytes) -> bytes:
    """Build a lookup table for ``byte_mask`` that matches the given bytes."""
    return bytes(value in byte_values for value in range(256))


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that match the lookup table."""
    return np.frombuffer(data.translate(table), bool)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts, block_counts) + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(
        mix64(mix64(blocks) + remaining_bytes.view(np.uint64)),
        lengths_to_offsets(block_counts),
    )
