"""NumPy helpers for ragged arrays, represented as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts, sizes) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_offsets(sizes, limit: int) -> np.ndarray:
    """Return offsets that split rows into chunks, each totalling less than ``limit`` excluding its last row."""
    return run_offsets(sizes_to_offsets(sizes)[:-1] // limit)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` values, computed by repeatedly doubling the span."""
    hashes, span = values.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * ((0x9E3779B97F4A7C15 * (2 * span - 1)) % 2**64)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return splitmix64(hashes)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, so Spark can move it without per-element serialisation."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed column, or the UTF-8 bytes and offsets of a string column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
