"""NumPy helpers for ragged arrays: many short sequences stored in one flat array.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# 2**64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``lengths[i]`` values from ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, sums.dtype)
    result[non_empty] = sums
    return result


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative 64-bit integers.

    NumPy's ``sort`` is several times faster than ``argsort``, so the indices are packed into the low
    bits. If they overwrite value bits, a second sort of the nearly sorted result corrects the order.
    """
    values, index_bits = values.view(np.uint64), len(values).bit_length()
    spare_bits = 64 - int(values.max(initial=1)).bit_length()
    index_mask = np.uint64((1 << index_bits) - 1)
    packed = values << spare_bits
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return (
        order
        if spare_bits >= index_bits
        else order[np.argsort(values[order], kind="stable")]
    )


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values, sorted with ``stable_argsort``, and each input value's index among them."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_first = np.ones(len(values), np.bool_)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_values[is_first], inverse


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of a string or binary array with no nulls. Inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def compress_integers(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle, one byte plane at a time, since bytes of equal significance are similar."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def decompress_integers(compressed: bytes, dtype: np.dtype | type | str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)
