"""NumPy helpers used inside Spark tasks.

A ragged array is stored as flat values and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# The odd constants of the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Packed array header: dtype string, array length, and number of bytes stored per value.
_HEADER_FORMAT = "<3sqB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to zero."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_arrow_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any key differs from the previous row."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split all rows into contiguous slices, each with total weight below ``limit`` excluding its last row."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise(boundaries)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gap_indices + 1]), np.append(
        ends[gap_indices], ends[-1:]
    )


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in the sorted ``table``. Return a match mask and the table indices of the matches."""
    indices = np.searchsorted(table, keys)
    found = (
        table.take(indices, mode="clip") == keys
        if len(table)
        else np.zeros(len(keys), bool)
    )
    return found, indices[found]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices that reconstruct the input."""
    # sort is much faster than argsort, so store each index in its hash's low bits. A second sort is rarely needed.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order[exact_order]
        sorted_hashes = sorted_hashes[exact_order]
    is_start = is_run_start(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_start)
    inverse -= 1
    return sorted_hashes.compress(is_start), inverse


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving hash order."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).view(np.int64)


def in_buckets(hashes: np.ndarray, bucket_range: range, num_buckets: int) -> np.ndarray:
    """Return a mask of the hashes that :func:`assign_buckets` maps into ``bucket_range``."""
    start, end = (
        -(-(bucket << 32) // num_buckets) << 32
        for bucket in (bucket_range.start, bucket_range.stop)
    )
    return (hashes >= np.uint64(start)) & (hashes <= np.uint64(end - 1))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays into one binary value so Spark can move them without per-element overhead.

    Hashes (uint64) are delta-encoded, which is compact when they are sorted. Floats are stored sparsely.
    """
    parts = []
    for array in arrays:
        if array.dtype.kind == "f":
            parts += [
                *_encode_byte_planes(array[array != 0]),
                *_encode_byte_planes(array != 0),
            ]
        else:
            parts += _encode_byte_planes(
                np.ediff1d(array, to_begin=array[:1])
                if array.dtype == np.uint64
                else array
            )
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the arrays serialised by :func:`pack_arrays`."""
    decoded = _decode_byte_planes(zstandard.decompress(packed))
    arrays = []
    for array in decoded:
        if array.dtype.kind == "f":
            is_nonzero = next(decoded)
            arrays.append(np.zeros(len(is_nonzero), array.dtype))
            arrays[-1][is_nonzero] = array
        else:
            arrays.append(np.cumsum(array) if array.dtype == np.uint64 else array)
    return arrays


def _encode_byte_planes(array: np.ndarray) -> list[bytes]:
    """Return a header and the significant byte planes. Planes compress well because high bytes mostly repeat."""
    bits = np.ascontiguousarray(array).view(f"<u{array.itemsize}")
    byte_width = (int(bits.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        bits.view(np.uint8).reshape(-1, array.itemsize)[:, :byte_width].T
    )
    return [
        struct.pack(_HEADER_FORMAT, array.dtype.str.encode(), len(array), byte_width),
        planes.tobytes(),
    ]


def _decode_byte_planes(buffer: bytes) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(buffer):
        dtype_str, length, byte_width = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        array = np.zeros(length, dtype_str.decode())
        planes = np.frombuffer(
            buffer, np.uint8, byte_width * length, offset + _HEADER_BYTES
        )
        for byte_index, plane in enumerate(planes.reshape(byte_width, length)):
            array.view(np.uint8)[byte_index :: array.itemsize] = plane
        offset += _HEADER_BYTES + len(planes)
        yield array
