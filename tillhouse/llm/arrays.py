"""NumPy and Arrow utilities shared by the Spark tasks of several operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: 2**64 divided by the golden ratio: an odd multiplier with good bit mixing (Fibonacci hashing).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, ending each batch once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def resize_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` per batch, assuming the rows are similar in size."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows_per_chunk = max(len(batch) * target_bytes // (2 * batch.nbytes + 1), 1)
        return (
            batch.slice(start, rows_per_chunk)
            for start in range(0, len(batch), rows_per_chunk)
        )

    chunks = (chunk for batch in batches for chunk in split_batch(batch))
    return map(
        pa.concat_batches,
        batch_by_size(chunks, lambda chunk: chunk.nbytes, target_bytes),
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values (or equal rows, for a matrix)."""
    differs = values[1:] != values[:-1]
    starts = np.ones(len(values), bool)
    starts[1:] = differs.any(axis=1) if differs.ndim > 1 else differs
    return starts


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of ``keys``, which must be below ``2**63 / len(keys)``.

    Packing each key with its index and sorting the packed values is faster than calling ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64) << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64)


def window_hashes(
    values: np.ndarray,
    width: int,
    base: int = GOLDEN_RATIO_64,
    prime: int | None = None,
) -> np.ndarray:
    """Compute the Rabin-Karp hash (a polynomial in ``base``) of each sliding window of ``width`` values.

    Hashes are taken modulo 2**64, or modulo a ``prime`` below 2**32. A rolling hash is sequential, so each window's
    hash is instead combined from the hashes of its halves, which takes ``log2(width)`` passes over the array.
    """
    values = values.astype(np.uint64) % prime if prime else values.astype(np.uint64)
    if len(values) < width:
        return values[:0]

    def combine_hashes(
        left: np.ndarray, left_width: int, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        combined = left[:-right_width] * np.uint64(
            pow(base, right_width, prime or 1 << 64)
        )
        combined += right[left_width:]
        return combined - combined // prime * prime if prime else combined

    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = combine_hashes(hashes, current_width, hashes, current_width)
        current_width = 2 * current_width
        if bit == "1":
            hashes = combine_hashes(hashes, current_width, values, 1)
            current_width = current_width + 1
    return hashes


def slice_hashes(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of many short slices, reading eight bytes at a time. The high bits are best distributed."""
    words = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))

    def hash_words(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        value = (
            words[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) * GOLDEN_RATIO_64 + remaining.view(np.uint64)
        return (value ^ value >> 32) * GOLDEN_RATIO_64

    hashes = hash_words(starts, lengths)
    multiword_indices = np.flatnonzero(lengths > 8)
    extra_words = (lengths[multiword_indices] - 1) // 8
    slice_indices = np.repeat(multiword_indices, extra_words)
    offsets = 8 * ranges(np.ones_like(extra_words), extra_words)
    np.add.at(
        hashes,
        slice_indices,
        hash_words(starts[slice_indices] + offsets, lengths[slice_indices] - offsets),
    )
    return hashes


def sliding_extreme(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``np.minimum`` or ``np.maximum``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice's raw bytes into a binary column, which Spark transfers without per-element processing."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(bounds * values[:1].nbytes).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_blobs(
    blobs: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column created by :func:`to_blobs` into its values and bounds."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, content = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(memoryview(content or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def _column_major_indices(bounds: np.ndarray, columns: int) -> np.ndarray:
    """Return the flat index of each matrix cell when every row slice is stored in column-major order."""
    sizes = np.diff(bounds)
    return ranges(bounds[:-1] * columns, sizes)[:, None] + np.repeat(sizes, sizes)[
        :, None
    ] * np.arange(columns)


def _varint_shifts(lengths: np.ndarray) -> np.ndarray:
    return 7 * ranges(np.zeros_like(lengths), lengths).view(np.uint64)


def to_delta_blobs(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each row slice of a bigint matrix into a binary column.

    Each slice is stored in column-major order, as zigzag varints of each cell's delta from the previous row.
    This takes about one byte per cell if the rows are sorted.
    """
    previous_rows = np.roll(matrix, 1, axis=0)
    previous_rows[bounds[bounds < len(matrix)]] = 0
    deltas = matrix - previous_rows
    values = np.empty(matrix.size, np.uint64)
    values[_column_major_indices(bounds, matrix.shape[1])] = (
        deltas << 1 ^ deltas >> 63
    ).view(np.uint64)
    lengths = _VARINT_LIMITS.searchsorted(values, "right") + 1
    value_bounds = lengths_to_bounds(lengths)
    content = (np.repeat(values, lengths) >> _varint_shifts(lengths)).astype(
        np.uint8
    ) | 0x80
    content[value_bounds[1:] - 1] &= 0x7F
    return to_blobs(content, value_bounds[bounds * matrix.shape[1]])


def from_delta_blobs(blobs: pa.Array, columns: int) -> np.ndarray:
    """Decode any selection of blobs from :func:`to_delta_blobs` and concatenate their rows."""
    content, byte_bounds = from_blobs(blobs, np.uint8)
    value_bounds = np.append(0, np.flatnonzero(content < 0x80) + 1)
    values = np.add.reduceat(
        (content & 0x7F) << _varint_shifts(np.diff(value_bounds)), value_bounds[:-1]
    )
    bounds = value_bounds.searchsorted(byte_bounds) // columns
    deltas = (values >> 1 ^ -(values & 1)).view(np.int64)[
        _column_major_indices(bounds, columns)
    ]
    prefix_sums = np.insert(deltas, 0, 0, axis=0).cumsum(axis=0)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[bounds[:-1]], np.diff(bounds), axis=0
    )
