"""Vectorised helpers for Spark tasks. Ragged arrays are stored as flat values plus row offsets."""

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Packed matrix header: row count, column count and item size in bytes.
_SHAPE = struct.Struct("<HQB")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes, deterministic across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Hash each string's length and first and last eight bytes to 32 bits. Hashes may collide."""
    data, offsets = from_binaries(strings, np.uint8)
    lengths = np.diff(offsets)
    padded = np.pad(data, 8)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix = windows[offsets[:-1] + 8] << excess_bits
    suffix = windows[offsets[1:]] >> excess_bits
    return splitmix64(splitmix64(prefix + lengths.astype(np.uint64)) ^ suffix).astype(
        np.uint32
    )


def places_among(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """Return each `distinct` string's index in the much larger `known` array, or -1 if absent."""
    query_indices = pc.index_in(known, value_set=distinct).fill_null(-1).to_numpy()
    indices = np.full(len(distinct), -1)
    indices[query_indices[query_indices >= 0]] = np.flatnonzero(query_indices >= 0)
    return indices


def offsets_of(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most `limit`. An oversized row gets its own."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), offsets_of(lengths)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each row as raw bytes, which Spark transfers much faster than a list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(
    binaries: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of `to_binaries` into flat values and row offsets."""
    binaries = binaries.cast(pa.binary())
    _, offsets_buffer, data = binaries.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binaries) + 1, 4 * binaries.offset
    ).astype(int)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(matrix: np.ndarray) -> bytes:
    """Serialise a signed integer matrix using a byte shuffle and zstd compression."""
    planes = np.ascontiguousarray(matrix).view(np.uint8).reshape(-1, matrix.itemsize).T
    compressed = pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)
    return _SHAPE.pack(*matrix.shape, matrix.itemsize) + compressed


def unpacked_size(packed: bytes) -> int:
    num_rows, num_columns, itemsize = _SHAPE.unpack_from(packed)
    return num_rows * num_columns * itemsize


def unpack(packed: bytes) -> np.ndarray:
    """Deserialise a matrix produced by `pack`."""
    num_rows, num_columns, itemsize = _SHAPE.unpack_from(packed)
    planes = pa.decompress(
        packed[_SHAPE.size :], unpacked_size(packed), "zstd", asbytes=True
    )
    values = np.stack(np.frombuffer(planes, np.uint8).reshape(itemsize, -1), axis=1)
    return values.view(f"i{itemsize}").reshape(num_rows, num_columns)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integers and return them with their original indices.

    Indices are packed into the low bits when they fit, as `sort` is much faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and 0-based dense ranks of non-negative int64 keys."""
    sorted_keys, order = sort_with_indices(keys)
    starts = run_starts(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = offsets_to_row_indices(np.append(starts, len(keys)))
    return sorted_keys[starts], inverse


def sort_keys(matrix: np.ndarray) -> np.ndarray:
    """Encode each column of non-negative int32s as one key that preserves lexicographic order."""
    keys = np.zeros(matrix.shape[1], np.int64)
    for values in matrix:
        radix = int(values.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = ranks(keys)[1]
        keys *= radix
        keys += values
    return keys


def sum_counts_by_column(
    matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns and the sum of `counts` for each."""
    keys, order = sort_with_indices(sort_keys(matrix))
    starts = run_starts(keys)
    return matrix.take(order[starts], 1), np.add.reduceat(
        counts[order], starts, dtype=counts.dtype
    )


def merge_counts(
    batches: Iterator[pa.RecordBatch], capacity: int = 24 << 20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (key, n) batches by key, buffering about `capacity` bytes at a time."""

    def sum_by_key(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, counts = pa.concat_batches(buffered).columns
        encoded = keys.dictionary_encode()
        sums = np.bincount(encoded.indices, counts).astype(np.int64)
        return pa.record_batch([encoded.dictionary, sums], buffered[0].schema.names)

    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= capacity:
            yield sum_by_key(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield sum_by_key(buffered)
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, so each is processed once per batch."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        raw_offsets = offsets_of(
            pc.list_value_length(word_lists).fill_null(0).to_numpy()
        )
        offsets = offsets_of(non_empty.to_numpy(zero_copy_only=False))[raw_offsets]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. A null text has no words."""
        return cls.of(pc.ascii_split_whitespace(texts.cast(pa.string())))

    def spell(self, encodings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its encoding and return the texts as a ragged array."""
        values, offsets = from_lists(encodings.take(self.ids))
        return values, offsets[self.offsets]


class ArrowLruCache:
    """An LRU cache for an expensive function of strings, limited to `capacity` bytes.

    Keys and results are stored in Arrow arrays, a tenth of the size of a Python dictionary.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.ListArray], capacity: int = 48 << 20
    ):
        self._function = function
        self._capacity = capacity
        self._keys = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(pa.int32()))
        self._ages = np.zeros(0, np.int32)

    def __call__(self, distinct: pa.Array) -> pa.ListArray:
        indices = places_among(distinct, self._keys)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._keys) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._function(distinct.take(misses))]
        )
        self._keys = pa.concat_arrays([self._keys, distinct.take(misses)])
        self._ages = np.pad(self._ages + 1, (0, len(misses)))
        self._ages[indices] = 0
        results = self._results.take(indices)
        if self._keys.nbytes + self._results.nbytes > self._capacity:
            self._free_a_quarter()
        return results

    def _free_a_quarter(self) -> None:
        lengths = pc.binary_length(self._keys), pc.list_value_length(self._results)
        sizes = 8 + lengths[0].to_numpy() + 4 * lengths[1].to_numpy()
        by_age = np.argsort(self._ages, kind="stable")
        keep_indices = np.sort(
            by_age[np.cumsum(sizes[by_age]) <= 0.75 * self._capacity]
        )
        self._keys, self._results = self._keys.take(keep_indices), self._results.take(
            keep_indices
        )
        self._ages = self._ages[keep_indices]
