"""Minimal perfect hashing with hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.arrays import hash_strings, splitmix64


class PerfectHash:
    """Maps n distinct byte strings to slots 0 to n - 1 without collisions, with exact lookup.

    A key's hash selects a bucket, and the bucket's entry determines the slot. An entry d >= 0 is a
    seed that hashes all the bucket's keys to free slots; an entry d < 0 encodes slot ~d directly.
    """

    def __init__(self, keys: pa.BinaryArray):
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) != len(keys) or not len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and no two that hash alike"
            )
        self._size = len(keys)
        self._entries = np.zeros(len(keys) // 2 + 1, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]

        # Place the largest buckets first, while most slots are free. Singletons fill the rest.
        occupied = np.zeros(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            seeds = itertools.count()
            while len(pending):
                self._entries[buckets[pending]] = next(seeds)
                slots = self.slots(hashes[pending])
                has_collision = occupied[slots] | (np.bincount(slots)[slots] > 1)
                needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        self._entries[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

        self._positions = np.argsort(self.slots(hashes))
        self._keys = keys.take(self._positions)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._entries)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        entries = self._entries[self._buckets(hashes)]
        displaced = splitmix64(hashes + entries.astype(np.uint64)) % self._size
        return np.where(entries < 0, ~entries, displaced.astype(np.int64))

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return each string's index in the keys, or -1. Bytes are compared, so this is exact."""
        slots = self.slots(hash_strings(strings))
        is_match = pc.equal(self._keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, self._positions[slots], -1)
