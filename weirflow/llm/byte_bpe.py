"""Byte-level BPE encoding and decoding from a rank file.

Texts are split into pre-tokens by a regex, and each batch's distinct pre-tokens are encoded in two
stages. A minimal perfect hash looks up exact vocabulary matches. The rest are merged from their
bytes using a heap. No shuffle is needed, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from weirflow.llm.arrays import (
    ArrowLruCache,
    Words,
    from_binaries,
    from_lists,
    to_binaries,
    to_lists,
)
from weirflow.llm.perfect_hash import PerfectHash
from weirflow.llm.tasks import arrow_batch_column

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank: O(n log n).

    Parts form a doubly linked list over byte positions. A heap entry (rank, start, middle, end)
    becomes stale once either of its parts has been merged, and is skipped when popped.
    """
    size, get_rank = len(pretoken), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], start, end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _Vocabulary:
    """The lookup tables a task needs to encode and decode a batch."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.fromiter(ranks.values(), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @cached_property
    def _merged(self) -> ArrowLruCache:
        def merge_batch(pretokens: pa.Array) -> pa.ListArray:
            raw = pretokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
            return pa.array(
                (merge_bytes(pretoken, self._ranks) for pretoken in raw),
                pa.list_(pa.int32()),
            )

        return ArrowLruCache(merge_batch)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = (self._pattern.findall(text or "") for text in texts.to_pylist())
        lists = [pa.array([pretokens], pa.list_(pa.string())) for pretokens in matches]
        pretokens = Words.of(pa.concat_arrays(lists))

        indices = self._whole.find(pretokens.distinct.cast(pa.binary()))
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        hit_ids = to_lists(self._ids[indices[hits]], np.arange(len(hits) + 1))
        encoded = pa.concat_arrays(
            [hit_ids, self._merged(pretokens.distinct.take(misses))]
        )
        return to_lists(
            *pretokens.spell(encoded.take(np.argsort(np.concatenate((hits, misses)))))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = from_lists(id_lists)
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        data, byte_offsets = from_binaries(tokens, np.uint8)
        return to_binaries(data, byte_offsets[offsets])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


class ByteBpe:
    """Column functions for one vocabulary. They apply per row, so duplicate rows are preserved."""

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], pattern=SPLIT_PATTERN
    ):
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text without truncation or special tokens. Null or empty text yields no ids."""
        vocab_bc = self._vocabulary
        return arrow_batch_column(
            lambda texts: vocab_bc.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields empty bytes, and an unknown id fails the job."""
        vocab_bc = self._vocabulary
        return arrow_batch_column(
            lambda id_lists: vocab_bc.value.decode(id_lists), "binary", ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Run `encode` then `decode` in a single Python UDF and return an (ids, decoded) struct."""
        vocab_bc = self._vocabulary
        schema = "struct<ids: array<int>, decoded: binary>"
        return arrow_batch_column(
            lambda texts: vocab_bc.value.round_trip(texts), schema, text
        )
