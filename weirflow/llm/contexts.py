"""Range-partition the tokens of encoded texts by context, shuffling them in packed blocks.

An n-gram holds the symbols preceding a token, nearest first, followed by the token's own symbol.
N-grams are stored as matrix columns. Each text is left-padded with the end symbol.

In sorted order, a context is followed by all longer contexts that have it as a suffix. A range of
contexts is therefore a branch of the suffix tree, and shares only the suffixes of its two bounds
with other ranges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, shiftright

from weirflow.llm import arrays
from weirflow.llm.spelling import END
from weirflow.llm.tasks import aggregate_batch_counts, map_arrow_batches
from weirflow.operators.ordered import CHUNK_BITS

PIECES_SCHEMA = "part int, piece binary"
PARTIAL_SUMS_SCHEMA = "chunk long, places binary, sums binary"

_PROBES_PER_RANGE = 64
_PARTS_PER_TASK = 4
_PASSES = 4


def extract_ngrams_at(
    symbols: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the n-grams at the given positions. `symbols` must contain complete texts."""
    ngrams = np.empty((depth + 1, len(positions)), np.int32)
    padded = np.pad(symbols, (depth, 0), constant_values=END)
    for lag in range(depth):
        ngrams[lag] = padded[depth - lag - 1 :][positions]
        if lag:
            ngrams[lag, ngrams[lag - 1] == END] = END
    ngrams[depth] = symbols[positions]
    return ngrams


@dataclass(frozen=True)
class Ranges:
    """A range partitioner for contexts over a vocabulary of `size` symbols.

    Each of the `bounds` starts a new range. They affect only performance, not results. A range has
    multiple `shares` if it starts with a skewed context that would fill that many ranges by itself.
    """

    size: int
    bounds: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, vocab_size: int, depth: int, tokens_per_range: int
    ) -> "Ranges":
        """Build ranges with roughly equal token counts by sampling, as a Spark sort does."""
        step = min(_PROBES_PER_RANGE, tokens_per_range)

        def sample_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                symbols, _ = arrays.from_binaries(batch["symbols"], np.int32)
                draws = np.random.default_rng(batch["row"][0].as_py()).random(
                    len(symbols)
                )
                ngrams = extract_ngrams_at(
                    symbols, np.flatnonzero(draws < step / tokens_per_range), depth
                )
                yield pa.record_batch(list(ngrams[:depth]), names)

        names = [f"back_{lag}" for lag in range(depth)]
        samples = map_arrow_batches(
            texts, sample_contexts, ", ".join(f"{name} int" for name in names)
        ).toArrow()
        contexts = np.array([column.to_numpy() for column in samples.columns], np.int32)
        quantiles = contexts[:, np.argsort(arrays.sort_keys(contexts))[step::step]]
        bounds, shares = arrays.sum_counts_by_column(
            quantiles, np.ones(quantiles.shape[1], np.int64)
        )
        return cls(vocab_size, bounds, np.append(1, shares))

    @property
    def depth(self) -> int:
        return len(self.bounds)

    @cached_property
    def shared(self) -> dict[tuple[int, ...], range]:
        """A mapping from each context that crosses a range boundary to the ranges it spans."""
        spans: dict[tuple[int, ...], range] = {}
        for i, bound in enumerate(self.bounds.T.tolist()):
            for context in (tuple(bound[:length]) for length in range(1, self.depth)):
                spans[context] = range(spans.get(context, [i])[0], i + 2)
        return spans

    def passes(self, spark: SparkSession) -> list[range]:
        """Group the ranges into a few passes. Running them sequentially reduces shuffle storage."""
        num_ranges = len(self.shares)
        num_passes = min(
            _PASSES, math.ceil(num_ranges / spark.sparkContext.defaultParallelism)
        )
        return [
            range(num_ranges * i // num_passes, num_ranges * (i + 1) // num_passes)
            for i in range(num_passes)
        ]

    def near(self, symbols: np.ndarray, partitions: range) -> np.ndarray:
        """Return the positions that may belong to `partitions`, based on the preceding symbol."""
        bounds = np.r_[END, self.bounds[0], self.size]
        previous = np.roll(symbols, 1)
        return np.flatnonzero(
            (previous >= bounds[partitions.start])
            & (previous <= bounds[partitions.stop])
        )

    def deal(
        self, ngrams: np.ndarray, partitions: range
    ) -> tuple[np.ndarray, pa.BinaryArray]:
        """Split sorted n-grams by range; return the non-empty `partitions` and a block for each."""
        contexts = np.rec.fromarrays(ngrams[: self.depth])
        offsets = np.r_[
            0, np.searchsorted(contexts, np.rec.fromarrays(self.bounds)), len(contexts)
        ]
        non_empty = [i for i in partitions if offsets[i] < offsets[i + 1]]
        blocks = [
            arrays.pack(ngrams[:, offsets[i] : offsets[i + 1]]) for i in non_empty
        ]
        return np.array(non_empty, np.int32), pa.array(blocks, pa.binary())

    def count_shared(self, texts: DataFrame) -> DataFrame:
        """Return (first, last, piece): each shared context's ranges and global n-gram counts."""
        vocab_size = self.size
        spans = list(self.shared.items())
        node_ids = {(): 0} | {
            context: node_id for node_id, context in enumerate(self.shared, 1)
        }
        edges = np.array(
            [node_ids[c[:-1]] * vocab_size + c[-1] for c in self.shared], np.int64
        )
        edges, children = np.sort(edges), np.argsort(edges) + 1

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                symbols, _ = arrays.from_binaries(batch["symbols"], np.int32)
                positions = np.flatnonzero(np.isin(np.roll(symbols, 1), self.bounds[0]))
                nodes = np.zeros(len(positions), np.int64)
                for lag in range(1, self.depth):
                    indices = arrays.find(
                        edges,
                        nodes * vocab_size + symbols.take(positions - lag, mode="wrap"),
                    )
                    positions = positions[indices >= 0]
                    nodes = children[indices[indices >= 0]]
                    counts = np.unique(
                        nodes * vocab_size + symbols[positions], return_counts=True
                    )
                    yield pa.record_batch(list(counts), ["cell", "n"])

        def pack_counts(counts: pa.Table) -> pa.Table:
            counts = counts.sort_by("cell")
            nodes, next_symbols = np.divmod(counts["cell"].to_numpy(), vocab_size)
            context, span = spans[nodes[0] - 1]
            block = arrays.pack(
                np.array(np.broadcast_arrays(*context, next_symbols, counts["n"]))
            )
            return pa.table({"first": [span[0]], "last": [span[-1]], "piece": [block]})

        counts = aggregate_batch_counts(
            texts.select("symbols"), count_ngrams, "cell long, n long"
        )
        keys = {"node": expr(f"cell div {vocab_size}"), "chunk": shiftright("cell", 16)}
        chunks = counts.withColumns(keys).groupBy(*keys)
        return chunks.applyInArrow(pack_counts, "first long, last long, piece binary")


def cogroup_by_partition(
    headers_df: DataFrame,
    blocks_df: DataFrame,
    num_partitions: int,
    function: Callable[
        [int, list[np.ndarray], Iterator[np.ndarray]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Cogroup two `PIECES_SCHEMA` DataFrames over `num_partitions` consecutive partition ids.

    `function` receives a partition id, a short list of its header matrices, and an iterator over
    its data blocks, concatenated into matrices of bounded size.
    """

    def unpack_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bool, list[np.ndarray]]]:
        for batch in batches:
            rows = zip(
                *(batch[name].to_pylist() for name in ("part", "is_head", "piece"))
            )
            for key, group in groupby(rows, lambda row: row[:2]):
                packed = [block for *_, block in group]
                for span in arrays.iter_batch_slices(
                    list(map(arrays.unpacked_size, packed)), 16 << 20
                ):
                    yield *key, list(map(arrays.unpack, packed[span]))

    def process_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, blocks in groupby(
            unpack_blocks(batches), lambda block: block[0]
        ):
            headers, data_blocks = [], iter(())
            for is_header, group in groupby(blocks, lambda block: block[1]):
                if not is_header:
                    data_blocks = (np.hstack(matrices) for *_, matrices in group)
                    break
                headers = [matrix for *_, matrices in group for matrix in matrices]
            yield from function(partition_id, headers, data_blocks)

    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_partitions,
        parallelism * math.ceil(num_partitions / parallelism / _PARTS_PER_TASK),
    )
    combined = headers_df.withColumn("is_head", lit(True)).union(
        blocks_df.select("*", lit(False))
    )
    shuffled = combined.repartitionById(num_tasks, col("part").cast("int") % num_tasks)
    return map_arrow_batches(
        shuffled.sortWithinPartitions("part", desc("is_head")),
        process_partitions,
        schema,
    )


def partial_sums(row_ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Sum values by row id and pack each chunk of ids into a `PARTIAL_SUMS_SCHEMA` record."""
    distinct, inverse = arrays.ranks(row_ids)
    chunks, local_indices = np.divmod(distinct, 1 << CHUNK_BITS)
    chunks, starts = np.unique(chunks, return_index=True)
    fields = local_indices.astype(np.uint16), np.bincount(inverse, values)
    packed = [
        arrays.to_binaries(field, np.append(starts, len(distinct))) for field in fields
    ]
    return pa.record_batch([chunks, *packed], ["chunk", "places", "sums"])


def sum_by_row(partial_sums_df: DataFrame) -> DataFrame:
    """Aggregate `PARTIAL_SUMS_SCHEMA` records into (row, total), omitting zero totals."""

    def sum_chunk(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CHUNK_BITS)
        for batch in batches:
            local_indices, _ = arrays.from_binaries(batch["places"], np.uint16)
            sums, _ = arrays.from_binaries(batch["sums"], np.float64)
            totals += np.bincount(local_indices, sums, len(totals))
        local_indices = np.flatnonzero(totals)
        chunk_start = key[0].as_py() << CHUNK_BITS
        yield pa.record_batch(
            {"row": chunk_start + local_indices, "total": totals[local_indices]}
        )

    return partial_sums_df.groupBy("chunk").applyInArrow(
        sum_chunk, "row long, total double"
    )
