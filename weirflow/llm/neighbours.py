"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

The buckets of each hash table are partitioned into shards. A query is routed once to every shard
that it probes and compared only with the rows in the probed buckets, and each shard returns its
top k. A skewed shard with too many rows or queries, e.g. from a dense cluster, is split into
blocks, so no task holds more than a block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from weirflow.llm.arrays import to_lists
from weirflow.llm.cross_polytope import CrossPolytopeHash
from weirflow.llm.frames import LookupTable
from weirflow.llm.reranking import rerank, normalize_embeddings
from weirflow.llm.tasks import arrow_batch_column, map_arrow_batches
from weirflow.operators.ranking import top_k_per_key
from weirflow.scratch import ScratchTable, materialize

BLOCK_ROWS = 1 << 14

_SHARD_KEYS = ["table", "shard"]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


class NeighbourIndex:
    """An LSH index over (vec_id, embedding) rows, with about `bucket_rows` rows per bucket.

    Rows are excluded from both the index and the queries if the id or vector is null, or if the
    vector is zero, contains a null or non-finite value, or does not have the most common dimension.
    Duplicate rows count once, and an id with several vectors is scored by its nearest one. Other
    columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 16,
        bucket_rows: int = 64,
        block_rows: int = BLOCK_ROWS,
        seed: int = 0,
    ):
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._dimension, num_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 1)
        bits_per_polytope = (self._dimension - 1).bit_length() + 1
        bits = max(bits_per_polytope, round(math.log2(num_vectors / bucket_rows)))
        self._hash = hasher = CrossPolytopeHash(self._dimension, bits, tables, seed)
        self._block_rows = block_rows
        self._shards = math.ceil(1.25 * num_vectors / block_rows)

        def compute_buckets(embeddings: pa.Array) -> pa.ListArray:
            unit_vectors = normalize_embeddings(embeddings)
            bucket_ids = np.column_stack(
                [hasher.buckets(unit_vectors, table) for table in range(tables)]
            )
            return to_lists(bucket_ids.ravel(), tables * np.arange(len(bucket_ids) + 1))

        buckets = arrow_batch_column(compute_buckets, "array<long>", "embedding").alias(
            "buckets"
        )
        self._rows = materialize(
            self._taking_part(vectors).select("*", buckets), "vector-index"
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each (vec_id, embedding) query.

        Returns (query_id, rank, vec_id, score). Scores are exact cosine similarities, ties go to
        the smaller id, and a query never matches its own id. Queries with fewer than `k` candidates
        in their buckets fall back to brute-force search. `probes` is the number of buckets probed
        per table, and defaults to the estimate from `probes_for`.
        """
        queries = materialize(self._taking_part(queries), "queries")
        probes = probes or self.probes_for(queries, k)
        neighbours = materialize(
            self._nearest(self._rows, queries, k, self._hash, probes), "neighbours"
        )
        complete_ids = neighbours.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = ScratchTable(
            queries.join(complete_ids, "vec_id", "anti"), "queries", n=count("*")
        )
        if not fallback_queries.measured["n"]:
            return neighbours
        complete_results = neighbours.join(
            complete_ids.toDF("query_id"), "query_id", "semi"
        )
        return complete_results.unionByName(
            self.search_exactly(fallback_queries.rows, k)
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force `search`, comparing every query with every row, block by block."""
        index_rows = self._rows.withColumn("buckets", array(lit(0).cast("long")))
        single_bucket_hasher = CrossPolytopeHash(self._dimension, bits=0, tables=1)
        return self._nearest(
            index_rows, self._taking_part(queries), k, single_bucket_hasher, probes=1
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 200
    ) -> int:
        """Return the minimum number of probes that reaches `recall` against brute-force search.

        Recall is measured on up to `sample_size` queries.
        """
        shuffled = self._taking_part(queries).orderBy(xxhash64("vec_id", "embedding"))
        sampled_queries = materialize(shuffled.limit(sample_size), "sample-queries")
        pairs = (
            self.search_exactly(sampled_queries, k)
            .join(sampled_queries.toDF("query_id", "query"), "query_id")
            .hint("broadcast")
            .join(self._rows, "vec_id")
            .select("query", "embedding")
            .toArrow()
        )
        if not len(pairs):
            return 1
        query_vectors = normalize_embeddings(pairs["query"])
        target_vectors = normalize_embeddings(pairs["embedding"])
        required_hits = min(len(pairs), math.ceil(recall * (len(pairs) + 1)))
        min_probes = np.full(len(pairs), np.inf)
        num_probes = 1
        while np.isfinite(min_probes).sum() < required_hits:
            num_probes *= 8
            for table in range(self._hash.tables):
                target_buckets = self._hash.buckets(target_vectors, table)[:, None]
                pair_idx, probe_idx = np.nonzero(
                    self._hash.probes(query_vectors, table, num_probes)
                    == target_buckets
                )
                min_probes[pair_idx] = np.minimum(min_probes[pair_idx], probe_idx + 1)
        return int(np.sort(min_probes)[required_hits - 1])

    def _taking_part(self, vectors: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(vectors)
            .filter(size("embedding") == self._dimension)
            .distinct()
        )

    def _nearest(
        self,
        index_rows: DataFrame,
        queries: DataFrame,
        k: int,
        hasher: CrossPolytopeHash,
        probes: int,
    ) -> DataFrame:
        # Ties go to smaller ids, so among identical vectors only the first k + 1 can be in a result.
        entries = (
            top_k_per_key(index_rows, ["embedding"], ["vec_id"], k + 1)
            .select(
                "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
            )
            .withColumn("shard", col("bucket") % self._shards)
        )
        routed_queries = materialize(
            _route_queries_to_shards(queries, hasher, probes, self._shards), "probes"
        )
        num_blocks = ceil(count("*") / self._block_rows)
        row_block_counts = entries.groupBy(*_SHARD_KEYS).agg(
            num_blocks.alias("row_blocks")
        )
        query_block_counts = routed_queries.groupBy(*_SHARD_KEYS).agg(
            num_blocks.alias("query_blocks")
        )
        block_counts = LookupTable(
            row_block_counts.join(query_block_counts, _SHARD_KEYS), "shards"
        )

        def group_by_block(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> GroupedData:
            return (
                block_counts.join(df, _SHARD_KEYS, "vec_id")
                .withColumn(
                    salt_column, pmod(xxhash64("vec_id", "embedding"), col(salt_column))
                )
                .withColumn(
                    replica_column, explode(sequence(lit(0), col(replica_column) - 1))
                )
                .groupBy(*_SHARD_KEYS, "row_blocks", "query_blocks")
            )

        candidates = (
            group_by_block(routed_queries, "query_blocks", "row_blocks")
            .cogroup(group_by_block(entries, "row_blocks", "query_blocks"))
            .applyInArrow(
                lambda query_block, index_block: rerank(query_block, index_block, k),
                "query_id long, vec_id long, score double",
            )
        )
        pairs = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k = top_k_per_key(pairs, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
        )


def _route_queries_to_shards(
    queries: DataFrame, hasher: CrossPolytopeHash, probes: int, num_shards: int
) -> DataFrame:
    """Return one row per query and probed shard, with the `buckets` to probe in that shard."""

    def route_block(block: pa.RecordBatch, table: int) -> pa.RecordBatch:
        buckets = hasher.probes(normalize_embeddings(block["embedding"]), table, probes)
        route_keys = (
            np.arange(len(block))[:, None] * num_shards + buckets % num_shards
        ).ravel()
        order = np.argsort(route_keys, kind="stable")
        unique_keys, starts = np.unique(route_keys[order], return_index=True)
        bucket_lists = to_lists(buckets.ravel()[order], np.append(starts, len(order)))
        return (
            block.take(unique_keys // num_shards)
            .append_column(
                "table", pa.array(np.full(len(unique_keys), table, np.int32))
            )
            .append_column("shard", pa.array(unique_keys % num_shards))
            .append_column("buckets", bucket_lists)
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 4 * BLOCK_ROWS // probes)
        for batch in batches:
            for offset in range(0, len(batch), step):
                yield from (
                    route_block(batch.slice(offset, step), table)
                    for table in range(hasher.tables)
                )

    embedding_type = queries.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, table int, shard long, buckets array<long>"
    return map_arrow_batches(queries, route_batches, schema)
