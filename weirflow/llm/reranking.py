"""Exact cosine reranking of a block of queries against the vectors in their probed buckets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.arrays import from_lists, offsets_to_row_indices

NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_QUERY_BATCH_SIZE = 128
_ROUNDING_TOLERANCE = 1e-12


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return equal-length vectors as the L2-normalized rows of a float64 matrix."""
    vectors = np.array(pc.list_flatten(embeddings), float).reshape(len(embeddings), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top `k` rows (vec_id, embedding, bucket) per query (vec_id, embedding, buckets).

    A matrix product selects the candidates. Its rounding error depends on the block shape, so the
    candidates are rescored pairwise to give each pair the same score in every block.
    """
    if not len(queries) or not len(rows):
        return NEIGHBOURS_SCHEMA.empty_table()
    rows = rows.sort_by("bucket")
    query_vectors = normalize_embeddings(queries["embedding"])
    row_vectors = normalize_embeddings(rows["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    probe_buckets, offsets = from_lists(queries["buckets"].combine_chunks())
    order = np.argsort(probe_buckets, kind="stable")
    probe_buckets, probe_query_idx = (
        probe_buckets[order],
        offsets_to_row_indices(offsets)[order],
    )
    buckets, bucket_starts, bucket_sizes = np.unique(
        rows["bucket"], return_index=True, return_counts=True
    )
    probe_bounds = (
        np.searchsorted(probe_buckets, buckets, side) for side in ("left", "right")
    )

    # Keep extra candidates to allow for self-matches and duplicate ids.
    num_candidates = k + 1 + len(row_ids) - len(np.unique(row_ids))
    cutoffs = np.full(len(queries), -np.inf)
    candidates = []
    for bucket_start, bucket_size, start, stop in zip(
        bucket_starts, bucket_sizes, *probe_bounds
    ):
        for batch_start in range(start, stop, _QUERY_BATCH_SIZE):
            batch = probe_query_idx[
                batch_start : min(batch_start + _QUERY_BATCH_SIZE, stop)
            ]
            cosines = (
                query_vectors[batch]
                @ row_vectors[bucket_start : bucket_start + bucket_size].T
            )
            if bucket_size >= num_candidates:
                cutoffs[batch] = np.maximum(
                    cutoffs[batch],
                    np.partition(cosines, -num_candidates)[:, -num_candidates],
                )
            query_idx, row_idx = np.nonzero(
                cosines >= cutoffs[batch, None] - _ROUNDING_TOLERANCE
            )
            query_idx = batch[query_idx]
            row_idx = bucket_start + row_idx
            scores = (query_vectors[query_idx] * row_vectors[row_idx]).sum(axis=1)
            candidates.append((query_ids[query_idx], row_ids[row_idx], scores))
    if not candidates:
        return NEIGHBOURS_SCHEMA.empty_table()

    pairs = pa.table(
        [np.concatenate(column) for column in zip(*candidates)], NEIGHBOURS_SCHEMA
    ).to_pandas()
    top_k = (
        pairs[pairs["query_id"] != pairs["vec_id"]]
        .sort_values(["score", "vec_id"], ascending=[False, True])
        .drop_duplicates(["query_id", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.Table.from_pandas(top_k, NEIGHBOURS_SCHEMA, preserve_index=False)
