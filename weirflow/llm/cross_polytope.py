"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_ROUNDS = 3
_SCORES_PER_BATCH = 1 << 22


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d)."""
    dim, count = matrix.shape
    result, buffer = np.ascontiguousarray(matrix * dim**-0.5), np.empty(
        (dim, count), "f4"
    )
    for level in range(dim.bit_length() - 1):
        pairs, sums = (
            a.reshape(dim >> level + 1, 2, count << level) for a in (result, buffer)
        )
        np.add(pairs[:, 0], pairs[:, 1], out=sums[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=sums[:, 1])
        result, buffer = buffer, result
    return result


class CrossPolytopeHash:
    """Hash unit vectors into 2^bits buckets in each of `tables` independent hash tables.

    Each polytope rotates a vector with three rounds of random sign flips and a Hadamard transform,
    then selects the nearest signed axis. A bucket id concatenates the axis indices from as many
    polytopes as `bits` requires, the last of which may use only some axes. With zero bits there is
    a single bucket, and search is exact.
    """

    def __init__(self, dimension: int, bits: int, tables: int, seed: int = 0):
        self.bits, self.tables = bits, tables
        self._width = 1 << (dimension - 1).bit_length()
        full_polytopes, extra_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * full_polytopes + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        shape = (tables, len(self._axes), _ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.array([-1, 1], "f4"), shape)

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield, per polytope, the cosine similarity of each vector to each signed axis."""
        padded = np.zeros((self._width, len(unit_vectors)), "f4")
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        for num_axes, rounds in zip(self._axes, self._signs[table]):
            rotated = padded
            for signs in rounds:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate((rotated[:num_axes], -rotated[:num_axes])).T

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        buckets = np.zeros(len(unit_vectors), np.int64)
        for similarities in self._nearness(unit_vectors, table):
            buckets = buckets * similarities.shape[1] + similarities.argmax(axis=1)
        return buckets

    def probes(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return each vector's top `num_probes` buckets by score, starting with its own bucket."""
        batch_size = max(1, _SCORES_PER_BATCH // (num_probes * 2 * self._width))
        batches = (
            unit_vectors[i : i + batch_size]
            for i in range(0, len(unit_vectors), batch_size)
        )
        return np.concatenate(
            [self._probe_block(batch, table, num_probes) for batch in batches]
        )

    def _probe_block(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        buckets, scores = np.zeros((len(unit_vectors), 1), np.int64), np.zeros(
            (len(unit_vectors), 1), "f4"
        )
        for similarities in self._nearness(unit_vectors, table):
            axes = np.argsort(-similarities, axis=1, kind="stable")
            # Prune pairs: the i-th best prefix with the j-th best axis ranks below i*j - 1 others.
            ranks = [np.arange(1, arr.shape[1] + 1) for arr in (buckets, axes)]
            prefix, axis = np.nonzero(np.outer(*ranks) <= num_probes)
            scores = scores[:, prefix] + np.take_along_axis(
                similarities, axes[:, axis], 1
            )
            buckets = buckets[:, prefix] * similarities.shape[1] + axes[:, axis]
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            buckets, scores = (
                np.take_along_axis(arr, top_indices, 1) for arr in (buckets, scores)
            )
        return buckets
