"""Test the sorting and counting helpers against simple reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from weirflow.llm import arrays


@pytest.mark.parametrize("count", [0, 1, 1000])
@pytest.mark.parametrize("bits", [3, 53, 54, 63])
def test_ranks_match_numpy_with_and_without_index_packing(count, bits):
    random = np.random.default_rng(bits)
    keys = random.choice(random.integers(1 << bits, size=300), count)
    for actual, expected in zip(
        arrays.ranks(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_counts_and_sorts_columns_too_wide_for_a_packed_key():
    matrix = np.random.default_rng(1).choice(np.int32([0, 5, 2**31 - 1]), (4, 500))
    columns, counts = arrays.sum_counts_by_column(matrix, np.ones(500, np.int32))
    expected = sorted(Counter(map(tuple, matrix.T)).items())
    assert list(zip(map(tuple, columns.T), counts)) == expected


@pytest.mark.parametrize("capacity, rows", [(1, 20), (1 << 20, 11)])
def test_merges_counts_up_to_capacity(capacity, rows):
    batches = (pa.record_batch({"word": ["", f"w{i}"], "n": [3, 1]}) for i in range(10))
    merged = pa.Table.from_batches(arrays.merge_counts(batches, capacity)).to_pylist()
    totals = sum((Counter({row["word"]: row["n"]}) for row in merged), Counter())
    assert totals == {"": 30} | {f"w{i}": 1 for i in range(10)}
    assert len(merged) == rows
