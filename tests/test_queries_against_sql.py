"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from weirflow.plans.catalog import QUERIES

STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if STATEMENTS[name]])
def test_query_matches_reference_sql(
    spark, sample, awkward_snapshot, empty_snapshot, name
):
    def check_snapshot(snapshot_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, snapshot_dir), STATEMENTS[name], snapshot_dir
        )

    # Each check uses about one core, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(check_snapshot, sample)
        edge_case_future = pool.submit(check_snapshot, awkward_snapshot)
        empty_future = pool.submit(check_snapshot, empty_snapshot)
    sample_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not STATEMENTS[name]])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
