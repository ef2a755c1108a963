"""Helpers for comparing query results with each other, with expected rows and with DuckDB SQL."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "chain_transactions",
    "chain_blocks",
    "topic_records",
    "dead_letter_repairs",
    "transaction_export_lines",
    "block_export_lines",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"max_temp_directory_size": "1GB"}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(row)


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if not isinstance(result, list):
        result = [tuple(row.values()) for row in collect_dicts(result)]
    return sorted(result, key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, counting duplicates; floats to nine digits, the rest exactly."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    context.setJobGroup(job_group, "measured")
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    counts += [
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    ]
