from datetime import date
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when, xxhash64

from tests.compare import collect_sorted_rows
from weirflow import scratch
from weirflow.sources import files
from weirflow.sources.tables import DatePartitionedTable, KeyedTable, Table


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, version long")


def test_labelled_writes_are_idempotent(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    for label in ("load-1", "load-1", "1", "load-11", None, None):
        table.write(pairs(("a", 1)), label)
    assert table.read().count() == 5


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    failing_expr = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(PySparkException, match="disk full"):
        table.write(spark.range(100).select(failing_expr.alias("id")), "load")
    assert table.read().count() == 0

    table.write(spark.range(100), "load")
    assert table.read().count() == 100


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


@pytest.mark.parametrize("version, winner", [((), 2), (("version",), 9)])
def test_upsert_keeps_last_write_or_highest_version(
    spark, tmp_path, pairs, version, winner
):
    table = KeyedTable(spark, str(tmp_path), ["key"], version=version)
    for batch_df in (
        pairs(("a", 9), ("b", 1)),
        pairs(("a", 5), ("c", 1)),
        pairs(("a", 2)),
    ):
        table.write(batch_df)
    assert collect_sorted_rows(table.read()) == [("a", winner), ("b", 1), ("c", 1)]


def test_compaction_preserves_rows_and_commit_labels(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id in [0, 1, 2, 3, 4, 0]:
        table.write(
            pairs(("all", batch_id), (f"k{batch_id}", batch_id)), f"load-{batch_id}"
        )

    assert collect_sorted_rows(table.read()) == [
        ("all", 4),
        *((f"k{n}", n) for n in range(5)),
    ]
    assert not any("load-0" in path for path in table.read().inputFiles())


def test_compaction_merges_small_commits_without_rewriting_bulk_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.write(spark.range(20_000).withColumn("n", xxhash64("id")), "bulk")
    for batch_id in range(5):
        table.write(
            spark.range(batch_id, 5, numPartitions=1).selectExpr(
                "id", f"{batch_id}L AS n"
            )
        )

    assert collect_sorted_rows(table.read().filter("id < 5")) == [
        (n, n) for n in range(5)
    ]
    active_labels = {
        path.split("/")[-2].split("-")[1] for path in table.read().inputFiles()
    }
    assert len(active_labels) == 3 and {"bulk", "merged"} < active_labels


def test_write_does_not_list_previous_commits(spark, tmp_path, pairs):
    KeyedTable(spark, str(tmp_path), ["key"]).write(pairs(("a", 1)), "first")
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with patch.object(Table, "commits", side_effect=AssertionError):
        for label, version in (("second", 2), ("first", 3)):
            table.write(pairs(("a", version)), label)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_write_overwrites_only_affected_date_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    first_date = date(2022, 4, 1)
    second_date = date(2022, 4, 2)
    for rows in (
        [(1, first_date), (2, second_date), (3, second_date)],
        [(4, second_date)],
    ):
        table.write(spark.createDataFrame(rows, "n long, block_date date"))

    assert collect_sorted_rows(table.read()) == [(1, first_date), (4, second_date)]
    assert collect_sorted_rows(table.read(second_date)) == [(4, second_date)]


def test_scratch_table_writes_to_checkpoint_dir_and_collects_metrics(spark):
    table = scratch.ScratchTable(spark.range(5), "numbers", total=F.sum("id"))
    assert table.measured == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in table.rows.inputFiles()
    )


def test_scratch_context_deletes_intermediate_tables_on_exit(spark):
    existing_df = scratch.materialize(spark.range(3), "before")
    with scratch.keeping_last_table():
        intermediate_df = scratch.materialize(existing_df, "step")
        result_df = scratch.materialize(intermediate_df, "result")
    files_exist = [
        files.is_file(spark, df.inputFiles()[0])
        for df in (existing_df, intermediate_df, result_df)
    ]
    assert files_exist == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(mock_spark, "anything")
