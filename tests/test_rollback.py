"""Tests for rollback I/O and edge-case rows. All rows are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.rows import timestamp_at, block, make_df, make_transaction
from tests.stages import stages_of
from weirflow.jobs.rollback import PrunableTable, StoredChain
from weirflow.schemas import BLOCKS
from weirflow.session import default_settings
from weirflow.sources.tables import Table

FORKED_BLOCKS = [
    block("b1"),
    block("lost", number=2, parent_hash="b1", total_difficulty=1),
    block("won", number=2, parent_hash="b1", total_difficulty=2),
]


def test_rollback_scans_transactions_once_without_shuffling_them(spark, tmp_path):
    row_count = 60_000
    column_overrides = {
        "hash": col("id").cast("string"),
        "block_hash": when(col("id") % 50 == 0, "lost").otherwise("won"),
    }
    transactions_df = (
        spark.range(row_count)
        .crossJoin(make_df(spark, [make_transaction("t")]))
        .withColumns(column_overrides)
    )
    chain = StoredChain(
        make_df(spark, FORKED_BLOCKS, BLOCKS.schema),
        transactions_df.drop("id"),
        str(tmp_path),
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stages_of(spark) as stages:
            chain.roll_back()
    assert collect_sorted_rows(chain.report().select("kept_tx", "removed_tx")) == [
        (58_800, 1_200)
    ]
    assert row_count <= sum(stage.inputRecords() for stage in stages) < 1.5 * row_count
    assert sum(stage.shuffleWriteRecords() for stage in stages) < row_count / 100


def test_rollback_handles_null_keys_and_duplicate_hashes(spark, tmp_path):
    rows = [
        make_transaction(None, block_hash="lost", gas_price=1),
        make_transaction("no block", block_hash=None, gas_price=2),
        make_transaction("twice", block_hash="lost", gas_price=None),
        make_transaction("twice", block_hash="lost", gas_price=4),
    ]
    blocks_df = make_df(
        spark, [*FORKED_BLOCKS, *FORKED_BLOCKS, block(None, number=0)], BLOCKS.schema
    )
    chain = StoredChain(blocks_df, make_df(spark, rows), str(tmp_path))
    chain.roll_back()
    assert collect_sorted_rows(chain.report()) == [
        (timestamp_at().date(), 3, 1, 2, 2, 63_000, 105_000)
    ]


def test_removals_accumulate_until_table_is_empty(spark, tmp_path):
    rows = [make_transaction("a"), make_transaction("b")]
    table = PrunableTable(make_df(spark, rows), str(tmp_path))
    for rows_to_remove in ([], rows[:1] * 2, rows[:1], rows, rows):
        table.remove(make_df(spark, rows_to_remove))
    assert collect_sorted_rows(table.kept()) == []
    assert_same_rows(table.removed(), make_df(spark, rows))


def test_removal_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    retained_row = make_transaction("kept")
    removed_row = make_transaction("gone")
    table = PrunableTable(make_df(spark, [retained_row, removed_row]), str(tmp_path))
    with patch.object(
        Table, "take_numbers", side_effect=OSError("crash")
    ), pytest.raises(OSError):
        table.remove(make_df(spark, [removed_row]))
    assert (table.kept().count(), table.removed().count()) == (2, 0)
    table.remove(make_df(spark, [removed_row]))
    assert (collect_dicts(table.kept()), collect_dicts(table.removed())) == (
        [retained_row],
        [removed_row],
    )
