"""Test that maintenance jobs are idempotent and resume after a failure without double counting."""

from random import Random
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.rows import (
    ETHER,
    timestamp_at,
    block,
    make_df,
    make_record,
    make_transaction,
)
from tests.stages import stages_of
from weirflow.jobs.archive import archive_transactions
from weirflow.jobs.daily_cost import DailyCostTable
from weirflow.jobs.merge import insert_missing, upsert_records
from weirflow.schemas import BLOCKS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources.tables import KeyedTable, Table
from weirflow.sources.topics import FolderBroker

FEE = 0.00105


def test_upsert_keeps_latest_valid_version_and_is_idempotent(spark, tmp_path):
    history_df = make_df(
        spark,
        [
            make_transaction(tx_hash)
            for tx_hash in ("same", "changed", "changed", "kept")
        ],
    )
    versions = [
        make_transaction("changed", value=5),
        make_transaction("changed", value=None),
        make_transaction("changed", nonce=None),
        make_transaction("same"),
        make_transaction("new"),
    ]
    records_df = make_df(
        spark, [make_record(n, row) for n, row in enumerate(versions)], RECORD_SCHEMA
    )
    for _ in range(2):
        merged_df = upsert_records(
            history_df, records_df, TRANSACTIONS, str(tmp_path)
        ).read()
        assert collect_sorted_rows(
            merged_df.select("hash", "value", "merge_action")
        ) == [
            ("changed", None, "updated"),
            ("kept", ETHER, "unchanged"),
            ("new", ETHER, "inserted"),
            ("same", ETHER, "unchanged"),
        ]


def test_upsert_detects_value_moved_to_adjacent_column(spark, tmp_path):
    history_df = make_df(spark, [make_transaction("t", gas=7, gas_price=None)])
    records_df = make_df(
        spark,
        [make_record(0, make_transaction("t", gas=None, gas_price=7))],
        RECORD_SCHEMA,
    )
    merged_df = upsert_records(
        history_df, records_df, TRANSACTIONS, str(tmp_path)
    ).read()
    assert collect_sorted_rows(merged_df.select("gas_price", "merge_action")) == [
        (7, "updated")
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_upsert_and_read_do_not_shuffle_stored_call_data(
    spark, tmp_path, broadcast_keys
):
    session = spark.newSession()
    rng = Random(5)
    call_data_bytes = 10_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = [
        make_transaction(f"t{n}", input=rng.randbytes(call_data_bytes).hex())
        for n in range(100)
    ]
    updated_row = history[1] | {"block_timestamp": timestamp_at(microseconds=1)}

    def run_upsert(*versions):
        records_df = make_df(
            session,
            [make_record(n, row) for n, row in enumerate(versions)],
            RECORD_SCHEMA,
        )
        table = upsert_records(
            make_df(session, history), records_df, TRANSACTIONS, str(tmp_path)
        )
        return sorted(
            (row["hash"], row["merge_action"]) for row in collect_dicts(table.read())
        )

    baseline_actions = dict(run_upsert())
    with patch("weirflow.jobs.merge.BROADCAST_KEYS", broadcast_keys), stages_of(
        spark
    ) as stages:
        first_actions = run_upsert(history[0], updated_row, make_transaction("new"))
    assert first_actions == sorted(
        (baseline_actions | {"t1": "updated", "new": "inserted"}).items()
    )
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < len(history) * call_data_bytes / 2
    )
    second_actions = run_upsert(make_transaction("new", value=1))
    assert second_actions == sorted(
        (baseline_actions | {"t1": "updated", "new": "updated"}).items()
    )


def test_backfill_never_overwrites_and_is_idempotent(spark, tmp_path):
    history_df = make_df(spark, [block("old")], BLOCKS.schema)
    export_rows = [
        block("old", size=1),
        block("new", size=2),
        block("new", miner="m"),
        block(None),
    ]
    export_df = make_df(spark, export_rows, BLOCKS.schema)
    for _ in range(2):
        table = insert_missing(history_df, export_df, BLOCKS, str(tmp_path))
        stored_rows = collect_sorted_rows(
            table.read().select("hash", "size", "miner", "origin")
        )
        assert stored_rows == [("new", 2, "m", "export"), ("old", None, None, "stored")]

    assert table.read_commits([next(table.commits())]).count() == 0
    rejects = collect_dicts(Table(spark, str(tmp_path / "rejects")).read())
    assert {row["missing_columns"] for row in rejects} == {"hash"}


def test_archive_deduplicates_hash_across_dates(spark, tmp_path):
    unique_rows = [make_transaction(f"t{number}") for number in range(90)]
    duplicates = [
        make_transaction("a"),
        make_transaction("a", value=None, block_timestamp=timestamp_at(days=1)),
    ]
    archive_df = archive_transactions(
        make_df(spark, unique_rows + duplicates), str(tmp_path)
    ).read()
    result_df = archive_df.filter("hash = 'a'").select("value", "block_date")
    assert collect_sorted_rows(result_df) == [(ETHER, timestamp_at(days=1).date())]


def test_follow_reads_topic_incrementally_and_keeps_latest_version(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    table = DailyCostTable(
        make_df(spark, [make_transaction("a")]), str(tmp_path / "cost")
    )
    batch_sizes = []
    original_refresh = table.refresh
    table.refresh = lambda records: (
        batch_sizes.append(records.count()),
        original_refresh(records),
    )
    for offset, day in ((1, 0), (5, 1), (7, 2), (3, 3)):
        version = make_transaction(
            "b", value=day * ETHER, block_timestamp=timestamp_at(days=day)
        )
        broker.mirror(make_df(spark, [make_record(offset, version)], RECORD_SCHEMA))
        table.follow(broker)
    assert batch_sizes == [1] * 4
    assert_same_rows(
        table.read(),
        [
            (timestamp_at(), 1, FEE, 1.0, False),
            (timestamp_at(days=2), 1, FEE, 2.0, True),
        ],
    )


def test_cost_refresh_rewrites_only_affected_days_and_recovers_from_crash(
    spark, tmp_path
):
    history_df = make_df(
        spark,
        [
            make_transaction("a"),
            make_transaction("b", block_timestamp=timestamp_at(days=1)),
        ],
    )
    incoming = [
        make_transaction("a", value=0),
        make_transaction("c", value=0, block_timestamp=timestamp_at(days=1)),
    ]
    records_df = make_df(
        spark, [make_record(n, row) for n, row in enumerate(incoming)], RECORD_SCHEMA
    )

    table = DailyCostTable(history_df, str(tmp_path))
    with patch.object(KeyedTable, "write", side_effect=OSError("crash")), pytest.raises(
        OSError
    ):
        table.refresh(records_df)
    for _ in range(2):
        table = DailyCostTable(history_df, str(tmp_path))
        table.refresh(records_df)
        expected = [
            (timestamp_at(), 1, FEE, 1.0, False),
            (timestamp_at(days=1), 2, FEE, 0.5, True),
        ]
        assert_same_rows(table.read(), expected)

    version_counts_df = (
        Table(spark, str(tmp_path / "days")).read().groupBy("bucket_start").count()
    )
    assert collect_sorted_rows(version_counts_df) == [
        (timestamp_at(), 1),
        (timestamp_at(days=1), 2),
    ]


def test_cost_refresh_counts_transaction_added_to_history_late(spark, tmp_path):
    DailyCostTable(make_df(spark, [make_transaction("a")]), str(tmp_path))
    table = DailyCostTable(
        make_df(spark, [make_transaction("a"), make_transaction("b")]), str(tmp_path)
    )
    table.refresh(
        make_df(spark, [make_record(0, make_transaction("b"))], RECORD_SCHEMA)
    )
    assert_same_rows(table.read(), [(timestamp_at(), 2, FEE, 1.0, True)])
