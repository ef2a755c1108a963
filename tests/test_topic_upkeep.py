"""Tests for repair, repartitioning, schema drift and rollback. Malformed payloads are synthetic."""

import json
from collections import Counter
from contextlib import suppress
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_dicts, collect_sorted_rows, run_sql
from tests.rows import timestamp_at, block, make_df, make_record, make_transaction
from weirflow.analytics.drift import schema_drift
from weirflow.jobs.repartition import open_partition, repartition_topics
from weirflow.jobs.rollback import PrunableTable, StoredChain
from weirflow.plans import audits, publishing
from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, DATASETS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources.snapshot import Snapshot
from weirflow.streaming.runner import UNTIL_CAUGHT_UP

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


@pytest.mark.parametrize("snapshot", ["sample", "awkward_snapshot"])
def test_repartition_colocates_records_by_key_and_preserves_order(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    repartitioned_table = publishing.repartition_topics_by_key(
        spark, snapshot_dir
    ).toArrow()
    expected_sql = " UNION ALL ".join(
        f"""SELECT topic, partition_id, record_offset, hash, content, row_number() OVER (
            PARTITION BY hash ORDER BY broker_time, partition_id, record_offset)
        FROM {sql.valid_records(dataset)}"""
        for dataset in DATASETS
    )
    assert_same_rows(
        repartitioned_table.drop_columns(["new_partition", "new_offset"]),
        run_sql(expected_sql, snapshot_dir),
    )

    records_pdf = repartitioned_table.to_pandas().sort_values("new_offset")
    key_groups = records_pdf.groupby(["topic", "record_key"])
    assert (key_groups.new_partition.nunique() == 1).all() and set(
        records_pdf.new_partition
    ) == set(range(8))
    assert (records_pdf.version_no == key_groups.cumcount() + 1).all()
    assert (
        records_pdf.new_offset
        == records_pdf.groupby(["topic", "new_partition"]).cumcount()
    ).all()


def test_output_partition_can_be_read_independently(spark, tmp_path, awkward_snapshot):
    repartitioned_df = repartition_topics(
        Snapshot(spark, awkward_snapshot).broker(), str(tmp_path), 3
    )
    partition_df = open_partition(spark, str(tmp_path), BLOCKS.topic, 2).read(
        BLOCKS.topic
    )
    assert_same_rows(
        partition_df,
        repartitioned_df.where("topic = 'eth_blocks' AND partition_id = 2")[
            partition_df.columns
        ],
    )
    assert spark.read.parquet(str(tmp_path / "rejects")).count() > 0


def test_schema_drift_reports_raw_json_types_and_decoding_losses(spark):
    first_payload = r'{"gas": "7", "gas": 1, "nonce": 1, "nonce": "2", "s": [1], "input": 5, "": null}'
    second_payload = (
        '{"gas":1.5,"s":{"a":"\\"","a":2},"value":true,"input":"'
        + '\\"' * 50_000
        + '"}'
    )
    payloads = [first_payload, second_payload, "[]", "{", None]
    records_df = make_df(
        spark,
        [make_record(n, payload) for n, payload in enumerate(payloads)],
        RECORD_SCHEMA,
    )
    drift_df = schema_drift(records_df, TRANSACTIONS).drop("topic")
    first_time = timestamp_at(days=1)
    second_time = timestamp_at(days=1, seconds=1)
    assert_same_rows(
        drift_df.where("json_type != 'absent' OR field_name = 'hash'"),
        [
            ("", "null", False, 1, 0, first_time, first_time),
            ("gas", "number", True, 2, 1, first_time, second_time),
            ("hash", "absent", True, 2, 0, first_time, second_time),
            ("input", "number", True, 1, 0, first_time, first_time),
            ("input", "string", True, 1, 0, second_time, second_time),
            ("nonce", "string", True, 1, 1, first_time, first_time),
            ("s", "array", False, 1, 1, first_time, first_time),
            ("s", "object", False, 1, 1, second_time, second_time),
            ("value", "boolean", True, 1, 1, second_time, second_time),
        ],
    )


def test_schema_drift_on_sample_matches_python_reference(spark, sample):
    counts, losses = Counter(), Counter()
    for dataset in DATASETS:
        decoded_records = run_sql(
            f"FROM {sql.decoded_records(dataset)} WHERE body IS NOT NULL", sample
        )
        for row in collect_dicts(decoded_records):
            payload = json.loads(row["body"])
            for field in {*payload, *dataset.columns}:
                json_type = (
                    JSON_TYPES.get(type(payload[field]), "number")
                    if field in payload
                    else "absent"
                )
                is_dropped = field not in dataset.columns or row[field] is None
                counts[dataset.topic, field, json_type] += 1
                losses[dataset.topic, field, json_type] += (
                    payload.get(field) is not None and is_dropped
                )
    actual_df = audits.payload_schema_drift(spark, sample).drop(
        "declared", "first_seen", "last_seen"
    )
    assert_same_rows(actual_df, [(*key, counts[key], losses[key]) for key in counts])


def test_rollback_is_idempotent_and_archives_orphaned_rows(spark, tmp_path):
    orphaned_block = block(
        "lost",
        number=2,
        parent_hash="b1",
        timestamp=timestamp_at(days=1),
        total_difficulty=1,
    )
    blocks = [
        block("b1"),
        orphaned_block,
        orphaned_block,
        block("won", number=2, parent_hash="b1", total_difficulty=2),
    ]
    orphaned_tx = make_transaction(
        "undone", block_hash="lost", gas_price=2, block_timestamp=timestamp_at(days=2)
    )
    retained_txs = [
        make_transaction("a", gas_price=1),
        make_transaction("b", block_hash="LOST", gas_price=None),
    ]
    input_dfs = make_df(spark, blocks, BLOCKS.schema), make_df(
        spark, [orphaned_tx, orphaned_tx, *retained_txs]
    )
    for _ in range(2):
        chain = StoredChain(*input_dfs, str(tmp_path))
        chain.roll_back()
        assert collect_sorted_rows(chain.report()) == [
            (timestamp_at().date(), 2, 0, 2, 0, 21_000, 0),
            (timestamp_at(days=1).date(), 0, 1, 0, 0, 0, 0),
            (timestamp_at(days=2).date(), 0, 0, 0, 1, 0, 42_000),
        ]
    assert collect_dicts(chain.blocks.removed()) == [orphaned_block]
    assert collect_dicts(chain.transactions.removed()) == [orphaned_tx]


def test_removal_retry_after_crash_leaves_only_retained_rows_in_parquet(
    spark, tmp_path
):
    retained_row = make_transaction("kept")
    removed_row = make_transaction("gone")
    table = PrunableTable(make_df(spark, [retained_row, removed_row]), str(tmp_path))
    with patch.object(table, "kept", side_effect=OSError("crash")), suppress(OSError):
        table.remove(make_df(spark, [removed_row]))
    table.remove(make_df(spark, [removed_row]))
    assert collect_dicts(spark.read.parquet(*table.kept().inputFiles())) == [
        retained_row
    ]
    assert collect_dicts(table.removed()) == [removed_row]
