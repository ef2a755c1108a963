"""Test that live views converge to the same result regardless of arrival order, batching and crashes.

The edge-case snapshot is shuffled and delivered in three batches. The view is restarted for
each, and the last restart replays a micro-batch that had already been written.
"""

from pathlib import Path
from random import Random

import pytest

from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.crashes import uncommit_last_batch
from tests.rows import (
    append_parquet_file,
    timestamp_at,
    block,
    make_record,
    make_transaction,
    write_snapshot,
)
from weirflow.plans import dashboards, decoding, live
from weirflow.schemas import BLOCKS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources.records import decode_valid
from weirflow.sources.snapshot import Snapshot
from weirflow.sources.topics import FolderBroker
from weirflow.streaming import views
from weirflow.streaming.ingest import stream_valid_rows
from weirflow.streaming.runner import UNTIL_CAUGHT_UP
from weirflow.streaming.topic_views import TOPIC_VIEWS


def topic_view_factory(name: str):
    return lambda arrived, whole: TOPIC_VIEWS[name](arrived.broker())


def table_view_factory(build_view, *datasets):
    return lambda arrived, whole: build_view(
        *map(arrived.stream, (TRANSACTIONS, *datasets))
    )


def new_senders(arrived: Snapshot, whole: Snapshot):
    known_addresses = views.get_known_addresses(whole.transactions())
    return views.new_senders(
        stream_valid_rows(arrived.broker(), TRANSACTIONS), known_addresses
    )


# Each case pairs a view factory, which takes the data delivered so far and the full snapshot,
# with the SQL for the expected final result.
CASES = {
    "cost": (topic_view_factory("cost"), dashboards.LIVE_TRANSACTION_COST_SQL),
    "block metrics": (
        topic_view_factory("block-metrics"),
        dashboards.LIVE_BLOCK_METRICS_SQL,
    ),
    "dead letters": (
        topic_view_factory("dead-letters"),
        decoding.TOPIC_DEAD_LETTERS_SQL,
    ),
    "newest blocks": (
        topic_view_factory("newest-blocks"),
        live.STREAM_UPSERT_BLOCKS_SQL,
    ),
    "completeness": (
        topic_view_factory("block-completeness"),
        live.LIVE_BLOCK_COMPLETENESS_SQL,
    ),
    "first copies": (
        table_view_factory(views.first_copies),
        live.STREAM_DEDUP_TRANSACTIONS_SQL,
    ),
    "join": (
        table_view_factory(views.with_block_details, BLOCKS),
        live.STREAM_JOIN_TRANSACTIONS_BLOCKS_SQL,
    ),
    "gas price": (
        table_view_factory(views.sliding_gas_price),
        live.LIVE_SLIDING_GAS_PRICE_SQL,
    ),
    "sessions": (
        table_view_factory(views.sender_sessions),
        live.LIVE_SENDER_SESSIONS_SQL,
    ),
    "totals": (table_view_factory(views.sender_totals), live.LIVE_SENDER_TOTALS_SQL),
    "new senders": (new_senders, live.LIVE_NEW_SENDERS_SQL),
}


@pytest.mark.parametrize("build, statement", CASES.values(), ids=CASES)
def test_result_is_independent_of_order_batching_and_crashes(
    spark, tmp_path, build, statement
):
    tables, rng = awkward.tables(seed=11), Random(11)
    full_snapshot_dir = write_snapshot(tmp_path / "whole", **tables)
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

    for batch_index in range(3):
        batch = {name: rows[batch_index::3] for name, rows in shuffled.items()}
        source_dir = write_snapshot(tmp_path / "arrived", **batch)
        view = build(Snapshot(spark, source_dir), Snapshot(spark, full_snapshot_dir))
        result_df = view.catch_up(str(tmp_path / "view"))
        if batch_index == 1:
            uncommit_last_batch(tmp_path / "view/checkpoint")
    assert_matches_sql(
        result_df.drop("broker_time", "record_key", "payload"),
        statement,
        full_snapshot_dir,
    )


def test_watermark_closes_hourly_windows(spark, tmp_path):
    batches = [[10, 20], [65, 110], [15], [200], [300], [30, 250]]
    for minutes in batches:
        rows = [
            make_transaction(
                "t",
                block_timestamp=timestamp_at(minutes=minute),
                receipt_gas_used=minute,
            )
            for minute in minutes
        ]
        append_parquet_file(tmp_path / "rows", rows, TRANSACTIONS.schema)
        stream_df = spark.readStream.schema(TRANSACTIONS.schema).parquet(
            str(tmp_path / "rows")
        )
        view = views.hourly_throughput(stream_df)
        query = view.start(str(tmp_path / "view"), UNTIL_CAUGHT_UP)
        query.awaitTermination()

    # Minute 15 arrived while the first window was still open, minute 30 after the watermark closed it.
    expected = [(0, 3, 45), (1, 2, 175), (3, 1, 200), (4, 1, 250), (5, 1, 300)]
    result_df = view.read(str(tmp_path / "view"))
    assert collect_sorted_rows(result_df) == [
        (timestamp_at(hours=hour), count, gas) for hour, count, gas in expected
    ]
    assert query.recentProgress[0].stateOperators[0].numRowsDroppedByWatermark == 1


@pytest.mark.parametrize("snapshot", ["sample", "awkward_snapshot"])
def test_watermark_drops_only_late_records(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    valid_df = decode_valid(Snapshot(spark, snapshot_dir).records(), TRANSACTIONS)
    columns = [
        "broker_time",
        "block_timestamp AS time",
        "coalesce(receipt_gas_used, 0) AS gas",
    ]
    records = valid_df.selectExpr(*columns).toArrow().to_pandas()
    max_event_time = records.groupby("broker_time").time.max().cummax()
    records["on_time"] = records.time > records.broker_time.map(max_event_time) - (
        timestamp_at(hours=1) - timestamp_at()
    )
    hourly_groups = records.groupby(records.time.dt.tz_convert(None).dt.floor("h"))

    totals = {
        hour: sums
        for hour, *sums in collect_sorted_rows(
            live.live_throughput_with_cutoff(spark, snapshot_dir)
        )
    }
    assert set(totals) <= set(hourly_groups.groups)
    for hour, group in hourly_groups:
        count, gas = totals.get(hour, (0, 0))
        assert group.on_time.sum() <= count <= len(group)
        assert group.gas[group.on_time].sum() <= gas <= group.gas.sum()


@pytest.mark.parametrize("order", [(0, 1), (1, 0)], ids=str)
@pytest.mark.parametrize(
    "name, column",
    [
        ("unique-transactions", "gas_price"),
        ("block-details", "gas_price"),
        ("gas-price", "max_price"),
        ("sender-sessions", "fee_wei"),
        ("sender-totals", "fee_wei"),
    ],
)
def test_topic_views_converge_to_latest_version(spark, tmp_path, name, column, order):
    versions = [
        make_transaction("t", receipt_gas_used=1, gas_price=price)
        for price in (None, 7)
    ]
    for offset in order:
        records = [
            make_record(offset, versions[offset]),
            make_record(offset, block("b1")),
        ]
        append_parquet_file(tmp_path / "topics", records, RECORD_SCHEMA)
        view = TOPIC_VIEWS[name](FolderBroker(spark, str(tmp_path / "topics")))
        result_df = view.catch_up(str(tmp_path / "view"))
    assert set(collect_sorted_rows(result_df.select(column))) == {(7,)}


def test_join_splits_large_block_and_keeps_duplicates_out_of_state(spark, tmp_path):
    rows = [make_transaction(f"t{n}", transaction_index=n) for n in range(600)]
    for _ in range(2):
        snapshot = Snapshot(
            spark, write_snapshot(tmp_path, rows, [block("b1", miner="m")])
        )
        view = views.with_block_details(
            snapshot.stream(TRANSACTIONS), snapshot.stream(BLOCKS)
        )
        query = view.start(str(tmp_path / "view"), UNTIL_CAUGHT_UP)
        query.awaitTermination()
    assert collect_sorted_rows(
        view.read(str(tmp_path / "view")).groupBy("miner").count()
    ) == [("m", 600)]
    assert not any(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )


def test_small_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(spark.sparkContext._temp_dir).parent
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    snapshot = Snapshot(spark, write_snapshot(tmp_path, [make_transaction("t")]))
    query = views.first_copies(snapshot.stream(TRANSACTIONS)).start(
        str(tmp_path / "view")
    )
    try:
        query.processAllAvailable()
        sizes = [
            512 * file.stat().st_blocks
            for file in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        ]
    finally:
        query.stop()
    assert sizes and max(sizes) < 1 << 20


def test_join_plans_headers_first_and_scans_small_blocks_once(spark, tmp_path):
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, [make_transaction("t")] * 100, [block("b1")])
    )
    view = views.with_block_details(
        snapshot.stream(TRANSACTIONS), snapshot.stream(BLOCKS)
    )
    query = view.start(str(tmp_path / "view"), UNTIL_CAUGHT_UP)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert plan.count("Exchange") == 6
    assert plan.index("Deduplicate [block_hash#") < plan.index("Deduplicate [hash#")
    assert query.lastProgress.numInputRows < 200


def test_join_handles_null_keys_edge_case_indexes_and_late_headers(spark, tmp_path):
    # Synthetic rows, most of them deliberately invalid.
    early_rows = [
        *(
            make_transaction(f"at {n}", gas_price=7, transaction_index=n)
            for n in (-1, 255, 256, None)
        ),
        make_transaction(None, gas_price=3),
        make_transaction("no block", block_hash=None, transaction_index=512),
        make_transaction("no time", block_timestamp=None, transaction_index=512),
        make_transaction(
            "other time", block_timestamp=timestamp_at(seconds=1), transaction_index=512
        ),
    ]
    late_rows = [
        *early_rows,
        make_transaction("late", gas_price=None, transaction_index=512),
    ]
    headers = [block("b1", base_fee_per_gas=2), block(None)] * 2
    for rows, blocks in ((early_rows, []), ([], headers), (late_rows, headers)):
        snapshot = Snapshot(spark, write_snapshot(tmp_path, rows, blocks))
        view = views.with_block_details(
            snapshot.stream(TRANSACTIONS), snapshot.stream(BLOCKS)
        )
        result_df = view.catch_up(str(tmp_path / "view"))
    assert_same_rows(
        result_df.select("hash", "tip_per_gas"),
        [("at -1", 5), ("at 255", 5), ("at 256", 5), ("late", None), (None, 1)],
    )
