"""Test each report against hand-computed results, covering ties, nulls and boundary values.

The first row of each serving table is duplicated. The malformed lines and payloads are synthetic.
"""

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    ETHER,
    CHAIN_START_TIME,
    timestamp_at,
    block,
    csv_line,
    make_record,
    make_transaction,
    write_snapshot,
)
from weirflow.plans.catalog import QUERIES

DAY_1, DAY_2, DAY_3 = (timestamp_at(days=day).date() for day in range(3))
NEXT_DAY = timestamp_at(days=1)
LAST_MOMENT = timestamp_at(days=1, microseconds=-1)
TOPIC = "eth_transactions"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, transactions=(), blocks=(), **tables) -> list[tuple]:
        transaction_rows = [
            make_transaction(f"t{index}") | row
            for index, row in enumerate(transactions)
        ]
        snapshot_dir = write_snapshot(
            tmp_path,
            transaction_rows + transaction_rows[:1],
            [*blocks, *blocks[:1]],
            **tables,
        )
        return collect_sorted_rows(QUERIES[name](spark, snapshot_dir))

    return run_report


def make_fee_fields(
    gas_used: int | None, gas_price: int | None, timestamp=CHAIN_START_TIME, **overrides
) -> dict:
    return {
        "receipt_gas_used": gas_used,
        "gas_price": gas_price,
        "block_timestamp": timestamp,
        **overrides,
    }


def make_transfer_fields(
    sender: str, recipient: str | None, timestamp=CHAIN_START_TIME, **overrides
) -> dict:
    return {
        "from_address": sender,
        "to_address": recipient,
        "block_timestamp": timestamp,
        **overrides,
    }


def test_fee_breakdown(report):
    blocks = [block("b1", miner="m", base_fee_per_gas=5), block("old")]
    rows = [
        make_fee_fields(10, 3),
        make_fee_fields(10, None),
        make_fee_fields(2**40, 2**40, block_hash="old"),
    ]
    assert report(
        "transaction_fee_breakdown",
        [*rows, make_fee_fields(1, 2, block_hash="B1")],
        blocks,
    ) == [
        ("t0", 1, "m", 30, 50, -20),
        ("t1", 1, "m", None, 50, None),
        ("t2", 1, None, 2**80, 0, 2**80),
        ("t3", 1, None, 2, None, None),
    ]


def test_daily_fee_burn(report):
    blocks = [
        block("a", base_fee_per_gas=7, gas_used=10),
        block("Z", base_fee_per_gas=9),
        block("c", base_fee_per_gas=8, gas_used=1, timestamp=LAST_MOMENT),
        block("d", gas_used=5, timestamp=NEXT_DAY),
    ]
    expected = [(DAY_1, 9, 8, 7, 9, 78, 78), (DAY_2, None, None, None, None, 0, 78)]
    assert report("daily_fee_burn", blocks=blocks) == expected


def test_hourly_gas_price_percentiles(report):
    rows = [
        make_fee_fields(1, 0),
        make_fee_fields(None, 5),
        make_fee_fields(1, 5),
        make_fee_fields(2, 9),
        make_fee_fields(9, None),
    ]
    rows.append(make_fee_fields(0, 4, timestamp_at(hours=1)))
    expected = [
        (CHAIN_START_TIME, 4, 0, 5, 9, 9, 5.75),
        (timestamp_at(hours=1), 1, 4, 4, 4, 4, None),
    ]
    assert report("hourly_gas_price_percentiles", rows) == expected


def test_cost_moving_average(report):
    later_rows = [
        make_fee_fields(7, ETHER, timestamp_at(hours=23)),
        make_fee_fields(None, 1, timestamp_at(hours=24)),
    ]
    expected = [(CHAIN_START_TIME, 2, 1.0, 1.0, None)]
    expected += [
        (timestamp_at(hours=hour), 0, None, 1.0, None) for hour in range(1, 23)
    ]
    expected += [
        (timestamp_at(hours=23), 1, 7.0, 3.0, None),
        (timestamp_at(hours=24), 1, None, 7.0, 7.0),
    ]
    assert_same_rows(
        report("cost_moving_average", [make_fee_fields(1, ETHER)] * 2 + later_rows),
        expected,
    )


def test_cost_cube(report):
    rows = [
        make_fee_fields(2, 3, value=5, input=None),
        make_fee_fields(None, 1, value=None, receipt_status=2),
    ]
    metrics_by_outcome = {
        "success": (1, 1, 6, 5),
        "unknown": (1, 1, 0, 0),
        "all": (2, 1, 6, 5),
    }
    assert report("cost_cube", rows) == sorted(
        (day, kind, outcome, *metrics)
        for day in ("2022-04-01", "all")
        for kind in ("transfer", "all")
        for outcome, metrics in metrics_by_outcome.items()
    )


def test_fee_histogram(report):
    rows = [
        make_fee_fields(0, 1),
        make_fee_fields(1, 10**18 - 1),
        make_fee_fields(1, 10**18),
        make_fee_fields(9, 10**18),
        make_fee_fields(None, 1),
    ]
    assert report("fee_histogram", [*rows, make_fee_fields(1, 1, to_address=None)]) == [
        ("creation", 1, 1, 1, 1.0),
        ("transfer", 0, 1, 0, 0.25),
        ("transfer", 10**17, 1, 10**18 - 1, 0.5),
        ("transfer", 10**18, 2, 10**19, 1.0),
    ]


def test_gas_price_suggestion(report):
    prices = [(1, 8), (1, 9), (2, 0), (21, 8), (22, 30), (23, 31)]
    assert report(
        "gas_price_suggestion",
        [make_fee_fields(1, price, block_number=height) for height, price in prices],
    ) == [
        (1, 8, 0, None, None),
        (21, 8, 1, 8, True),
        (22, 30, 1, 8, False),
        (23, 31, 2, 30, False),
    ]


def test_overpaid_transactions(report):
    rows = [
        make_fee_fields(2, 31),
        make_fee_fields(None, 99),
        *(make_fee_fields(1, price) for price in (30, 3, 2, 1, None)),
    ]
    expected = [
        ("t0", "alice", CHAIN_START_TIME, 31, 3, 56),
        ("t1", "alice", CHAIN_START_TIME, 99, 3, None),
    ]
    assert report("overpaid_transactions", rows) == expected


def test_miner_daily_share(report):
    blocks = [
        block("b1", miner="a", base_fee_per_gas=5, transaction_count=0),
        block("none"),
    ]
    blocks += [block(f"x{n}", miner=miner) for n, miner in enumerate("aAAc")]
    rows = [
        make_fee_fields(10, 4),
        make_fee_fields(None, 9),
        make_fee_fields(3, 2, block_hash="x0"),
    ]
    assert report("miner_daily_share", rows, blocks) == [
        (DAY_1, "A", 2, 0, 0.4, 1, 0),
        (DAY_1, "a", 2, 1, 0.4, 1, -4),
        (DAY_1, "c", 1, 0, 0.2, 3, 0),
    ]


def test_block_interval_stats(report):
    blocks = [
        block("b", parent_hash="a", timestamp=timestamp_at(seconds=2.5), difficulty=10),
        block("a", parent_hash="lost"),
        block("c", parent_hash="b", timestamp=timestamp_at(seconds=2)),
        block("d", timestamp=NEXT_DAY),
        block("e", parent_hash="d", timestamp=NEXT_DAY, difficulty=1),
    ]
    expected = [(DAY_1, 2, 1.0, -0.5, 2.5, 4.0), (DAY_2, 1, 0.0, 0.0, 0.0, None)]
    assert report("block_interval_stats", blocks=blocks) == expected


def test_congestion_episodes(report):
    gas_usage = [
        (1, 90, 100),
        (2, 100, 100),
        (2, 95, 100),
        (2, 1, 100),
        (3, 89, 100),
        (4, 9, 10),
    ]
    gas_usage += [(6, 9, 10), (7, 0, 0), (8, None, 10)]
    blocks = [
        block(
            f"b{n}",
            number=height,
            gas_used=gas_used,
            gas_limit=gas_limit,
            base_fee_per_gas=n % 5 or None,
        )
        for n, (height, gas_used, gas_limit) in enumerate(gas_usage)
    ]
    assert report("congestion_episodes", blocks=blocks) == [
        (1, 2, 3, CHAIN_START_TIME, CHAIN_START_TIME, 2),
        (4, 4, 1, CHAIN_START_TIME, CHAIN_START_TIME, None),
        (6, 6, 1, CHAIN_START_TIME, CHAIN_START_TIME, 1),
    ]


def test_address_daily_ledger(report):
    rows = [
        make_transfer_fields("a", None, receipt_contract_address="c")
        | make_fee_fields(1, 2, value=10),
        make_transfer_fields("a", None) | make_fee_fields(None, 2, value=1),
        make_transfer_fields("a", "a") | make_fee_fields(0, 0, NEXT_DAY, value=4),
        make_transfer_fields("a", "")
        | make_fee_fields(1, 3, NEXT_DAY, value=99, receipt_status=0),
    ]
    assert report("address_daily_ledger", rows) == [
        ("", DAY_2, 0, 0, 0, 0),
        ("a", DAY_1, 0, 11, 2, -13),
        ("a", DAY_2, 4, 4, 3, -16),
        ("c", DAY_1, 10, 0, 0, 10),
    ]


def test_daily_active_addresses(report):
    rows = [
        make_transfer_fields("a", "A"),
        make_transfer_fields("A", "", LAST_MOMENT),
        make_transfer_fields("", None, NEXT_DAY),
    ]
    expected = [(DAY_1, 2, 2, 3, 3, 3), (DAY_2, 1, 0, 1, 0, 3)]
    assert report("daily_active_addresses", rows) == expected


def test_sender_retention_cohorts(report):
    rows = [
        make_transfer_fields("a", "c"),
        make_transfer_fields("A", "c", LAST_MOMENT),
        make_transfer_fields("A", "c", NEXT_DAY),
    ]
    expected = [(DAY_1, 0, 2, 2, 1.0), (DAY_1, 1, 1, 2, 0.5), (DAY_3, 0, 1, 1, 1.0)]
    assert (
        report(
            "sender_retention_cohorts",
            [*rows, make_transfer_fields("c", "a", timestamp_at(days=2))],
        )
        == expected
    )


def test_top_gas_consumers(report):
    rows = [make_fee_fields(1, 1, to_address=address) for address in "kkabcdefghiZ"]
    rows += [
        make_fee_fields(9, 1, to_address=None),
        make_fee_fields(None, 1),
        make_fee_fields(0, 1, NEXT_DAY),
    ]
    expected = [(DAY_1, 1, "k", 2, 1, 2, 2 / 12), (DAY_2, 1, "bob", 1, 1, 0, None)]
    expected += [
        (DAY_1, rank, address, 1, 1, 1, 1 / 12)
        for rank, address in enumerate("Zabcdefgh", 2)
    ]
    assert_same_rows(report("top_gas_consumers", rows), expected)


def test_contract_adoption(report):
    creations = [
        ("z", "c", None),
        ("a", "c", 1),
        ("a", "failed", 0),
        ("a", "unused", 1),
    ]
    rows = [
        make_transfer_fields(
            creator, None, receipt_contract_address=contract, receipt_status=status
        )
        for creator, contract, status in creations
    ]
    rows += [
        make_transfer_fields("early", "c", timestamp_at(microseconds=-1)),
        make_transfer_fields("x", "c", receipt_status=0),
    ]
    expected = [
        ("c", "z", CHAIN_START_TIME, 2, 1, 1, CHAIN_START_TIME),
        ("unused", "a", CHAIN_START_TIME, 0, 0, 0, None),
    ]
    assert (
        report("contract_adoption", [*rows, make_transfer_fields("x", "c", NEXT_DAY)])
        == expected
    )


def test_method_usage(report):
    calls = [("0xABCDEF01", 0, 4), ("0xabcdef01ff", 1, 7), ("0xabcdef01", None, None)]
    calls += [("0x12345678", None, None), ("0x1234567", 1, 1), ("0x1234567g", 1, 1)]
    rows = [
        make_fee_fields(gas, 5, input=calldata, receipt_status=status)
        for calldata, status, gas in calls
    ]
    assert report("method_usage", rows) == [
        ("bob", "0x12345678", 1, 1, None, None, 0),
        ("bob", "0xabcdef01", 3, 1, 0.5, 5.5, 20),
    ]


def test_token_transfer_extract(report):
    calldata_prefix = "0xA9059cbb" + "f" * 24 + "Ab" * 20
    recipient = "0x" + "ab" * 20
    rows = [
        {"input": f"{calldata_prefix}{10**38 - 1:064x}zz"},
        {"input": f"{calldata_prefix}{10**38:064X}"},
    ]
    rows += [
        {"input": calldata_prefix + "0" * 63},
        {"input": calldata_prefix + "0" * 64, "receipt_status": 0},
    ]
    assert report("token_transfer_extract", rows) == [
        ("t0", CHAIN_START_TIME, "bob", "alice", recipient, 10**38 - 1),
        ("t1", CHAIN_START_TIME, "bob", "alice", recipient, None),
    ]


def test_contract_audience_overlap(report):
    callers_by_contract = {"a": "xy", "B": "xy", "c": "xyz", "lone": "zw"}
    rows = [
        make_transfer_fields(caller, contract, input="0x1")
        for contract, callers in callers_by_contract.items()
        for caller in callers
    ]
    assert report(
        "contract_audience_overlap", [*rows, make_transfer_fields("x", "lone")]
    ) == [
        ("B", 1, "a", 2, 1.0),
        ("B", 2, "c", 2, 2 / 3),
        ("a", 1, "B", 2, 1.0),
        ("a", 2, "c", 2, 2 / 3),
        ("c", 1, "B", 2, 2 / 3),
        ("c", 2, "a", 2, 2 / 3),
    ]


def test_export_file_manifest(report):
    low_block_line = csv_line(block("x", number=3))
    high_block_line = csv_line(block("y", number=9))
    files = {
        "a.csv": [low_block_line, low_block_line, high_block_line, "junk"],
        "b.csv": [low_block_line],
        "c.csv": [" "],
        "d.tmp": [high_block_line],
    }
    lines = [
        {"file_name": name, "line": line}
        for name, file_lines in files.items()
        for line in file_lines
    ]
    assert report("export_file_manifest", block_lines=lines) == [
        ("blocks", "a.csv", 3, 1, 3, 9, 2, 1),
        ("blocks", "b.csv", 1, 0, 3, 3, 1, 1),
        ("blocks", "c.csv", 0, 0, None, None, 0, 0),
    ]


def test_export_replay_schedule(report):
    line_positions = [("a.csv", n) for n in range(1, 31)] + [
        ("Z.csv", n) for n in range(1, 23)
    ]
    lines = [
        {
            "file_name": name,
            "line_no": n,
            "line": csv_line(block("x", number=n - 1 or None)),
        }
        for name, n in line_positions
    ]
    lines.append(
        {"file_name": "b.csv", "line_no": 1, "line": csv_line(block("y", number=7))}
    )
    assert report("export_replay_schedule", block_lines=lines) == [
        ("blocks", 0, 0, 50, "Z.csv", 2, "a.csv", 30, 1, 29),
        ("blocks", 1, 5, 1, "b.csv", 1, "b.csv", 1, 7, 7),
    ]


def test_delivery_reconciliation(report):
    lines = [
        {"file_name": "a.csv", "line": csv_line(make_transaction(tx_hash))}
        for tx_hash in ("t0", "T0")
    ]
    messages = [make_transaction("t1", block_timestamp=NEXT_DAY)] * 2 + [
        make_transaction("t0", nonce=None)
    ]
    records = [make_record(offset, row) for offset, row in enumerate(messages)]
    stored_rows = [make_fee_fields(1, 1, NEXT_DAY)] * 2
    assert report(
        "delivery_reconciliation", stored_rows, records=records, transaction_lines=lines
    ) == [
        (DAY_1, True, False, False, 1, 1, 0, 0),
        (DAY_1, True, False, True, 1, 1, 0, 2),
        (DAY_2, False, True, True, 1, 0, 2, 1),
    ]


def test_topic_partition_audit(report):
    records = [
        make_record(4, "é", record_key=b"k"),
        make_record(5, None, record_key=b"k"),
        make_record(9, "x"),
    ]
    expected = [
        (TOPIC, 0, 3, 4, 9, 3, 3, 1, 1, 0.75),
        (TOPIC, 1, 1, 0, 0, 0, 0, 1, 0, 0.25),
    ]
    records.append(make_record(0, None, partition_id=1))
    assert report("topic_partition_audit", records=records) == expected


def test_publish_lag_percentiles(report):
    broker_times = [
        timestamp_at(seconds=9.75),
        timestamp_at(hours=1, microseconds=-1),
        timestamp_at(hours=1),
    ]
    row = make_transaction("t", block_timestamp=timestamp_at(seconds=10))
    records = [
        make_record(offset, row, broker_time=broker_time)
        for offset, broker_time in enumerate(broker_times)
    ]
    assert report(
        "publish_lag_percentiles", records=[*records, make_record(7, "{}")]
    ) == [
        (TOPIC, CHAIN_START_TIME, 2, -0.25, 3589.999999, 3589.999999),
        (TOPIC, timestamp_at(hours=1), 1, 3590.0, 3590.0, 3590.0),
    ]


def test_late_record_audit(report):
    late_event_time = timestamp_at(microseconds=-1)
    arrivals = [
        (timestamp_at(hours=1), 0),
        (late_event_time, 0),
        (CHAIN_START_TIME, 1),
        (late_event_time, 1),
    ]
    records = [
        make_record(
            n,
            make_transaction("t", block_timestamp=event_time),
            broker_time=timestamp_at(days=arrival_day),
            partition_id=n,
        )
        for n, (event_time, arrival_day) in enumerate(arrivals)
    ]
    records.append(make_record(0, block("b", timestamp=late_event_time)))
    assert report("late_record_audit", records=records) == [
        (TOPIC, 3, 3, "t", late_event_time, timestamp_at(hours=1))
    ]


def test_narrow_type_loss_audit(report):
    boundary_values = [(ETHER + 1, 2**31), (2**100, 2**31 - 1), (2**53, None)]
    actual = report(
        "narrow_type_loss_audit",
        [{"value": value, "gas": gas} for value, gas in boundary_values],
    )
    assert len(actual) == 17 and ("blocks", "size", 0, 0, None, None, 0) in actual
    assert ("transactions", "value", 3, 0, 2**53, 2**100, 1) in actual
    assert ("transactions", "gas", 2, 1, 2**31 - 1, 2**31, 1) in actual


def test_transaction_quality_report(report):
    valid_address = "0x" + "a" * 40
    rows = [
        make_transfer_fields(valid_address, None, input=None),
        make_transfer_fields(
            valid_address, valid_address + "\n", input="0x0", gas=20_999
        ),
    ]
    rows.append(
        make_transfer_fields(
            valid_address.upper(), valid_address, value=None, gas=None, gas_price=None
        )
    )
    assert report("transaction_quality_report", rows) == [(DAY_1, 3, 1, 2, 1, 1, 1, 1)]


def test_missing_block_ranges(report):
    blocks = [
        block(f"b{n}", number=height) for n, height in enumerate([5, 5, 6, 8, 2**40])
    ]
    rows = [{"block_number": height} for height in (9, 2**40 - 1, 8, 4, 2**41)]
    expected = [(7, 7, 1, 0), (9, 2**40 - 1, 2**40 - 9, 2)]
    assert report("missing_block_ranges", rows, blocks) == expected


def test_block_transaction_reconciliation(report):
    declared_totals = {"a": (2, 5), "b": (1, 9), "c": (0, 1), "d": (None, 0)}
    blocks = [
        block(block_hash, transaction_count=n, gas_used=gas)
        for block_hash, (n, gas) in declared_totals.items()
    ]
    rows = [
        make_fee_fields(gas, 1, block_hash=block_hash)
        for gas, block_hash in ((5, "a"), (None, "a"), (3, "A"))
    ]
    assert report("block_transaction_reconciliation", rows, blocks) == [
        ("A", 1, None, 1, None, 3, "no_block"),
        ("a", 1, 2, 2, 5, 5, "ok"),
        ("b", 1, 1, 0, 9, 0, "count_mismatch"),
        ("c", 1, 0, 0, 1, 0, "gas_mismatch"),
        ("d", 1, None, 0, 0, 0, "undeclared"),
    ]


def test_cumulative_gas_audit(report):
    receipts = [(0, 11), (1, 21), (1, 29), (5, None), (6, 999)]
    rows = [
        make_fee_fields(10, 1, transaction_index=index, receipt_cumulative_gas_used=gas)
        for index, gas in receipts
    ]
    expected = [("t0", "b1", 0, None, 10, 1), ("t2", "b1", 1, 1, 31, -2)]
    assert report("cumulative_gas_audit", rows) == expected


def test_sender_nonce_audit(report):
    sender_nonces = [
        ("a", 8191, 1),
        ("a", 8192, 7),
        ("a", 8192, 4),
        ("a", 30_000, 2),
        ("A", 9000, 1),
    ]
    rows = [
        make_transfer_fields(sender, "b", nonce=nonce, block_number=height)
        for sender, nonce, height in sender_nonces
    ]
    assert report("sender_nonce_audit", rows) == [
        ("a", 30_000, 1, 2, 21_807),
        ("a", 8192, 2, 4, 0),
    ]
