"""A synthetic snapshot covering the edge cases that the table constraints allow.

Values are sampled from short lists, so ties, skewed keys and boundary values are common. The data
includes nulls in every optional column, amounts wider than 64 bits, forks, gaps, duplicate rows,
and deliberately corrupted lines and payloads.
"""

from random import Random

from tests.rows import (
    ETHER,
    GWEI,
    timestamp_at,
    block,
    csv_line,
    to_json_payload,
    make_record,
    make_repair,
    make_transaction,
)

EDGE_CASE_ADDRESSES = [f"0x{number:040x}" for number in range(10, 34)] + [
    "",
    f"0x{10:040X}",
    "ü",
    "😀",
]
EDGE_CASE_HEIGHTS = [
    0,
    1,
    2,
    *range(8170, 8200),
    8203,
    8204,
    16383,
    16384,
    16385,
    2**40,
    2**40 + 2,
]
EDGE_CASE_TIMESTAMPS = [
    timestamp_at(days=day, minutes=minute, microseconds=micro)
    for day in (0, 1, 2, 5, 9)
    for minute in (0, 30, 60, 61, 600)
    for micro in (-1, 0)
]
EDGE_CASE_AMOUNTS = [0, 1, ETHER, ETHER + 1, 2**53 + 1, 2**64, 3 * 2**100, 10**33 + 7]
EDGE_CASE_GAS_PRICES = [
    0,
    1,
    30 * GWEI,
    30 * GWEI,
    31 * GWEI,
    300 * GWEI,
    310 * GWEI + 1,
    2**62,
]
EDGE_CASE_GAS_VALUES = [0, 1000, 21_000, 21_000, 42_000, 3 * 10**9]
_TRANSFER_CALL_PREFIX = "0xa9059cbb" + "00" * 12 + "aB" * 20
EDGE_CASE_INPUTS = [
    *["0x"] * 4,
    *[
        "",
        "0x1",
        "0x12345678",
        "0xABCDEF01ff",
        "0xabcdef01",
        "0x1234567g",
        'a,"b"\\ é',
        "0x00 ",
    ],
    *(
        _TRANSFER_CALL_PREFIX + f"{amount:064x}"
        for amount in (0, 2**64 + 5, 10**38 - 1, 10**38, 2**255)
    ),
    (_TRANSFER_CALL_PREFIX + f"{255:064x}ff").upper(),
    _TRANSFER_CALL_PREFIX + "00",
    "0x" + "60" * 35_000,
]


def _inject_nulls(random: Random, columns: dict) -> dict:
    return {
        name: None if random.random() < 0.12 else value
        for name, value in columns.items()
    }


def _generate_block(
    random: Random, block_hash: str, number: int, parent_hash: str
) -> dict:
    optional_fields = {
        "parent_hash": parent_hash,
        "miner": random.choice(EDGE_CASE_ADDRESSES[-5:]),
        "difficulty": random.choice(EDGE_CASE_AMOUNTS),
        "total_difficulty": random.choice(EDGE_CASE_AMOUNTS),
        "size": random.choice(EDGE_CASE_GAS_VALUES),
        "extra_data": random.choice(EDGE_CASE_INPUTS[:12]),
        "gas_limit": random.choice([0, 1000, 1000, 1000, 2**62]),
        "gas_used": random.choice([0, 899, 900, 1000, 21_000, 42_000]),
        "transaction_count": random.randrange(4),
        "base_fee_per_gas": random.choice(EDGE_CASE_GAS_PRICES),
    }
    timestamp = random.choice(EDGE_CASE_TIMESTAMPS)
    return block(
        block_hash,
        number=number,
        timestamp=timestamp,
        **_inject_nulls(random, optional_fields),
    )


def _generate_transaction(random: Random, tx_hash: str, blocks: list[dict]) -> dict:
    tx_block = blocks[5] if random.random() < 0.3 else random.choice(blocks)
    optional_fields = {
        "to_address": (
            EDGE_CASE_ADDRESSES[1]
            if random.random() < 0.3
            else random.choice(EDGE_CASE_ADDRESSES)
        ),
        "value": random.choice(EDGE_CASE_AMOUNTS),
        "gas": random.choice(EDGE_CASE_GAS_VALUES),
        "gas_price": random.choice(EDGE_CASE_GAS_PRICES),
        "input": random.choice(EDGE_CASE_INPUTS),
        "receipt_cumulative_gas_used": random.choice(EDGE_CASE_GAS_VALUES),
        "receipt_gas_used": random.choice(EDGE_CASE_GAS_VALUES),
        "receipt_contract_address": random.choice(EDGE_CASE_ADDRESSES),
        "receipt_status": random.choice([0, 1, 1, 1, 2]),
    }
    return make_transaction(
        tx_hash,
        nonce=random.choice([0, 1, 2, 4, 8191, 8192, 8195, 10**6]),
        transaction_index=random.randrange(5),
        from_address=(
            EDGE_CASE_ADDRESSES[0]
            if random.random() < 0.3
            else random.choice(EDGE_CASE_ADDRESSES)
        ),
        block_timestamp=(
            tx_block["timestamp"]
            if random.random() < 0.7
            else random.choice(EDGE_CASE_TIMESTAMPS)
        ),
        block_number=tx_block["number"] + random.choice([0, 0, 0, 1, 3]),
        block_hash=tx_block["hash"] if random.random() < 0.95 else "lost",
        **_inject_nulls(random, optional_fields),
    )


def _inject_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, adding exact duplicates and copies with one column nulled."""
    incomplete_rows = [
        {**row, random.choice(list(row)): None} for row in random.choices(rows, k=40)
    ]
    all_rows = [*rows, *random.choices(rows, k=20), *[rows[0]] * 30, *incomplete_rows]
    return random.sample(all_rows, len(all_rows))


def _generate_export_lines(random: Random, rows: list[dict]) -> list[dict]:
    data_lines = [csv_line(row) for row in _inject_duplicates(random, rows)]
    invalid_lines = [
        "",
        "   ",
        "\t",
        ",".join(rows[0]),
        '"a, b",7',
        ",,,",
        "x,1,2",
        data_lines[0] + ",extra,9",
    ]
    file_names = ["a.csv", "a.csv", "b c+é.csv", "A.csv", "a.csv.tmp", "d.CSV"]
    lines = [
        {"file_name": random.choice(file_names), "line": line}
        for line in data_lines + invalid_lines + invalid_lines
    ]
    lines.append({"file_name": "blank.csv", "line": " "})
    return [{**line, "line_no": line_no} for line_no, line in enumerate(lines, start=1)]


def _generate_records(random: Random, rows: list[dict]) -> list[dict]:
    payload = to_json_payload(rows[0])
    invalid_payloads = [
        None,
        b"",
        b"\xff\xfe",
        "{}",
        "[]",
        "7",
        "null",
        " ",
        payload[:-9],
        payload + "x",
        f"[{payload}]",
    ]
    records = [
        make_record(
            3 * n,
            content,
            partition_id=random.randrange(3),
            broker_time=random.choice(EDGE_CASE_TIMESTAMPS),
        )
        for n, content in enumerate([*rows, *invalid_payloads])
    ]
    misrouted_records = [
        {**original, "topic": topic, "partition_id": 7}
        for topic in ("eth_blocks", "other")
        for original in records[-15:] + records[:3]
    ]
    return records + misrouted_records


def _generate_repairs(
    random: Random, records: list[dict], rows: list[dict]
) -> list[dict]:
    dead_letters = (
        random.choices(records[-50:], k=70) + records[:5] + [make_record(-1, None)]
    )
    topic_overrides = [
        {},
        {},
        {},
        {"target_topic": "eth_blocks"},
        {"target_topic": "ETH_TRANSACTIONS"},
    ]
    return [
        make_repair(
            -n,
            dead_letter,
            random.choice([*rows, None, "{"]),
            submitted_at=random.choice(EDGE_CASE_TIMESTAMPS[:2]),
        )
        | random.choice(topic_overrides)
        for n, dead_letter in enumerate(dead_letters)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    random, blocks = Random(seed), []
    for number in sorted(EDGE_CASE_HEIGHTS + random.choices(EDGE_CASE_HEIGHTS, k=12)):
        parent_hash = (
            random.choice(blocks[-random.choice([1, 1, 1, 3]) :])["hash"]
            if blocks
            else "b3"
        )
        blocks.append(_generate_block(random, f"b{len(blocks)}", number, parent_hash))
    tx_hashes = [f"0x{random.getrandbits(48):x}" for _ in range(400)]
    transactions = [
        _generate_transaction(random, tx_hash, blocks) for tx_hash in tx_hashes
    ]
    new_sender_txs = [
        {**row, "from_address": f"new{n % 3}"}
        for n, row in enumerate(transactions[-8:])
    ]
    stored_txs = transactions[:320]
    stored_blocks = random.sample(blocks, len(blocks) - 4)
    published_rows = _inject_duplicates(
        random, transactions[280:-8] + new_sender_txs
    ) + _inject_duplicates(random, blocks[3:])
    records = _generate_records(random, published_rows)
    return {
        "transactions": [*stored_txs, *stored_txs[:20], *[stored_txs[3]] * 150],
        "blocks": [*stored_blocks, *[stored_blocks[0]] * 20],
        "records": records,
        "transaction_lines": _generate_export_lines(random, transactions[300:370]),
        "block_lines": _generate_export_lines(random, blocks),
        "repairs": _generate_repairs(
            random, records, transactions[278:284] + blocks[:3]
        ),
    }
