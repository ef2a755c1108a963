"""Test data builders for rows, CSV lines, topic records and snapshots."""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirflow.schemas import (
    BLOCKS,
    LINE_SCHEMA,
    RECORD_SCHEMA,
    REPAIR_SCHEMA,
    TRANSACTIONS,
)

CHAIN_START_TIME = datetime(2022, 4, 1)
GWEI, ETHER = 10**9, 10**18


def timestamp_at(**offset) -> datetime:
    """Return a naive UTC timestamp at the given offset from `CHAIN_START_TIME`."""
    return CHAIN_START_TIME + timedelta(**offset)


def make_transaction(name: str, **overrides) -> dict:
    defaults = {
        "hash": name,
        "nonce": 0,
        "transaction_index": 0,
        "from_address": "alice",
        "to_address": "bob",
        "value": ETHER,
        "gas": 21_000,
        "gas_price": 50 * GWEI,
        "input": "0x",
        "receipt_gas_used": 21_000,
        "receipt_status": 1,
        "block_timestamp": CHAIN_START_TIME,
        "block_number": 1,
        "block_hash": "b1",
    }
    return {**dict.fromkeys(TRANSACTIONS.columns), **defaults, **overrides}


def block(name: str, **overrides) -> dict:
    defaults = {
        "timestamp": CHAIN_START_TIME,
        "number": 1,
        "hash": name,
        "nonce": "0x01",
    }
    return {**dict.fromkeys(BLOCKS.columns), **defaults, **overrides}


def make_payments(edges) -> list[dict]:
    """Build a transaction for each (sender, recipient) or (sender, recipient, offset_seconds)."""
    return [
        make_transaction(
            f"t{index:05d}",
            from_address=edge[0],
            to_address=edge[1],
            block_timestamp=timestamp_at(seconds=edge[2] if len(edge) > 2 else index),
        )
        for index, edge in enumerate(edges)
    ]


def _format_iso_timestamp(time: datetime) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    fields = [
        _format_iso_timestamp(value) if isinstance(value, datetime) else value
        for value in row.values()
    ]
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def to_json_payload(row: dict) -> str:
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    return json.dumps(
        non_null_fields,
        default=_format_iso_timestamp,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_record(offset: int, content: dict | str | bytes | None, **overrides) -> dict:
    """Build a topic record from a row or raw payload, routing block rows to the block topic."""
    is_row = isinstance(content, dict)
    payload = to_json_payload(content) if is_row else content
    return {
        "topic": BLOCKS.topic if is_row and "miner" in content else TRANSACTIONS.topic,
        "partition_id": 0,
        "record_offset": offset,
        "broker_time": timestamp_at(days=1, seconds=offset),
        "record_key": content["hash"].encode() if is_row and content["hash"] else None,
        "payload": payload.encode() if isinstance(payload, str) else payload,
        **overrides,
    }


def make_repair(
    repair_number: int,
    dead_letter: dict,
    content: dict | str | bytes | None,
    **overrides,
) -> dict:
    """Build a repair for `dead_letter`, inferring the target topic from `content`."""
    corrected_record = make_record(0, content)
    repair_fields = {
        "target_topic": corrected_record["topic"],
        "payload": corrected_record["payload"],
    }
    return {
        **dead_letter,
        "repair_id": repair_number,
        "submitted_at": CHAIN_START_TIME,
        **repair_fields,
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    def localize_to_utc(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    utc_rows = [
        {name: localize_to_utc(value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(utc_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TRANSACTIONS.schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(directory: Path, rows: list[dict], schema: StructType) -> None:
    """Write the rows to a new Parquet part file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), directory / filename)


def write_snapshot(
    directory: Path,
    transactions=(),
    blocks=(),
    records=(),
    repairs=(),
    transaction_lines=(),
    block_lines=(),
) -> str:
    """Write a snapshot with each table stored as a directory of two Parquet files."""
    tables = {
        "chain_transactions": (transactions, TRANSACTIONS.schema),
        "chain_blocks": (blocks, BLOCKS.schema),
        "topic_records": (records, RECORD_SCHEMA),
        "dead_letter_repairs": (repairs, REPAIR_SCHEMA),
        "transaction_export_lines": (transaction_lines, LINE_SCHEMA),
        "block_export_lines": (block_lines, LINE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        for part_rows in (rows[::2], rows[1::2]):
            append_parquet_file(directory / f"{name}.parquet", part_rows, schema)
    return str(directory)
