"""Schemas for the transaction and block datasets and their record envelopes.

Amounts are in wei and routinely exceed 64 bits, so they are exact decimals; prices and counters
exceed 32 bits, so they are longs. CSV fields map to columns by position, so column order is part
of the export format.
"""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
WEI = DecimalType(38, 0)
TIME = TimestampType()


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A dataset definition, including its schema, topic and serving table name."""

    name: str
    topic: str
    schema: StructType
    required: tuple[str, ...]
    time_column: str
    height_column: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def fields(self, optional: list[str] | None = None) -> list[StructField]:
        """Return the required and selected optional fields (all by default) in schema order."""
        selected_names = {
            *self.required,
            *(self.columns if optional is None else optional),
        }
        return [field for field in self.schema if field.name in selected_names]

    def with_positions(self) -> "Dataset":
        """Return a copy with columns for the source record's topic, partition and offset."""
        position_fields = (RECORD_SCHEMA[name] for name in POSITION_COLUMNS)
        return replace(self, schema=StructType([*self.schema, *position_fields]))


# Topic names, column names and column order must match the export and message formats.
TRANSACTIONS = Dataset(
    name="transactions",
    topic="eth_transactions",
    schema=_build_schema(
        hash=TEXT,
        nonce=LONG,
        transaction_index=LONG,
        from_address=TEXT,
        to_address=TEXT,
        value=WEI,
        gas=LONG,
        gas_price=LONG,
        input=TEXT,
        receipt_cumulative_gas_used=LONG,
        receipt_gas_used=LONG,
        receipt_contract_address=TEXT,
        receipt_root=TEXT,
        receipt_status=LONG,
        block_timestamp=TIME,
        block_number=LONG,
        block_hash=TEXT,
    ),
    required=(
        "hash",
        "nonce",
        "transaction_index",
        "from_address",
        "block_timestamp",
        "block_number",
        "block_hash",
    ),
    time_column="block_timestamp",
    height_column="block_number",
)

BLOCKS = Dataset(
    name="blocks",
    topic="eth_blocks",
    schema=_build_schema(
        timestamp=TIME,
        number=LONG,
        hash=TEXT,
        parent_hash=TEXT,
        nonce=TEXT,
        sha3_uncles=TEXT,
        logs_bloom=TEXT,
        transactions_root=TEXT,
        state_root=TEXT,
        receipts_root=TEXT,
        miner=TEXT,
        difficulty=WEI,
        total_difficulty=WEI,
        size=LONG,
        extra_data=TEXT,
        gas_limit=LONG,
        gas_used=LONG,
        transaction_count=LONG,
        base_fee_per_gas=LONG,
    ),
    required=("timestamp", "number", "hash", "nonce"),
    time_column="timestamp",
    height_column="number",
)

DATASETS = (TRANSACTIONS, BLOCKS)

RECORD_SCHEMA = _build_schema(
    topic=TEXT,
    partition_id=LONG,
    record_offset=LONG,
    broker_time=TIME,
    record_key=BinaryType(),
    payload=BinaryType(),
)

# Sort key that orders records from oldest to newest.
ARRIVAL_ORDER = ["broker_time", "partition_id", "record_offset"]

# Composite key that uniquely identifies a record.
POSITION_COLUMNS = ["topic", "partition_id", "record_offset"]

# A correction submitted for the record at a given topic, partition and offset.
REPAIR_SCHEMA = _build_schema(
    repair_id=LONG,
    topic=TEXT,
    partition_id=LONG,
    record_offset=LONG,
    submitted_at=TIME,
    target_topic=TEXT,
    payload=BinaryType(),
)

LINE_SCHEMA = _build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
