"""Queries that read topic records and deserialize their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, DATASETS, TRANSACTIONS
from weirflow.scratch import scratch_folder
from weirflow.sources import records
from weirflow.sources.snapshot import Snapshot
from weirflow.streaming.ingest import stream_dead_letters
from weirflow.streaming.sinks import LiveView

_POSITION = ["partition_id", "record_offset"]


def payload_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each record's payload to a string, or null if it is not valid UTF-8."""
    json_col = records.as_text("payload").alias("json")
    return Snapshot(spark, folder).records().select("topic", *_POSITION, json_col)


PAYLOAD_TO_STRING_SQL = """
SELECT topic, partition_id, record_offset, try(decode(payload)) AS json FROM topic_records"""


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each block record's payload into a typed struct column named `block`."""
    nested_df = records.decode_nested(Snapshot(spark, folder).records(), BLOCKS)
    return nested_df.select(*_POSITION, col("row").alias("block"))


def struct_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each block record's payload into top-level columns in schema order."""
    decoded_df = records.decode(Snapshot(spark, folder).records(), BLOCKS)
    return decoded_df.select(*_POSITION, *BLOCKS.columns)


STRUCT_FLATTEN_SQL = f"""
SELECT partition_id, record_offset, {sql.BLOCK_COLUMNS} FROM {sql.decoded_records(BLOCKS)}"""


def decode_transaction_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all transaction records, valid or not, to typed columns with partition and offset."""
    decoded_df = records.decode(Snapshot(spark, folder).records(), TRANSACTIONS)
    return decoded_df.select(*_POSITION, *TRANSACTIONS.columns)


DECODE_TRANSACTION_RECORDS_SQL = f"""
SELECT partition_id, record_offset, {sql.TRANSACTION_COLUMNS}
FROM {sql.decoded_records(TRANSACTIONS)}"""


def topic_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both topics and log each record's partition, offset, broker time, key and size."""
    stream = Snapshot(spark, folder).broker().subscribe(*(d.topic for d in DATASETS))
    metadata_df = stream.select(
        "topic",
        *_POSITION,
        "broker_time",
        records.as_text("record_key").alias("record_key"),
        octet_length("payload").cast("long").alias("payload_bytes"),
    )
    return LiveView(metadata_df).catch_up(scratch_folder(spark, "record-log"))


TOPIC_STREAM_SCAN_SQL = f"""
SELECT topic, partition_id, record_offset, broker_time, try(decode(record_key)) AS record_key,
    octet_length(payload) AS payload_bytes
FROM {sql.RECORDS} WHERE topic IN ('eth_transactions', 'eth_blocks')"""


def topic_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid records, including their raw bytes, to a dead-letter table.

    Returns each record's topic, partition, offset and rejection reason.
    """
    stream = stream_dead_letters(Snapshot(spark, folder).broker())
    dead_letters_df = LiveView(stream).catch_up(scratch_folder(spark, "dead-letters"))
    return dead_letters_df.drop("broker_time", "record_key", "payload")


TOPIC_DEAD_LETTERS_SQL = " UNION ALL ".join(
    f"""
SELECT topic, partition_id, record_offset,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'malformed' ELSE 'missing_required' END AS reason,
    CASE WHEN body IS NOT NULL THEN {sql.missing_columns(dataset)} END AS missing_columns,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM {sql.decoded_records(dataset)} WHERE NOT ({sql.is_valid(dataset)})"""
    for dataset in DATASETS
)
