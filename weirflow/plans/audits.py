"""Data quality audits for the topics and serving tables."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import feed_audits, table_audits
from weirflow.analytics.drift import schema_drift
from weirflow.functions.rows import is_valid
from weirflow.plans import sql_parts as sql
from weirflow.schemas import DATASETS, LONG, TRANSACTIONS, WEI
from weirflow.sources.exports import parse_lines
from weirflow.sources.records import decode_valid
from weirflow.sources.snapshot import Snapshot

_ARRIVALS = " UNION ALL ".join(
    f"""SELECT topic, partition_id, record_offset, broker_time, hash,
        "{dataset.time_column}" AS event_time FROM {sql.valid_records(dataset)}"""
    for dataset in DATASETS
)


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending, lost and duplicate transactions per day across export, topic and table."""
    snapshot = Snapshot(spark, folder)
    export_df = parse_lines(
        snapshot.export_lines(TRANSACTIONS), TRANSACTIONS, optional=[]
    )
    return feed_audits.reconcile_delivery(
        export_df.filter(is_valid(TRANSACTIONS)),
        decode_valid(snapshot.records(), TRANSACTIONS, optional=[]),
        snapshot.transactions(),
    )


DELIVERY_RECONCILIATION_SQL = f"""
WITH sightings AS (
    SELECT hash, block_timestamp, 'export' AS stage FROM {sql.valid_lines(TRANSACTIONS)}
    UNION ALL SELECT hash, block_timestamp, 'topic' FROM {sql.valid_records(TRANSACTIONS)}
    UNION ALL SELECT hash, block_timestamp, 'table' FROM {sql.STORED_TRANSACTIONS}),
hashes AS (
    SELECT min(block_timestamp)::DATE AS block_date, count(*) FILTER (stage = 'export') AS exported,
        count(*) FILTER (stage = 'topic') AS published, count(*) FILTER (stage = 'table') AS kept
    FROM sightings GROUP BY hash)
SELECT block_date, exported > 0 AS in_export, published > 0 AS in_topic, kept > 0 AS in_table,
    count(*) AS tx_count, sum(exported)::BIGINT AS export_copies,
    sum(published)::BIGINT AS topic_copies, sum(kept)::BIGINT AS table_copies
FROM hashes GROUP BY ALL"""


def topic_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, skew, offset gaps and duplicate keys for each topic partition."""
    return feed_audits.partition_audit(Snapshot(spark, folder).records())


TOPIC_PARTITION_AUDIT_SQL = """
SELECT topic, partition_id, count(*) AS record_count, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS missing_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (record_key IS NULL) AS null_keys,
    count(record_key) - count(DISTINCT record_key) AS repeated_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM topic_records GROUP BY topic, partition_id"""


def publish_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly percentiles of the lag from block time to broker time, per topic.

    This lag limits the freshness of the live dashboards.
    """
    return feed_audits.publish_lag(Snapshot(spark, folder).records())


PUBLISH_LAG_PERCENTILES_SQL = f"""
SELECT topic, date_trunc('hour', broker_time) AS arrival_hour, count(*) AS record_count,
    {sql.percentile("delay", 50)} AS p50_lag_seconds,
    {sql.percentile("delay", 99)} AS p99_lag_seconds, max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay FROM ({_ARRIVALS}))
GROUP BY 1, 2"""


def late_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find late records that a live dashboard with a one-hour watermark could drop."""
    return feed_audits.late_records(Snapshot(spark, folder).records())


LATE_RECORD_AUDIT_SQL = f"""
SELECT topic, partition_id, record_offset, hash, event_time,
    max(event_time) OVER (
        PARTITION BY topic ORDER BY epoch_us(broker_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM ({_ARRIVALS}) QUALIFY event_time < newest_seen - INTERVAL 1 HOUR"""


def narrow_type_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count values per numeric column that would overflow int32 or lose precision as doubles."""
    snapshot = Snapshot(spark, folder)
    transactions, blocks = (
        table_audits.narrow_type_losses(snapshot.table(d), d) for d in DATASETS
    )
    return transactions.unionByName(blocks)


_TOO_PRECISE = "length(rtrim(bin(number), '0')) > 53"

NARROW_TYPE_LOSS_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{dataset.name}' AS table_name, '{field.name}' AS column_name, count(number) AS value_count,
    count(*) - count(number) AS null_count, min(number)::DECIMAL(38, 0) AS min_value,
    max(number)::DECIMAL(38, 0) AS max_value,
    count(*) FILTER ({_TOO_PRECISE if field.name == "value" else "number > 2147483647"})
        AS lossy_count
FROM (SELECT DISTINCT hash, {field.name}::HUGEINT AS number FROM chain_{dataset.name})"""
    for dataset in DATASETS
    for field in dataset.schema
    if field.dataType in (LONG, WEI)
)


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily data quality as counts of duplicate, incomplete and malformed transactions."""
    return table_audits.transaction_quality(Snapshot(spark, folder).transactions())


TRANSACTION_QUALITY_REPORT_SQL = f"""
SELECT block_timestamp::DATE AS block_date, count(*) AS tx_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (NOT regexp_full_match(from_address, '0x[0-9a-f]{{40}}')
        OR NOT regexp_full_match(to_address, '0x[0-9a-f]{{40}}')) AS bad_address,
    count(*) FILTER (NOT regexp_full_match(input, '0x([0-9a-f][0-9a-f])*')) AS bad_input,
    count(*) FILTER ({sql.FEE_EXPR} IS NULL) AS missing_fee,
    count(*) FILTER (value IS NULL) AS missing_value,
    count(*) FILTER (receipt_gas_used > gas) AS gas_overrun
FROM (SELECT *, count(*) AS copies FROM {sql.STORED_TRANSACTIONS} GROUP BY ALL) GROUP BY 1"""


def missing_block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of block numbers that are missing from the block table, for backfilling."""
    snapshot = Snapshot(spark, folder)
    return table_audits.missing_ranges(snapshot.blocks(), snapshot.transactions())


MISSING_BLOCK_RANGES_SQL = """
SELECT *, last_missing - first_missing + 1 AS missing_count, (
    SELECT count(DISTINCT hash) FROM chain_transactions
    WHERE block_number BETWEEN first_missing AND last_missing) AS stranded_tx
FROM (
    SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing
    FROM chain_blocks)
WHERE first_missing <= last_missing"""


def block_transaction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the independently loaded block and transaction tables by block hash."""
    snapshot = Snapshot(spark, folder)
    return table_audits.reconcile_blocks(snapshot.blocks(), snapshot.transactions())


BLOCK_TRANSACTION_RECONCILIATION_SQL = f"""
SELECT coalesce(b.hash, t.block_hash) AS block_hash,
    coalesce(b.number, min(t.block_number)) AS block_number,
    b.transaction_count AS declared_count, count(t.hash) AS stored_count,
    b.gas_used AS declared_gas, coalesce(sum(t.receipt_gas_used), 0)::BIGINT AS stored_gas,
    CASE WHEN b.number IS NULL THEN 'no_block'
        WHEN declared_count IS NULL OR declared_gas IS NULL THEN 'undeclared'
        WHEN declared_count <> stored_count THEN 'count_mismatch'
        WHEN declared_gas <> stored_gas THEN 'gas_mismatch' ELSE 'ok' END AS verdict
FROM {sql.DISTINCT_BLOCKS} b FULL JOIN {sql.DISTINCT_TRANSACTIONS} t ON t.block_hash = b.hash
GROUP BY 1, b.number, b.transaction_count, b.gas_used"""


def cumulative_gas_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing transactions and bad receipts from mismatches in a block's cumulative gas."""
    return table_audits.cumulative_gas_breaks(Snapshot(spark, folder).transactions())


CUMULATIVE_GAS_AUDIT_SQL = f"""
SELECT hash, block_hash, transaction_index, lag(transaction_index) OVER w AS previous_index,
    lag(receipt_cumulative_gas_used, 1, 0) OVER w + receipt_gas_used AS expected_cumulative,
    receipt_cumulative_gas_used - expected_cumulative AS unexplained_gas
FROM {sql.DISTINCT_TRANSACTIONS}
WINDOW w AS (PARTITION BY block_hash ORDER BY transaction_index, hash)
QUALIFY unexplained_gas <> 0"""


def sender_nonce_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find skipped and reused nonces, which indicate missing or replaced transactions."""
    return table_audits.nonce_anomalies(Snapshot(spark, folder).transactions())


SENDER_NONCE_AUDIT_SQL = """
SELECT from_address, nonce, count(DISTINCT hash) AS tx_count, min(block_number) AS first_block,
    coalesce(nonce - lag(nonce) OVER (PARTITION BY from_address ORDER BY nonce) - 1, 0)
        AS skipped_before
FROM chain_transactions GROUP BY from_address, nonce QUALIFY tx_count > 1 OR skipped_before > 0"""


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report observed payload fields and types, including what ingestion drops and since when."""
    transactions, blocks = (
        schema_drift(Snapshot(spark, folder).records(), d) for d in DATASETS
    )
    return transactions.union(blocks)
