"""Streaming queries that run until caught up with the snapshot, then return their sink table."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, TRANSACTIONS
from weirflow.scratch import scratch_folder
from weirflow.sources.snapshot import Snapshot
from weirflow.sources.topics import FolderBroker
from weirflow.streaming import views
from weirflow.streaming.ingest import stream_valid_rows
from weirflow.streaming.replay import replay_in_bounded_batches
from weirflow.streaming.runner import cached
from weirflow.streaming.sinks import LiveView


def _run_until_caught_up(view: LiveView) -> DataFrame:
    return view.catch_up(scratch_folder(view.stream.sparkSession, "live"))


def stream_dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the at-least-once stream into a table with one row per transaction."""
    return _run_until_caught_up(
        views.first_copies(Snapshot(spark, folder).stream(TRANSACTIONS))
    )


STREAM_DEDUP_TRANSACTIONS_SQL = (
    f"SELECT {sql.TRANSACTION_COLUMNS} FROM {sql.DISTINCT_TRANSACTIONS}"
)


def stream_upsert_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each block; idempotent under redelivery and replay."""
    records = stream_valid_rows(Snapshot(spark, folder).broker(), BLOCKS)
    return _run_until_caught_up(views.latest_versions(records, BLOCKS))


STREAM_UPSERT_BLOCKS_SQL = f"""
SELECT {sql.BLOCK_COLUMNS}, broker_time AS updated_at
FROM {sql.valid_records(BLOCKS)} {sql.LATEST_PER_HASH}"""


def stream_join_transactions_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich live transactions with their block's miner and base fee, in either arrival order."""
    transactions, blocks = map(Snapshot(spark, folder).stream, (TRANSACTIONS, BLOCKS))
    return _run_until_caught_up(views.with_block_details(transactions, blocks))


STREAM_JOIN_TRANSACTIONS_BLOCKS_SQL = f"""
SELECT t.hash, block_hash, block_timestamp, gas_price, miner, base_fee_per_gas,
    gas_price - coalesce(base_fee_per_gas, 0) AS tip_per_gas
FROM {sql.DISTINCT_TRANSACTIONS} t
JOIN {sql.DISTINCT_BLOCKS} b ON b.hash = block_hash AND b."timestamp" = block_timestamp"""


def live_block_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both topics and report whether each block's header and transactions have arrived."""
    broker = Snapshot(spark, folder).broker()
    transactions = stream_valid_rows(broker, TRANSACTIONS, optional=[])
    blocks = stream_valid_rows(broker, BLOCKS, optional=["transaction_count"])
    return _run_until_caught_up(views.block_completeness(transactions, blocks))


LIVE_BLOCK_COMPLETENESS_SQL = f"""
SELECT block_hash, coalesce(seen, 0) AS seen_count, declared_count,
    CASE WHEN b.arrival IS NULL THEN 'no_block' WHEN declared_count IS NULL THEN 'undeclared'
        WHEN seen_count < declared_count THEN 'waiting'
        WHEN seen_count > declared_count THEN 'excess' ELSE 'complete' END AS status,
    greatest(t.arrival, b.arrival) AS last_arrival
FROM (
    SELECT block_hash, count(DISTINCT hash) AS seen, max(broker_time) AS arrival
    FROM {sql.valid_records(TRANSACTIONS)} GROUP BY 1) t
FULL JOIN (
    SELECT hash AS block_hash, max(transaction_count) AS declared_count, max(broker_time) AS arrival
    FROM {sql.valid_records(BLOCKS)} GROUP BY 1) b USING (block_hash)"""


def live_sliding_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gas prices and failures over a one-hour window that slides every ten minutes."""
    return _run_until_caught_up(
        views.sliding_gas_price(Snapshot(spark, folder).stream(TRANSACTIONS))
    )


LIVE_SLIDING_GAS_PRICE_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, block_timestamp) - to_minutes(age) AS window_start,
    count(*) AS tx_count, count(*) FILTER (receipt_status = 0) AS failed_count,
    min(gas_price) AS min_price, max(gas_price) AS max_price, avg(gas_price) AS avg_price
FROM (SELECT *, unnest(range(0, 60, 10)) AS age FROM {sql.DISTINCT_TRANSACTIONS}) GROUP BY 1"""


def live_sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each sender's activity with a 30-minute gap, to detect bots and batch payouts."""
    return _run_until_caught_up(
        views.sender_sessions(Snapshot(spark, folder).stream(TRANSACTIONS))
    )


LIVE_SENDER_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, block_timestamp - INTERVAL 30 MINUTE
        > lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS breaks
    FROM {sql.DISTINCT_TRANSACTIONS}),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY from_address ORDER BY block_timestamp)
        AS burst
    FROM paused)
SELECT from_address, min(block_timestamp) AS first_at, max(block_timestamp) AS last_at,
    count(*) AS tx_count, count(*) FILTER (receipt_status = 0) AS failed_count,
    {sql.total(sql.FEE_EXPR)} AS fee_wei
FROM numbered GROUP BY from_address, burst"""


def live_sender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each sender's running activity and spending totals and latest transaction."""
    return _run_until_caught_up(
        views.sender_totals(Snapshot(spark, folder).stream(TRANSACTIONS))
    )


LIVE_SENDER_TOTALS_SQL = f"""
SELECT from_address, count(*) AS tx_count, max(nonce) AS max_nonce,
    {sql.total(f"CASE WHEN {sql.NOT_FAILED_PREDICATE} THEN value END")} AS sent_wei,
    {sql.total(sql.FEE_EXPR)} AS fee_wei,
    last(hash ORDER BY block_timestamp, block_number, transaction_index, hash) AS last_hash,
    max(block_timestamp) AS last_at
FROM {sql.DISTINCT_TRANSACTIONS} GROUP BY 1"""


def live_new_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders in the stream whose address does not appear in any stored transaction."""
    snapshot = Snapshot(spark, folder)
    known_addresses = views.get_known_addresses(snapshot.transactions())
    stream = stream_valid_rows(snapshot.broker(), TRANSACTIONS, optional=[])
    with cached(known_addresses):
        return _run_until_caught_up(views.new_senders(stream, known_addresses))


LIVE_NEW_SENDERS_SQL = f"""
SELECT from_address, min(block_timestamp) AS first_at,
    first(hash ORDER BY block_timestamp, block_number, transaction_index, hash) AS first_hash
FROM {sql.valid_records(TRANSACTIONS)}
ANTI JOIN (SELECT unnest([from_address, to_address]) AS address FROM chain_transactions)
    ON address = from_address
GROUP BY 1"""


def live_throughput_with_cutoff(
    spark: SparkSession, folder: str, max_records: int = 500_000
) -> DataFrame:
    """Compute live hourly throughput, using a one-hour watermark to bound state.

    Which records are late depends on arrival order, so the topic is replayed in that order, in
    micro-batches of at most one day and `max_records` records.
    """
    run_dir = scratch_folder(spark, "live")
    broker = FolderBroker(spark, f"{run_dir}/topics")
    view = views.hourly_throughput(
        stream_valid_rows(broker, TRANSACTIONS, ["receipt_gas_used"])
    )
    records = Snapshot(spark, folder).broker().read(TRANSACTIONS.topic)
    query = view.start(run_dir, interval="50 milliseconds")
    try:
        for _ in replay_in_bounded_batches(records, broker, max_records):
            query.processAllAvailable()
        # An in-flight trigger may have ended the last wait before the final batch was processed.
        query.processAllAvailable()
    finally:
        query.stop()
    return view.read(run_dir)
