"""Maintenance queries that backfill, update and deduplicate the stored history."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.jobs.archive import build_archive_report, archive_transactions
from weirflow.jobs.daily_cost import DailyCostTable
from weirflow.jobs.merge import insert_missing, upsert_records
from weirflow.jobs.rollback import StoredChain
from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, TRANSACTIONS
from weirflow.scratch import scratch_folder
from weirflow.sources.exports import read_export
from weirflow.sources.snapshot import Snapshot


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic's latest version of each transaction and return the updated history."""
    snapshot = Snapshot(spark, folder)
    path = scratch_folder(spark, "transactions")
    return upsert_records(
        snapshot.transactions(), snapshot.records(), TRANSACTIONS, path
    ).read()


UPSERT_TRANSACTIONS_SQL = f"""
WITH history AS (SELECT {sql.TRANSACTION_COLUMNS} FROM {sql.DISTINCT_TRANSACTIONS}),
newest AS (
    SELECT {sql.TRANSACTION_COLUMNS} FROM {sql.valid_records(TRANSACTIONS)} {sql.LATEST_PER_HASH}),
changed AS (FROM newest EXCEPT FROM history)
SELECT *, if(hash IN (SELECT hash FROM history), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM history WHERE hash NOT IN (SELECT hash FROM changed)"""


def backfill_missing_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing blocks from the export and return all blocks with their origin."""
    snapshot = Snapshot(spark, folder)
    path = scratch_folder(spark, "backfill")
    exported_blocks = read_export(spark, snapshot.unpack_export(BLOCKS), BLOCKS)
    return insert_missing(snapshot.blocks(), exported_blocks, BLOCKS, path).read()


BACKFILL_MISSING_BLOCKS_SQL = f"""
SELECT {sql.BLOCK_COLUMNS}, 'stored' AS origin FROM {sql.DISTINCT_BLOCKS}
UNION ALL
SELECT max(COLUMNS(*)), 'export' FROM (SELECT {sql.BLOCK_COLUMNS} FROM {sql.valid_lines(BLOCKS)})
WHERE hash NOT IN (SELECT hash FROM chain_blocks) GROUP BY hash"""


def compact_transaction_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive deduplicated transactions by date and return daily totals and duplicate counts."""
    transactions = Snapshot(spark, folder).transactions()
    archive = archive_transactions(transactions, scratch_folder(spark, "archive"))
    return build_archive_report(transactions, archive)


COMPACT_TRANSACTION_ARCHIVE_SQL = f"""
SELECT block_timestamp::DATE AS block_date, count(*) AS tx_count,
    sum(copies - 1)::BIGINT AS removed_rows, min(block_number) AS first_block,
    max(block_number) AS last_block, {sql.total("value")} AS value_wei
FROM (SELECT *, count(*) AS copies FROM {sql.STORED_TRANSACTIONS} GROUP BY ALL) GROUP BY 1"""


def incremental_cost_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily cost table, then refresh only the days with new transactions in the topic."""
    snapshot = Snapshot(spark, folder)
    table = DailyCostTable(snapshot.transactions(), scratch_folder(spark, "daily-cost"))
    table.follow(snapshot.broker())
    return table.read()


INCREMENTAL_COST_REFRESH_SQL = f"""
SELECT date_trunc('day', block_timestamp)::TIMESTAMP AS bucket_start, {sql.COST_METRICS},
    bool_or(added) AS refreshed
FROM (
    SELECT {sql.TRANSACTION_COLUMNS}, false AS added FROM {sql.DISTINCT_TRANSACTIONS}
    UNION ALL
    SELECT {sql.TRANSACTION_COLUMNS}, true FROM {sql.valid_records(TRANSACTIONS)}
    WHERE hash NOT IN (SELECT hash FROM chain_transactions) {sql.LATEST_PER_HASH})
GROUP BY 1"""


def abandoned_block_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back abandoned blocks and their transactions; report rows kept and removed per day."""
    snapshot = Snapshot(spark, folder)
    chain = StoredChain(
        snapshot.blocks(), snapshot.transactions(), scratch_folder(spark, "chain")
    )
    chain.roll_back()
    return chain.report()
