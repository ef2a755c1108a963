"""Address activity reports."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import addresses
from weirflow.plans import sql_parts as sql
from weirflow.sources.snapshot import Snapshot


def address_daily_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each address's exact daily inflow, outflow, fees and running net position in wei."""
    return addresses.daily_ledger(Snapshot(spark, folder).transactions())


ADDRESS_DAILY_LEDGER_SQL = f"""
WITH moves AS (
    SELECT block_timestamp::DATE AS block_date, from_address, {sql.FEE_EXPR} AS fee,
        coalesce(to_address, receipt_contract_address) AS recipient,
        CASE WHEN {sql.NOT_FAILED_PREDICATE} THEN value END AS moved
    FROM {sql.DISTINCT_TRANSACTIONS}),
days AS (
    SELECT address, block_date, {sql.total("received")} AS received_wei,
        {sql.total("sent")} AS sent_wei, {sql.total("fee")} AS fee_wei
    FROM (
        SELECT from_address AS address, block_date, moved AS sent, fee FROM moves
        UNION ALL BY NAME
        SELECT recipient AS address, block_date, moved AS received FROM moves)
    WHERE address IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(received_wei - sent_wei - fee_wei) OVER (PARTITION BY address ORDER BY block_date)
    AS running_net_wei
FROM days"""


def daily_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily counts of active and new addresses, with the cumulative total."""
    return addresses.daily_activity(Snapshot(spark, folder).transactions())


DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH visits AS (
    SELECT *, min(block_date) OVER (PARTITION BY address) AS first_date
    FROM (
        SELECT block_timestamp::DATE AS block_date, unnest([from_address, to_address]) AS address,
            unnest([true, false]) AS sent
        FROM {sql.STORED_TRANSACTIONS}))
SELECT block_date, count(DISTINCT address) FILTER (sent) AS sender_count,
    count(DISTINCT address) FILTER (NOT sent) AS recipient_count,
    count(DISTINCT address) AS active_count,
    count(DISTINCT address) FILTER (block_date = first_date) AS new_count,
    (SELECT count(DISTINCT address) FROM visits e WHERE e.block_date <= v.block_date)
        AS cumulative_count
FROM visits v GROUP BY block_date"""


def sender_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sender retention, with cohorts defined by first transaction date."""
    return addresses.retention_cohorts(Snapshot(spark, folder).transactions())


SENDER_RETENTION_COHORTS_SQL = f"""
WITH members AS (
    SELECT from_address, min(block_timestamp::DATE) AS cohort_date,
        count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM {sql.STORED_TRANSACTIONS} GROUP BY 1)
SELECT cohort_date, block_timestamp::DATE - cohort_date AS days_since,
    count(DISTINCT from_address) AS active_senders, cohort_size,
    active_senders / cohort_size AS retention
FROM {sql.STORED_TRANSACTIONS} JOIN members USING (from_address) GROUP BY 1, 2, cohort_size"""
