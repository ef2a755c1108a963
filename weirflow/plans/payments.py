"""Reports on payments and the payment graph."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import payments
from weirflow.plans import sql_parts as sql
from weirflow.sources.snapshot import Snapshot


def largest_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 largest ether transfers per day."""
    return payments.largest_transfers(Snapshot(spark, folder).transactions())


LARGEST_TRANSFERS_SQL = f"""
SELECT block_timestamp::DATE AS block_date,
    row_number() OVER (PARTITION BY block_date ORDER BY value DESC, hash) AS place,
    hash, from_address, to_address, value
FROM {sql.DISTINCT_TRANSACTIONS} WHERE value > 0 AND {sql.NOT_FAILED_PREDICATE} QUALIFY place <= 20"""


def round_trip_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments followed by a return payment within 24 hours, a sign of inflated volume."""
    return payments.returned_payments(Snapshot(spark, folder).transactions())


ROUND_TRIP_TRANSFERS_SQL = f"""
SELECT p.hash, p.from_address, p.to_address, p.value,
    r.hash AS return_hash, r.value AS return_value,
    (epoch_us(r.block_timestamp) - epoch_us(p.block_timestamp)) / 1e6 AS gap_seconds
FROM {sql.PAYMENTS} p JOIN {sql.PAYMENTS} r
    ON r.from_address = p.to_address AND r.to_address = p.from_address
WHERE gap_seconds > 0 AND gap_seconds <= 86400
QUALIFY row_number() OVER (PARTITION BY p.hash ORDER BY r.block_timestamp, r.hash) = 1"""


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each address in the payment graph using 20 iterations of PageRank."""
    return payments.rank_addresses(Snapshot(spark, folder).transactions())


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the payment graph's connected components to identify isolated groups of addresses."""
    return payments.address_components(Snapshot(spark, folder).transactions())


def address_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of addresses that mostly pay each other."""
    return payments.address_communities(Snapshot(spark, folder).transactions())


def trace_miner_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the earliest time miners' ether could reach each address via time-ordered payments."""
    snapshot = Snapshot(spark, folder)
    return payments.trace_miner_funds(snapshot.transactions(), snapshot.blocks())


TRACE_MINER_FUNDS_SQL = f"""
WITH RECURSIVE paid AS MATERIALIZED (
    SELECT hash, from_address, to_address, block_timestamp FROM {sql.PAYMENTS}),
miners AS (SELECT miner FROM chain_blocks WHERE miner IS NOT NULL),
trails AS (
    FROM paid WHERE from_address IN (FROM miners)
    UNION
    SELECT p.* FROM trails t JOIN paid p
        ON p.from_address = t.to_address AND p.block_timestamp > t.block_timestamp)
SELECT to_address AS address, block_timestamp AS reached_at, hash AS via_hash,
    from_address AS via_address
FROM trails WHERE to_address NOT IN (FROM miners)
QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, hash) = 1"""


def funding_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each address's first-funder chain to its root to group accounts by funding source."""
    return payments.funding_roots(Snapshot(spark, folder).transactions())


FUNDING_ROOTS_SQL = f"""
WITH RECURSIVE funders AS MATERIALIZED (
    SELECT address, nullif(from_address, address) AS funder
    FROM (SELECT *, unnest([from_address, to_address]) AS address FROM {sql.PAYMENTS})
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY block_timestamp, block_number, transaction_index, hash) = 1),
families AS (
    SELECT *, address AS root_address, 0::BIGINT AS depth FROM funders WHERE funder IS NULL
    UNION ALL
    SELECT f.*, root_address, depth + 1 FROM funders f JOIN families ON f.funder = families.address)
SELECT *, count(*) OVER (PARTITION BY root_address) AS family_size FROM families"""
