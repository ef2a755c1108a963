"""Reports on contracts and contract calls."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import contracts
from weirflow.plans import sql_parts as sql
from weirflow.sources.snapshot import Snapshot


def top_gas_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten recipients by gas used for each day."""
    return contracts.top_gas_consumers(Snapshot(spark, folder).transactions())


TOP_GAS_CONSUMERS_SQL = f"""
SELECT block_date,
    row_number() OVER (PARTITION BY block_date ORDER BY gas_used DESC, to_address) AS place,
    to_address, tx_count, sender_count, gas_used,
    gas_used / nullif(sum(gas_used) OVER (PARTITION BY block_date), 0) AS gas_share
FROM (
    SELECT block_timestamp::DATE AS block_date, to_address, count(*) AS tx_count,
        count(DISTINCT from_address) AS sender_count, sum(receipt_gas_used)::BIGINT AS gas_used
    FROM {sql.DISTINCT_TRANSACTIONS}
    WHERE to_address IS NOT NULL AND receipt_gas_used IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10"""


def contract_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deployed contract with its creator, first call time and usage counts."""
    return contracts.adoption(Snapshot(spark, folder).transactions())


CONTRACT_ADOPTION_SQL = f"""
WITH created AS (
    SELECT receipt_contract_address AS contract_address, from_address AS creator,
        block_timestamp AS created_at
    FROM {sql.DISTINCT_TRANSACTIONS}
    WHERE to_address IS NULL AND contract_address IS NOT NULL AND {sql.NOT_FAILED_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY block_timestamp, hash) = 1)
SELECT contract_address, creator, created_at, count(hash) AS call_count,
    count(*) FILTER (receipt_status = 0) AS failed_calls,
    count(DISTINCT from_address) AS caller_count, min(block_timestamp) AS first_call_at
FROM created
LEFT JOIN {sql.DISTINCT_TRANSACTIONS}
    ON to_address = contract_address AND block_timestamp >= created_at
GROUP BY 1, 2, 3"""


def method_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls by contract and method, with failure rate and fees spent on failed calls."""
    return contracts.method_usage(Snapshot(spark, folder).transactions())


METHOD_USAGE_SQL = f"""
SELECT to_address, lower(left(input, 10)) AS selector, count(*) AS call_count,
    count(DISTINCT from_address) AS caller_count, avg((receipt_status = 0)::INT) AS failure_rate,
    avg(receipt_gas_used) AS avg_gas_used,
    {sql.total(f"CASE WHEN receipt_status = 0 THEN {sql.FEE_EXPR} END")} AS wasted_fee_wei
FROM {sql.DISTINCT_TRANSACTIONS}
WHERE to_address IS NOT NULL AND regexp_matches(input, '^0x[0-9a-fA-F]{{8}}') GROUP BY 1, 2"""


def token_transfer_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token transfers from calldata, preserving exact amounts."""
    return contracts.token_transfers(Snapshot(spark, folder).transactions())


TOKEN_TRANSFER_EXTRACT_SQL = f"""
SELECT hash, block_timestamp, to_address AS token_address, from_address AS sender,
    '0x' || lower(input[35:74]) AS recipient,
    CASE WHEN input[75:106] = repeat('0', 32) THEN try((
        ('0x' || input[107:122])::UBIGINT::HUGEINT * 18446744073709551616
        + ('0x' || input[123:138])::UBIGINT)::DECIMAL(38, 0)) END AS amount
FROM {sql.DISTINCT_TRANSACTIONS}
WHERE to_address IS NOT NULL AND {sql.NOT_FAILED_PREDICATE}
    AND regexp_matches(lower(input), '^0xa9059cbb[0-9a-f]{{128}}')"""


def contract_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's five most similar contracts by Jaccard similarity of callers."""
    return contracts.audience_overlap(Snapshot(spark, folder).transactions())


CONTRACT_AUDIENCE_OVERLAP_SQL = """
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY to_address) AS callers
    FROM (
        SELECT DISTINCT to_address, from_address FROM chain_transactions
        WHERE to_address IS NOT NULL AND input <> '0x')),
pairs AS (
    SELECT a.to_address AS contract_address, b.to_address AS other_address,
        count(*) AS shared_callers, count(*) / (a.callers + b.callers - count(*)) AS similarity
    FROM calls a JOIN calls b ON a.from_address = b.from_address AND a.to_address <> b.to_address
    GROUP BY 1, 2, a.callers, b.callers HAVING count(*) >= 2)
SELECT contract_address,
    row_number() OVER (PARTITION BY contract_address ORDER BY similarity DESC, other_address)
        AS place,
    other_address, shared_callers, similarity
FROM pairs QUALIFY place <= 5"""
