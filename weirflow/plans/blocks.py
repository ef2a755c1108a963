"""Reports on miners and chain structure."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import blocks
from weirflow.analytics.chain import resolve_main_chain
from weirflow.plans import sql_parts as sql
from weirflow.sources.snapshot import Snapshot


def miner_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank miners by daily block count, with their block share, empty blocks and tips."""
    snapshot = Snapshot(spark, folder)
    return blocks.miner_shares(snapshot.blocks(), snapshot.transactions())


MINER_DAILY_SHARE_SQL = f"""
SELECT block_date, miner, block_count, empty_blocks,
    block_count / sum(block_count) OVER (PARTITION BY block_date) AS block_share,
    rank() OVER (PARTITION BY block_date ORDER BY block_count DESC) AS miner_rank, tips_wei
FROM (
    SELECT "timestamp"::DATE AS block_date, miner, count(DISTINCT b.hash) AS block_count,
        count(DISTINCT b.hash) FILTER (transaction_count = 0) AS empty_blocks,
        {sql.total("receipt_gas_used::HUGEINT * (gas_price - coalesce(base_fee_per_gas, 0))")}
            AS tips_wei
    FROM {sql.DISTINCT_BLOCKS} b LEFT JOIN {sql.DISTINCT_TRANSACTIONS} t ON t.block_hash = b.hash
    WHERE miner IS NOT NULL GROUP BY 1, 2)"""


def block_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily block interval statistics and the implied hash rate."""
    return blocks.interval_stats(Snapshot(spark, folder).blocks())


BLOCK_INTERVAL_STATS_SQL = f"""
SELECT block_date, count(*) AS interval_count, avg(micros) / 1e6 AS avg_seconds,
    {sql.percentile("micros", 50)} / 1e6 AS median_seconds, max(micros) / 1e6 AS max_seconds,
    CASE WHEN sum(worked) > 0 THEN sum(difficulty)::DOUBLE / (sum(worked) / 1e6) END AS hash_rate
FROM (
    SELECT c."timestamp"::DATE AS block_date, c.difficulty,
        epoch_us(c."timestamp") - epoch_us(p."timestamp") AS micros,
        CASE WHEN c.difficulty IS NOT NULL THEN micros END AS worked
    FROM {sql.DISTINCT_BLOCKS} c JOIN {sql.DISTINCT_BLOCKS} p ON p.hash = c.parent_hash)
GROUP BY 1"""


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive nearly full blocks and the peak base fee of each run."""
    return blocks.congestion_episodes(Snapshot(spark, folder).blocks())


CONGESTION_EPISODES_SQL = f"""
SELECT min(number) AS first_block, max(number) AS last_block, count(*) AS block_count,
    min("timestamp") AS started_at, max("timestamp") AS ended_at,
    max(base_fee_per_gas) AS peak_base_fee
FROM (
    SELECT *, number - dense_rank() OVER (ORDER BY number) AS run FROM {sql.DISTINCT_BLOCKS}
    WHERE gas_limit > 0 AND gas_used::HUGEINT * 10 >= gas_limit::HUGEINT * 9)
GROUP BY run"""


def main_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each block as main-chain or orphaned and count its confirmations."""
    return resolve_main_chain(Snapshot(spark, folder).blocks())


MAIN_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT c.hash, c.number, c.total_difficulty, p.hash AS parent
    FROM {sql.DISTINCT_BLOCKS} c
    LEFT JOIN {sql.DISTINCT_BLOCKS} p ON p.hash = c.parent_hash AND p.number < c.number),
trees AS (
    SELECT hash, hash AS root_hash FROM linked WHERE parent IS NULL
    UNION ALL SELECT c.hash, root_hash FROM linked c JOIN trees ON c.parent = trees.hash),
heads AS MATERIALIZED (
    SELECT root_hash, hash AS head_hash, number AS head_number FROM trees JOIN linked USING (hash)
    QUALIFY row_number() OVER (
        PARTITION BY root_hash ORDER BY number DESC, total_difficulty DESC NULLS LAST, hash) = 1),
main_chain AS (
    SELECT head_hash AS hash FROM heads
    UNION ALL SELECT parent FROM main_chain JOIN linked USING (hash) WHERE parent IS NOT NULL)
SELECT linked.hash, number, root_hash, head_hash, main_chain.hash IS NOT NULL AS on_main,
    CASE WHEN on_main THEN head_number - number END AS confirmations
FROM linked JOIN trees USING (hash) JOIN heads USING (root_hash)
LEFT JOIN main_chain ON main_chain.hash = linked.hash"""
