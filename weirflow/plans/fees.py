"""Reports on fees and gas prices."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import fees
from weirflow.plans import sql_parts as sql
from weirflow.sources.snapshot import Snapshot

_PRICED = f"""(
    SELECT *, date_trunc('hour', block_timestamp) AS bucket_start
    FROM {sql.DISTINCT_TRANSACTIONS} WHERE gas_price IS NOT NULL)"""


def transaction_fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Split each transaction's fee into the burned amount and the miner's tip."""
    snapshot = Snapshot(spark, folder)
    return fees.fee_breakdown(snapshot.transactions(), snapshot.blocks())


TRANSACTION_FEE_BREAKDOWN_SQL = f"""
SELECT t.hash, block_number, miner, {sql.FEE_EXPR}::DECIMAL(38, 0) AS fee_wei,
    CASE WHEN b.hash IS NOT NULL
        THEN receipt_gas_used::HUGEINT * coalesce(base_fee_per_gas, 0) END::DECIMAL(38, 0)
        AS burned_wei,
    fee_wei - burned_wei AS tip_wei
FROM {sql.DISTINCT_TRANSACTIONS} t LEFT JOIN {sql.DISTINCT_BLOCKS} b ON b.hash = t.block_hash"""


def daily_fee_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily base fee range and wei burned, with a running total."""
    return fees.daily_burn(Snapshot(spark, folder).blocks())


DAILY_FEE_BURN_SQL = f"""
SELECT block_date, fees[1] AS open_base_fee, fees[-1] AS close_base_fee,
    list_min(fees) AS low_base_fee, list_max(fees) AS high_base_fee, burned_wei,
    sum(burned_wei) OVER (ORDER BY block_date) AS cumulative_burned_wei
FROM (
    SELECT "timestamp"::DATE AS block_date,
        list(base_fee_per_gas ORDER BY "timestamp", number, hash)
            FILTER (base_fee_per_gas IS NOT NULL) AS fees,
        {sql.total("gas_used::HUGEINT * base_fee_per_gas")} AS burned_wei
    FROM {sql.DISTINCT_BLOCKS} GROUP BY 1)"""


def hourly_gas_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact gas price percentiles for each hour."""
    return fees.hourly_price_percentiles(Snapshot(spark, folder).transactions())


HOURLY_GAS_PRICE_PERCENTILES_SQL = f"""
SELECT bucket_start, count(*) AS tx_count,
    {sql.percentile("gas_price", 10)} AS p10_price, {sql.percentile("gas_price", 50)} AS p50_price,
    {sql.percentile("gas_price", 90)} AS p90_price, {sql.percentile("gas_price", 99)} AS p99_price,
    sum({sql.FEE_EXPR}) / nullif(sum(receipt_gas_used), 0) AS weighted_price
FROM {_PRICED} GROUP BY 1"""


def cost_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled hourly fees with a 24-hour moving average and its day-over-day ratio."""
    return fees.moving_average(Snapshot(spark, folder).transactions())


COST_MOVING_AVERAGE_SQL = f"""
WITH paid AS (
    SELECT date_trunc('hour', block_timestamp) AS paid_in, {sql.FEE_EXPR} / 1e18 AS fee
    FROM {sql.DISTINCT_TRANSACTIONS}),
hours AS (
    SELECT unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 HOUR)) AS bucket_start
    FROM paid),
series AS (
    SELECT bucket_start, count(*) FILTER (paid_in = bucket_start) AS tx_count,
        avg(fee) FILTER (paid_in = bucket_start) AS avg_fee_eth, avg(fee) AS trailing_fee_eth
    FROM hours LEFT JOIN paid ON paid_in BETWEEN bucket_start - INTERVAL 23 HOUR AND bucket_start
    GROUP BY 1)
SELECT *, trailing_fee_eth / nullif(lag(trailing_fee_eth, 24) OVER (ORDER BY bucket_start), 0)
    AS day_change
FROM series"""


def cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of counts, fees and values by date, kind and outcome for dashboard filters."""
    return fees.cost_cube(Snapshot(spark, folder).transactions())


COST_CUBE_SQL = f"""
SELECT coalesce(d, 'all') AS block_day, coalesce(k, 'all') AS kind, coalesce(o, 'all') AS outcome,
    count(*) AS tx_count, count(DISTINCT from_address) AS sender_count,
    {sql.total(sql.FEE_EXPR)} AS fee_wei, {sql.total("value")} AS value_wei
FROM (
    SELECT *, strftime(block_timestamp, '%Y-%m-%d') AS d, {sql.TRANSACTION_KIND_EXPR} AS k,
        CASE receipt_status WHEN 0 THEN 'failed' WHEN 1 THEN 'success' ELSE 'unknown' END AS o
    FROM {sql.DISTINCT_TRANSACTIONS})
GROUP BY CUBE (d, k, o) HAVING count(*) > 0"""


def fee_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fee histogram for each transaction kind, binned by order of magnitude."""
    return fees.fee_histogram(Snapshot(spark, folder).transactions())


FEE_HISTOGRAM_SQL = f"""
SELECT kind, bin_floor_wei, count(*) AS tx_count, {sql.total("fee")} AS fee_wei,
    sum(count(*)) OVER (PARTITION BY kind ORDER BY bin_floor_wei)
        / sum(count(*)) OVER (PARTITION BY kind) AS cumulative_share
FROM (
    SELECT {sql.TRANSACTION_KIND_EXPR} AS kind, {sql.FEE_EXPR} AS fee,
        (least(fee, 1) || repeat('0', length(fee::VARCHAR) - 1))::DECIMAL(38, 0) AS bin_floor_wei
    FROM {sql.DISTINCT_TRANSACTIONS} WHERE fee IS NOT NULL)
GROUP BY 1, 2"""


def gas_price_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a gas price per block height from the previous 20 and flag whether it sufficed."""
    return fees.price_suggestions(Snapshot(spark, folder).transactions())


GAS_PRICE_SUGGESTION_SQL = """
SELECT block_number, floor_price, coalesce(len(recent), 0) AS history_count,
    list_sort(recent)[(3 * history_count + 4) // 5] AS suggested_price,
    suggested_price >= floor_price AS sufficient
FROM (
    SELECT block_number, min(gas_price) AS floor_price,
        list(min(gas_price)) OVER (ORDER BY block_number RANGE BETWEEN 20 PRECEDING AND 1 PRECEDING)
            AS recent
    FROM chain_transactions WHERE gas_price > 0 GROUP BY 1)"""


def overpaid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions with a gas price over 10x the hourly median, which skew the average."""
    return fees.overpaid(Snapshot(spark, folder).transactions())


OVERPAID_TRANSACTIONS_SQL = f"""
SELECT hash, from_address, block_timestamp, gas_price, median_price,
    (receipt_gas_used::HUGEINT * (gas_price - median_price))::DECIMAL(38, 0) AS excess_wei
FROM {_PRICED} JOIN (
    SELECT bucket_start, {sql.percentile("gas_price", 50)} AS median_price FROM {_PRICED} GROUP BY 1
) USING (bucket_start)
WHERE gas_price > median_price::HUGEINT * 10"""
