"""Approximate aggregates and samples for interactive charts."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics import summaries
from weirflow.plans import sql_parts as sql
from weirflow.scratch import materialize
from weirflow.sources.snapshot import Snapshot


def approx_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily sender sketches and estimate daily and seven-day distinct counts."""
    sketches = summaries.sender_sketches(Snapshot(spark, folder).transactions())
    return summaries.active_senders(materialize(sketches, "sender-sketches"))


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fee quantiles per day and transaction kind, since outliers skew the mean."""
    return summaries.fee_quantiles(Snapshot(spark, folder).transactions())


def approx_heavy_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter recipients (at least 0.5% of rows) without counting every address."""
    return summaries.heavy_recipients(Snapshot(spark, folder).transactions())


APPROX_HEAVY_RECIPIENTS_SQL = """
SELECT to_address, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM chain_transactions WHERE to_address IS NOT NULL
GROUP BY 1 QUALIFY estimated_count * 200 >= total_count"""


def stratified_transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 50 transactions per day and kind."""
    return summaries.stratified_sample(Snapshot(spark, folder).transactions())


STRATIFIED_TRANSACTION_SAMPLE_SQL = f"""
SELECT hash, block_timestamp::DATE AS block_date, {sql.TRANSACTION_KIND_EXPR} AS kind, value, gas_price,
    receipt_gas_used, greatest(count(*) OVER (PARTITION BY block_date, kind) / 50, 1) AS weight
FROM {sql.DISTINCT_TRANSACTIONS}
QUALIFY row_number() OVER (PARTITION BY block_date, kind ORDER BY hash) <= 50"""
