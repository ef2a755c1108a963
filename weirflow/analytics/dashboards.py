"""Metrics for the transaction cost and block performance dashboards.

The same functions run on stored tables, a topic's full history and live streams. They aggregate
every input row, so deduplication is left to the caller.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from weirflow.functions import clock
from weirflow.functions.amounts import to_decimal, mean, mean_in_ether, safe_divide
from weirflow.functions.transactions import fee
from weirflow.schemas import BLOCKS, TRANSACTIONS, Dataset

COST_TOTAL_COLUMNS = ["tx_count", "fee_wei", "fee_count", "value_wei", "value_count"]


def _buckets(time_col: str, bucket: int | None) -> list[Column]:
    return (
        [clock.truncate_to_period(time_col, bucket).alias("bucket_start")]
        if bucket
        else []
    )


def cost_totals(transactions: DataFrame, bucket: int | None = clock.DAY) -> DataFrame:
    """Compute sums and counts for the cost dashboard. Unlike averages, these are additive."""
    return transactions.groupBy(*_buckets("block_timestamp", bucket)).agg(
        count("*").alias("tx_count"),
        F.sum(fee()).alias("fee_wei"),
        count(fee()).alias("fee_count"),
        F.sum("value").alias("value_wei"),
        count("value").alias("value_count"),
    )


def cost_averages() -> list[Column]:
    """Return expressions that derive the dashboard metrics from the `cost_totals` columns."""
    return [
        col("tx_count"),
        mean_in_ether(col("fee_wei"), col("fee_count")).alias("avg_fee_eth"),
        mean_in_ether(col("value_wei"), col("value_count")).alias("avg_value_eth"),
    ]


def transaction_cost(
    transactions: DataFrame, bucket: int | None = clock.DAY
) -> DataFrame:
    """Compute the transaction count, mean fee and mean value in ether per UTC time bucket.

    Failed transactions are included because they also pay fees. Each mean ignores its own nulls,
    is computed exactly and is then truncated to whole gwei. `bucket` is in microseconds; pass None
    for a global aggregate.
    """
    bucket_cols = ["bucket_start"] if bucket else []
    return cost_totals(transactions, bucket).select(*bucket_cols, *cost_averages())


def block_metrics(blocks: DataFrame, bucket: int | None = clock.HOUR) -> DataFrame:
    """Aggregate throughput, size, gas usage, difficulty and base fee per UTC time bucket.

    Pass `bucket=None` for a global aggregate.
    """
    return blocks.groupBy(*_buckets("timestamp", bucket)).agg(
        count("*").alias("block_count"),
        F.sum("transaction_count").alias("tx_count"),
        mean("transaction_count").alias("avg_tx_per_block"),
        mean("size").alias("avg_size"),
        safe_divide(
            F.sum(to_decimal("gas_used")), F.sum(to_decimal("gas_limit"))
        ).alias("gas_utilization"),
        F.max("difficulty").alias("max_difficulty"),
        mean("base_fee_per_gas").alias("avg_base_fee"),
    )


@dataclass(frozen=True)
class Dashboard:
    """A dashboard definition: dataset, optional columns to read, aggregation and bucket size."""

    dataset: Dataset
    inputs: list[str]
    figures: Callable[[DataFrame, int | None], DataFrame]
    bucket: int | None

    @property
    def columns(self) -> list[str]:
        return [self.dataset.time_column, *self.inputs]

    def per(self, bucket: int | None) -> "Dashboard":
        return replace(self, bucket=bucket)

    def compute(self, df: DataFrame) -> DataFrame:
        return self.figures(df, self.bucket)


COST_DASHBOARD = Dashboard(
    TRANSACTIONS,
    ["value", "gas_price", "receipt_gas_used"],
    transaction_cost,
    clock.DAY,
)
BLOCK_DASHBOARD = Dashboard(
    BLOCKS,
    [
        "difficulty",
        "size",
        "gas_limit",
        "gas_used",
        "transaction_count",
        "base_fee_per_gas",
    ],
    block_metrics,
    clock.HOUR,
)
