"""Compact transaction summaries for interactive charts: sketches and a weighted sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from weirflow.functions import transactions as tx
from weirflow.functions.amounts import wei_to_ether
from weirflow.functions.clock import utc_date
from weirflow.operators.copies import deduplicate_for_reuse
from weirflow.operators.ranking import top_k_per_key
from weirflow.operators.skew import find_frequent_values

# 2^14 registers take 16 KiB and give a standard error below 1%.
SKETCH_PRECISION = 14


def sender_sketches(transactions: DataFrame) -> DataFrame:
    """Return (block_date, sketch) with a reusable HyperLogLog sketch of each day's senders."""
    # Hash the address first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("from_address"), SKETCH_PRECISION)
    grouped_by_day = transactions.groupBy(
        utc_date("block_timestamp").alias("block_date")
    )
    return grouped_by_day.agg(sketch.alias("sketch"))


def active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct senders using only the daily sketches."""
    exploded = sketches.select("*", explode(sequence(lit(0), lit(6))).alias("age"))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        exploded.groupBy(date_add("block_date", col("age")).alias("block_date"))
        .agg(
            F.max(daily_estimate).alias("daily_senders"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("weekly_senders"),
        )
        .filter(col("daily_senders").isNotNull())
    )


def fee_quantiles(transactions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate p50, p90 and p99 fees per day and kind.

    Rows are not deduplicated. The relative rank error is at most 1/accuracy.
    """
    percentiles = (50, 90, 99)
    fees = percentile_approx(
        wei_to_ether(tx.fee()), [p / 100 for p in percentiles], accuracy
    )
    return (
        transactions.dropna(subset=["receipt_gas_used", "gas_price"])
        .groupBy(
            utc_date("block_timestamp").alias("block_date"), tx.kind().alias("kind")
        )
        .agg(
            count("*").alias("fee_count"),
            *(
                fees[i].alias(f"p{percentile}_fee_eth")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_recipients(transactions: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return recipients in at least 1/`inverse_support` of stored rows, with counts and the total.

    The first pass finds heavy-hitter candidates with a fixed number of counters. The second counts
    only those candidates, so counts are exact without storing or shuffling a counter per address.
    """
    recipient = col("to_address")
    txs_with_recipient = transactions.filter(recipient.isNotNull())
    candidates = find_frequent_values(
        txs_with_recipient, recipient, 1 / inverse_support
    )
    candidate = when(recipient.isin(list(candidates)), recipient).alias("to_address")
    counts = txs_with_recipient.groupBy(candidate).agg(
        count("*").alias("estimated_count")
    )
    return counts.withColumn(
        "total_count", expr("sum(estimated_count) OVER ()")
    ).filter(
        recipient.isNotNull()
        & (col("estimated_count") * inverse_support >= col("total_count"))
    )


def stratified_sample(transactions: DataFrame, sample_size: int = 50) -> DataFrame:
    """Sample the `sample_size` transactions with the lowest hashes per day and kind.

    Each row's weight scales the sample to its stratum's population. Hashes are uniformly
    distributed, so the sample is uniform as well as deterministic.
    """
    strata_cols = ["block_date", "kind"]
    output_cols = ["value", "gas_price", "receipt_gas_used"]
    day = utc_date("block_timestamp").alias("block_date")
    unique_txs = deduplicate_for_reuse(
        transactions, "hash", day, tx.kind().alias("kind"), *output_cols
    )
    populations = unique_txs.groupBy(*strata_cols).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(sample_size))
    sample = top_k_per_key(unique_txs, strata_cols, ["hash"], sample_size).join(
        populations, strata_cols
    )
    return sample.select("hash", *strata_cols, *output_cols, weight.alias("weight"))
