"""Miner share, block interval and congestion reports. Each report deduplicates its input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, explode, lit, when

from weirflow.functions import clock
from weirflow.functions.amounts import to_decimal, zero_if_null, safe_divide, total
from weirflow.functions.transactions import fee
from weirflow.operators.copies import deduplicate_by_key
from weirflow.operators.ordered import integer_chunk, look_back
from weirflow.operators.percentiles import exact_percentiles
from weirflow.operators.skew import HotKeys
from weirflow.scratch import materialize


def miner_shares(blocks_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return each miner's daily block count, empty block count, block share, rank and tips."""
    # Tips are fees minus gas times the base fee, so transactions can be aggregated before the join.
    receipts_df = transactions_df.dropna(subset=["receipt_gas_used", "gas_price"])
    block_fees_df = (
        deduplicate_by_key(receipts_df, "block_hash", "receipt_gas_used", "gas_price")
        .groupBy(col("block_hash").alias("hash"))
        .agg(total(fee()).alias("fees"), total("receipt_gas_used").alias("gas"))
    )
    mined_blocks_df = deduplicate_by_key(
        blocks_df.filter(col("miner").isNotNull()),
        "hash",
        clock.utc_date("timestamp").alias("block_date"),
        "miner",
        "transaction_count",
        zero_if_null("base_fee_per_gas").alias("base_fee"),
    )
    miner_totals_df = (
        mined_blocks_df.join(block_fees_df, "hash", "left")
        .groupBy("block_date", "miner")
        .agg(
            count("*").alias("block_count"),
            count_if(col("transaction_count") == 0).alias("empty_blocks"),
            total(col("fees") - col("gas") * to_decimal("base_fee")).alias("tips_wei"),
        )
    )
    return miner_totals_df.join(
        _rank_block_counts(mined_blocks_df), ["block_date", "block_count"]
    ).select(
        "block_date",
        "miner",
        "block_count",
        "empty_blocks",
        "block_share",
        "miner_rank",
        "tips_wei",
    )


def _rank_block_counts(mined_blocks_df: DataFrame) -> DataFrame:
    """Return the daily block share and rank for each distinct per-miner block count.

    With n blocks there are fewer than sqrt(2n) distinct counts, so each daily window partition
    stays small regardless of the number of miners.
    """
    histogram_df = (
        mined_blocks_df.groupBy("block_date", "miner")
        .agg(count("*").alias("block_count"))
        .groupBy("block_date", "block_count")
        .agg(count("*").alias("miners"))
    )
    day_window = Window.partitionBy("block_date")
    higher_ranked_miners = F.sum("miners").over(
        day_window.orderBy(desc("block_count"))
    ) - col("miners")
    daily_block_count = F.sum(col("block_count") * col("miners")).over(day_window)
    return histogram_df.select(
        "block_date",
        "block_count",
        (col("block_count") / daily_block_count).alias("block_share"),
        (higher_ranked_miners + 1).alias("miner_rank"),
    )


def interval_stats(blocks_df: DataFrame) -> DataFrame:
    """Return daily parent-to-child block interval stats in seconds and the implied hash rate."""
    children_df = deduplicate_by_key(
        blocks_df, "hash", "parent_hash", "timestamp", "difficulty"
    )
    parents_df = deduplicate_by_key(blocks_df, "hash", "timestamp").toDF(
        "parent_hash", "parent_time"
    )
    joined_df = HotKeys.of(blocks_df, "parent_hash").join(
        children_df, parents_df, ["parent_hash"], "hash"
    )
    intervals_df = joined_df.select(
        clock.utc_date("timestamp").alias("block_date"),
        clock.micros_between("parent_time", "timestamp").alias("micros"),
        "difficulty",
    )
    daily_stats_df = exact_percentiles(
        materialize(intervals_df, "intervals"),
        ["block_date"],
        "micros",
        percents={"median": 50, "longest": 100},
        sums={
            "elapsed": to_decimal("micros"),
            "work": col("difficulty"),
            "worked": when(col("difficulty").isNotNull(), to_decimal("micros")),
        },
    )
    hash_rate = safe_divide(col("work"), col("worked").cast("double") / clock.SECOND)
    return daily_stats_df.select(
        "block_date",
        col("value_count").alias("interval_count"),
        (safe_divide(col("elapsed"), col("value_count")) / clock.SECOND).alias(
            "avg_seconds"
        ),
        (col("median") / clock.SECOND).alias("median_seconds"),
        (col("longest") / clock.SECOND).alias("max_seconds"),
        when(col("worked") > 0, hash_rate).alias("hash_rate"),
    )


def congestion_episodes(
    blocks_df: DataFrame, min_utilization_percent: int = 90
) -> DataFrame:
    """Return maximal runs of consecutive heights that each have a congested block.

    A block is congested if it uses at least `min_utilization_percent` of its gas limit.
    """
    is_congested = (col("gas_limit") > 0) & (
        to_decimal("gas_used") * 100
        >= to_decimal("gas_limit") * min_utilization_percent
    )
    congested_df = deduplicate_by_key(
        blocks_df.filter(is_congested), "number", "timestamp", "base_fee_per_gas"
    )
    # Gaps and islands: each congested block also emits a row for the previous height. If that
    # height has no congested block, it is the gap just before a run and serves as the run ID.
    exploded_df = congested_df.select(
        "*", explode(array(lit(0), lit(1))).alias("below")
    )
    is_original_row = col("below") == 0
    heights_df = exploded_df.groupBy(
        (col("number") - col("below")).alias("height")
    ).agg(
        count_if(is_original_row).alias("blocks"),
        F.min(when(is_original_row, col("timestamp"))).alias("started_at"),
        F.max(when(is_original_row, col("timestamp"))).alias("ended_at"),
        F.max(when(is_original_row, col("base_fee_per_gas"))).alias("peak"),
    )
    gap_height = when(col("blocks") == 0, col("height"))
    return (
        look_back(heights_df, [], "height", [integer_chunk("height")], run=gap_height)
        .filter(col("blocks") > 0)
        .groupBy("run")
        .agg(
            F.min("height").alias("first_block"),
            F.max("height").alias("last_block"),
            F.sum("blocks").alias("block_count"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("peak").alias("peak_base_fee"),
        )
        .drop("run")
    )
