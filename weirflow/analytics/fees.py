"""Transaction fee and gas price analytics. All metrics count duplicate rows only once."""

from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from weirflow.functions import clock
from weirflow.functions import transactions as tx
from weirflow.functions.amounts import (
    to_decimal,
    wei_to_ether,
    zero_if_null,
    floor_to_power_of_ten,
    safe_divide,
    total,
)
from weirflow.operators.copies import deduplicate_by_key, deduplicate_for_reuse
from weirflow.operators.ordered import with_trailing_values
from weirflow.operators.percentiles import exact_percentiles, nearest_rank
from weirflow.operators.skew import HotKeys, join_periods

_ALL = "all"


def fee_breakdown(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Split each transaction's fee into the burned amount and the miner's tip.

    Blocks that predate the base fee burn nothing. Both parts are null if the block is missing.
    """
    hot_keys = HotKeys.of(transactions, "block_hash")
    unique_txs = deduplicate_by_key(
        transactions,
        "hash",
        "block_hash",
        "block_number",
        "receipt_gas_used",
        "gas_price",
    )
    headers = deduplicate_by_key(
        blocks, "hash", "miner", zero_if_null("base_fee_per_gas").alias("base_fee")
    )
    joined = hot_keys.join(
        unique_txs,
        headers.withColumnRenamed("hash", "block_hash"),
        ["block_hash"],
        "hash",
        "left",
    )
    return joined.select(
        "hash",
        "block_number",
        "miner",
        tx.fee().alias("fee_wei"),
        tx.gas_cost("base_fee").alias("burned_wei"),
        (tx.fee() - tx.gas_cost("base_fee")).alias("tip_wei"),
    )


def daily_burn(blocks: DataFrame) -> DataFrame:
    """Compute the daily open, close, low and high base fee, and daily and cumulative wei burned."""
    base_fee = col("base_fee_per_gas")
    sort_key = when(
        base_fee.isNotNull(), struct("timestamp", "number", "hash", base_fee)
    )
    daily_stats = (
        deduplicate_by_key(blocks, "hash", "timestamp", "number", "gas_used", base_fee)
        .groupBy(clock.utc_date("timestamp").alias("block_date"))
        .agg(
            F.min(sort_key)["base_fee_per_gas"].alias("open_base_fee"),
            F.max(sort_key)["base_fee_per_gas"].alias("close_base_fee"),
            F.min(base_fee).alias("low_base_fee"),
            F.max(base_fee).alias("high_base_fee"),
            total(to_decimal("gas_used") * to_decimal(base_fee)).alias("burned_wei"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("block_date")
    return daily_stats.withColumn(
        "cumulative_burned_wei", F.sum("burned_wei").over(running_window)
    )


def _get_priced_transactions(transactions: DataFrame) -> DataFrame:
    priced_txs = transactions.filter(col("gas_price").isNotNull())
    return priced_txs.withColumn("bucket_start", clock.utc_hour("block_timestamp"))


def hourly_price_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact hourly gas price percentiles and the mean price weighted by gas used."""
    percentiles = {
        f"p{percentile}_price": percentile for percentile in (10, 50, 90, 99)
    }
    prices = deduplicate_for_reuse(
        _get_priced_transactions(transactions),
        "bucket_start",
        "gas_price",
        "receipt_gas_used",
    )
    sums = {"paid": tx.fee(), "gas": to_decimal("receipt_gas_used")}
    return exact_percentiles(
        prices, ["bucket_start"], "gas_price", percentiles, sums
    ).select(
        "bucket_start",
        col("value_count").alias("tx_count"),
        *percentiles,
        safe_divide(col("paid"), col("gas")).alias("weighted_price"),
    )


def hourly_median_price(transactions: DataFrame) -> DataFrame:
    """Return (bucket_start, median_price) for each hour with at least one non-null gas price."""
    prices = deduplicate_for_reuse(
        _get_priced_transactions(transactions), "bucket_start", "gas_price"
    )
    medians = exact_percentiles(
        prices, ["bucket_start"], "gas_price", {"median_price": 50}
    )
    return medians.drop("value_count")


def overpaid(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Return transactions priced above `factor` times the hourly median, with their excess fee."""
    median = col("median_price")
    txs_with_median = join_periods(
        _get_priced_transactions(transactions),
        hourly_median_price(transactions),
        ["bucket_start"],
    )
    return deduplicate_by_key(
        txs_with_median.filter(col("gas_price") > to_decimal(median) * factor),
        "hash",
        "from_address",
        "block_timestamp",
        "gas_price",
        median,
        tx.gas_cost(col("gas_price") - median).alias("excess_wei"),
    )


def moving_average(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Return a gap-filled hourly fee series with a trailing moving average.

    `day_change` is the ratio of the moving average to its value `hours` hours earlier.
    """
    hourly_totals = (
        deduplicate_by_key(
            transactions, "block_timestamp", "receipt_gas_used", "gas_price"
        )
        .groupBy(clock.utc_hour("block_timestamp").alias("hour"))
        .agg(
            count("*").alias("count"),
            F.sum(tx.fee()).alias("paid"),
            count(tx.fee()).alias("fees"),
        )
    )
    # The unpartitioned windows below are safe because there is only one row per hour. Fill gaps
    # by exploding each row into its own hour and the missing hours that follow it.
    next_hour = lead("hour").over(Window.orderBy("hour"))
    fill_end = coalesce(clock.add_micros(next_hour, -clock.HOUR), "hour")
    hour_starts = sequence(unix_micros("hour"), unix_micros("until"), lit(clock.HOUR))
    series = (
        hourly_totals.withColumn("until", fill_end)
        .select("*", posexplode(hour_starts).alias("offset", "start"))
        .select(
            timestamp_micros("start").alias("bucket_start"),
            *(
                when(col("offset") == 0, col(c)).alias(c)
                for c in ("count", "paid", "fees")
            ),
        )
    )
    window = Window.orderBy("bucket_start")
    trailing_window = window.rowsBetween(1 - hours, 0)
    trailing_avg = safe_divide(
        wei_to_ether(F.sum("paid").over(trailing_window)),
        F.sum("fees").over(trailing_window),
    )
    change_ratio = safe_divide(
        col("trailing_fee_eth"), lag("trailing_fee_eth", hours).over(window)
    )
    return series.select(
        "bucket_start",
        zero_if_null("count").alias("tx_count"),
        safe_divide(wei_to_ether(col("paid")), col("fees")).alias("avg_fee_eth"),
        trailing_avg.alias("trailing_fee_eth"),
    ).withColumn("day_change", change_ratio)


def cost_cube(transactions: DataFrame) -> DataFrame:
    """Cube counts, senders, fees and values by day, kind and outcome, labeling totals as 'all'."""
    dimensions = {
        "block_day": clock.utc_date("block_timestamp"),
        "kind": tx.kind(),
        "outcome": tx.outcome(),
    }
    labels = [coalesce(col(d).cast("string"), lit(_ALL)).alias(d) for d in dimensions]
    with_dimensions = transactions.withColumns(dimensions)
    amount_cols = ["receipt_gas_used", "gas_price", "value"]
    unique_txs = deduplicate_for_reuse(
        with_dimensions, *dimensions, "from_address", *amount_cols
    )
    measures = {
        "tx_count": count("*"),
        "fee_wei": total(tx.fee()),
        "value_wei": total("value"),
    }
    totals = (
        unique_txs.groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(*labels, *measures)
    )
    sender_counts = _count_senders_per_cell(unique_txs).select(*labels, "sender_count")
    return totals.join(sender_counts, list(dimensions)).select(
        *dimensions, "tx_count", "sender_count", "fee_wei", "value_wei"
    )


def _count_senders_per_cell(df: DataFrame) -> DataFrame:
    """Count distinct senders per cube cell; `block_day` is null for totals across all days.

    A plain cube would shuffle every sender eight times. Instead, each sender gets a bitmask of its
    (kind, outcome) pairs, and only the sender counts per bitmask are exploded into cells.
    """
    bit_by_pair = {
        pair: 1 << i for i, pair in enumerate(product(tx.KINDS, tx.OUTCOMES))
    }
    row_bit = coalesce(
        *(
            when((col("kind") == kind) & (col("outcome") == outcome), bit)
            for (kind, outcome), bit in bit_by_pair.items()
        )
    )

    def build_cell(kind: str, outcome: str) -> Column:
        mask = sum(
            b
            for (k, o), b in bit_by_pair.items()
            if kind in (k, _ALL) and outcome in (o, _ALL)
        )
        return struct(lit(kind), lit(outcome), lit(mask))

    cells = array(
        *starmap(build_cell, product((*tx.KINDS, _ALL), (*tx.OUTCOMES, _ALL)))
    )
    daily_keys = ("block_day", "from_address")
    all_time_keys = ("from_address",)
    return (
        df.select(*daily_keys, row_bit.alias("bit"))
        .groupingSets([daily_keys, all_time_keys], *daily_keys)
        .agg(bit_or("bit").alias("pattern"))
        .groupBy("block_day", "pattern")
        .count()
        .select("*", inline(cells).alias("kind", "outcome", "bits"))
        .filter(col("pattern").bitwiseAND(col("bits")) != 0)
        .groupBy("block_day", "kind", "outcome")
        .agg(F.sum("count").alias("sender_count"))
    )


def fee_histogram(transactions: DataFrame) -> DataFrame:
    """Build a fee histogram with power-of-ten bins for each transaction kind."""
    txs_with_fee = transactions.dropna(subset=["receipt_gas_used", "gas_price"])
    bins = (
        deduplicate_by_key(
            txs_with_fee, tx.kind().alias("kind"), "receipt_gas_used", "gas_price"
        )
        .groupBy("kind", floor_to_power_of_ten(tx.fee()).alias("bin_floor_wei"))
        .agg(count("*").alias("tx_count"), F.sum(tx.fee()).alias("fee_wei"))
    )
    window = Window.partitionBy("kind")
    share = F.sum("tx_count").over(window.orderBy("bin_floor_wei")) / F.sum(
        "tx_count"
    ).over(window)
    return bins.withColumn("cumulative_share", share)


def price_suggestions(
    transactions: DataFrame, lookback: int = 20, percentile: int = 60
) -> DataFrame:
    """Backtest a wallet strategy that bids a percentile of recent blocks' minimum gas prices."""
    min_prices = (
        transactions.filter(col("gas_price") > 0)
        .groupBy("block_number")
        .agg(F.min("gas_price").alias("floor_price"))
    )
    history_count = size("recent").cast("long")
    suggested_price = get(
        sort_array("recent"), (nearest_rank(history_count, percentile) - 1).cast("int")
    )
    return with_trailing_values(
        min_prices, "recent", "floor_price", "block_number", lookback
    ).select(
        "block_number",
        "floor_price",
        history_count.alias("history_count"),
        suggested_price.alias("suggested_price"),
        (suggested_price >= col("floor_price")).alias("sufficient"),
    )
