"""Live views over streams of typed rows, such as the output of `ingest.stream_valid_rows`.

All views except `hourly_throughput` accept arbitrarily late data. They set no watermark, so their
state grows with the number of keys; it is partitioned across the cluster and stored on disk.

Views that deduplicate by hash keep the first occurrence, so they assume duplicates are identical.
A topic can contain several versions of a hash, which `topic_views` resolves first.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    shiftright,
    struct,
    when,
    window,
)

from weirflow.analytics.dashboards import Dashboard
from weirflow.functions import clock
from weirflow.functions import transactions as tx
from weirflow.functions.amounts import mean, zero_if_null, total
from weirflow.operators.copies import deduplicate_by_key
from weirflow.schemas import ARRIVAL_ORDER, Dataset
from weirflow.session import get_shuffle_partitions
from weirflow.streaming.sinks import AggregateView, LatestView, LiveView


def live_dashboard(rows: DataFrame, dashboard: Dashboard) -> LiveView:
    """Compute a dashboard without deduplicating rows. State is a few sums per day or hour."""
    return AggregateView(dashboard.compute(rows), ["bucket_start"])


def first_copies(rows: DataFrame) -> LiveView:
    """Deduplicate by hash, keeping the first occurrence no matter how late a duplicate arrives."""
    return LiveView(deduplicate_by_key(rows, *rows.columns))


def latest_versions(records: DataFrame, dataset: Dataset) -> LiveView:
    """Keep the latest decoded record for each hash, with its arrival time as `updated_at`."""

    def select_output_columns(stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            *dataset.columns, col("broker_time").alias("updated_at")
        )

    versions = records.select(*dataset.columns, *ARRIVAL_ORDER)
    return LatestView(versions, ["hash"], ARRIVAL_ORDER, present=select_output_columns)


def with_block_details(transactions: DataFrame, blocks: DataFrame) -> LiveView:
    """Enrich each transaction with its block's miner and base fee once both records have arrived.

    Inputs are deduplicated before the join to keep duplicates out of its state. Streaming joins are
    not rebalanced at runtime, so each block is split by transaction index into chunks of 256 to
    limit skew. The header is always assigned to the first chunk, and is replicated to another chunk
    only when a transaction in that chunk arrives.
    """
    block_keys = ["block_hash", "block_timestamp"]
    detail_cols = ["miner", "base_fee_per_gas"]
    chunk_id = shiftright("transaction_index", 8).alias("piece")
    headers = blocks.select("hash", "timestamp", *detail_cols).toDF(
        *block_keys, *detail_cols
    )
    # The index range filter can be pushed down to the scan; headers are already partitioned by hash.
    chunk_headers = (
        transactions.filter(~col("transaction_index").between(0, 255))
        .select("block_hash", chunk_id)
        .union(headers.select("block_hash", lit(0)))
        .distinct()
        .join(headers.dropDuplicates(["block_hash"]), "block_hash")
    )
    # A micro-batch writes a join's left side to state first. With headers on the left, transactions
    # probe the small header state instead of being read back from the large transaction state.
    joined = chunk_headers.join(
        deduplicate_by_key(transactions, "hash", *block_keys, "gas_price", chunk_id),
        [*block_keys, "piece"],
    )
    tip = (col("gas_price") - zero_if_null("base_fee_per_gas")).alias("tip_per_gas")
    return LiveView(joined.select("hash", *block_keys, "gas_price", *detail_cols, tip))


def block_completeness(transactions: DataFrame, blocks: DataFrame) -> LiveView:
    """Report whether each block's header and all of its declared transactions have arrived.

    Both inputs require `broker_time`. Duplicates count toward `last_arrival` but not `seen_count`.
    """
    headers = blocks.select(
        col("hash").alias("block_hash"),
        "broker_time",
        "transaction_count",
        lit(1).alias("header"),
    )
    unique_transactions = deduplicate_by_key(
        transactions, "block_hash", lit(1).alias("seen"), key=["block_hash", "hash"]
    )
    events = headers.unionByName(
        unique_transactions, allowMissingColumns=True
    ).unionByName(
        transactions.select("block_hash", "broker_time"), allowMissingColumns=True
    )
    seen_count = count("seen")
    declared_count = F.max("transaction_count")
    status = (
        when(count("header") == 0, "no_block")
        .when(declared_count.isNull(), "undeclared")
        .when(seen_count < declared_count, "waiting")
        .when(seen_count > declared_count, "excess")
        .otherwise("complete")
    )
    statuses = events.groupBy("block_hash").agg(
        seen_count.alias("seen_count"),
        declared_count.alias("declared_count"),
        status.alias("status"),
        F.max("broker_time").alias("last_arrival"),
    )
    return AggregateView(statuses, ["block_hash"])


def sliding_gas_price(
    transactions: DataFrame, length: str = "1 hour", step: str = "10 minutes"
) -> LiveView:
    """Compute transaction counts, failure counts and gas price statistics over sliding windows."""
    window_stats = (
        deduplicate_by_key(
            transactions, "block_timestamp", "gas_price", "receipt_status"
        )
        .groupBy(window("block_timestamp", length, step)["start"].alias("window_start"))
        .agg(
            count("*").alias("tx_count"),
            count_if(tx.is_failed()).alias("failed_count"),
            F.min("gas_price").alias("min_price"),
            F.max("gas_price").alias("max_price"),
            mean("gas_price").alias("avg_price"),
        )
    )
    return AggregateView(window_stats, ["window_start"])


def sender_sessions(transactions: DataFrame, gap: int = 30 * clock.MINUTE) -> LiveView:
    """Group each sender's transactions into sessions, split by inactivity longer than `gap`.

    Partial aggregates are stored per sender and fixed time slot, then merged into sessions on read.
    The slot length equals `gap`, so a slot never spans two sessions. A late row updates only its
    slot rather than forcing stored sessions to merge, and a high-volume sender is spread across
    many small keys.
    """
    fee = tx.fee().alias("fee")
    slots = (
        deduplicate_by_key(
            transactions, "from_address", "block_timestamp", "receipt_status", fee
        )
        .groupBy(
            "from_address",
            clock.truncate_to_period("block_timestamp", gap).alias("slot"),
        )
        .agg(
            F.min("block_timestamp").alias("first_at"),
            F.max("block_timestamp").alias("last_at"),
            count("*").alias("tx_count"),
            count_if(tx.is_failed()).alias("failed_count"),
            total("fee").alias("fee_wei"),
        )
    )
    return AggregateView(
        slots, ["from_address", "slot"], present=partial(_sessionize, gap=gap)
    )


def _sessionize(slots: DataFrame, gap: int) -> DataFrame:
    sender_window = Window.partitionBy("from_address").orderBy("slot")
    idle_micros = clock.micros_between(lag("last_at").over(sender_window), "first_at")
    return (
        slots.withColumn("breaks", idle_micros > gap)
        .withColumn("session", count_if("breaks").over(sender_window))
        .groupBy("from_address", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(
                F.sum(name).alias(name)
                for name in ("tx_count", "failed_count", "fee_wei")
            ),
        )
        .drop("session")
    )


def sender_totals(transactions: DataFrame) -> LiveView:
    """Summarize each sender's activity, spending and latest transaction."""
    sent_value = when(~tx.is_failed(), col("value")).alias("sent")
    latest_tx = F.max(struct(*tx.CHAIN_ORDER))
    senders = (
        deduplicate_by_key(
            transactions,
            "from_address",
            "nonce",
            *tx.CHAIN_ORDER,
            sent_value,
            tx.fee().alias("fee"),
        )
        .groupBy("from_address")
        .agg(
            count("*").alias("tx_count"),
            F.max("nonce").alias("max_nonce"),
            total("sent").alias("sent_wei"),
            total("fee").alias("fee_wei"),
            latest_tx["hash"].alias("last_hash"),
            latest_tx["block_timestamp"].alias("last_at"),
        )
    )
    return AggregateView(senders, ["from_address"])


def get_known_addresses(history: DataFrame) -> DataFrame:
    """Return each distinct sender or recipient `address` in the stored transaction history.

    The result is partitioned and sorted to match the state of `new_senders`. Keep it cached while
    that view runs to avoid shuffling it in every micro-batch.
    """
    addresses = history.select(
        explode(array("from_address", "to_address")).alias("address")
    )
    known_addresses = (
        addresses.dropna()
        .distinct()
        .repartition(get_shuffle_partitions(history.sparkSession), "address")
    )
    return known_addresses.sortWithinPartitions("address")


def new_senders(transactions: DataFrame, known_addresses: DataFrame) -> LiveView:
    """Find the first transaction of each sender not in the output of `get_known_addresses`."""
    first_tx = F.min(struct(*tx.CHAIN_ORDER))
    senders = transactions.groupBy("from_address").agg(
        first_tx["block_timestamp"].alias("first_at"),
        first_tx["hash"].alias("first_hash"),
    )
    # Catalyst would push an anti join below the aggregation, where a high-volume sender is a hot key.
    joined = senders.join(
        known_addresses, senders["from_address"] == known_addresses["address"], "left"
    )
    return AggregateView(
        joined.filter(col("address").isNull()).drop("address"), ["from_address"]
    )


def hourly_throughput(
    transactions: DataFrame, watermark_delay: str = "1 hour"
) -> LiveView:
    """Compute hourly transaction counts and gas usage, using a watermark to bound state.

    A window closes once it is more than `watermark_delay` behind the latest event time seen in an
    earlier micro-batch. Its stored row is then final, and late rows for that window are dropped.
    """
    hourly_totals = (
        transactions.withWatermark("block_timestamp", watermark_delay)
        .groupBy(window("block_timestamp", "1 hour"))
        .agg(
            count("*").alias("tx_count"),
            zero_if_null(F.sum("receipt_gas_used")).alias("gas_used"),
        )
        .select(col("window.start").alias("bucket_start"), "tx_count", "gas_used")
    )
    return AggregateView(hourly_totals, ["bucket_start"])
