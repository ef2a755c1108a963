"""Audits of exports and topics: contents, latency and reconciliation across pipeline stages."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    count_if,
    lit,
    octet_length,
    unix_micros,
    when,
)

from weirflow.functions import clock
from weirflow.functions.amounts import zero_if_null
from weirflow.functions.rows import is_valid
from weirflow.operators.ordered import look_back
from weirflow.operators.percentiles import exact_percentiles
from weirflow.operators.skew import HotKeys
from weirflow.schemas import DATASETS, Dataset
from weirflow.scratch import materialize
from weirflow.sources import exports
from weirflow.sources.records import decode_valid


def file_manifest(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Summarize each export file's valid and rejected rows, block range and distinct hashes.

    `shared_hashes` counts the hashes that also appear in another file.
    """
    is_valid_row = is_valid(dataset)
    height = when(is_valid_row, col(dataset.height_column))
    hash_stats = (
        exports.parse_lines(lines, dataset, optional=[])
        .groupBy("file_name", when(is_valid_row, col("hash")).alias("valid_hash"))
        .agg(
            count_if(is_valid_row).alias("valid_rows"),
            count_if(~is_valid_row & ~exports.is_blank()).alias("rejected_rows"),
            F.min(height).alias("first_block"),
            F.max(height).alias("last_block"),
        )
        # Each window partition has at most one row per file, even for heavily duplicated hashes.
        .withColumn(
            "files", F.count("valid_hash").over(Window.partitionBy("valid_hash"))
        )
    )
    return hash_stats.groupBy(lit(dataset.name).alias("dataset"), "file_name").agg(
        F.sum("valid_rows").alias("valid_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
        F.count("valid_hash").alias("distinct_hashes"),
        count_if(col("files") > 1).alias("shared_hashes"),
    )


def reconcile_delivery(
    exported: DataFrame, published: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count daily transactions and per-stage rows by presence in the export, topic and table."""
    stages = {"export": exported, "topic": published, "table": stored}
    stage_dfs = (
        df.select("hash", "block_timestamp", lit(stage).alias("stage"))
        for stage, df in stages.items()
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("hash")
        .agg(
            clock.utc_date(F.min("block_timestamp")).alias("block_date"),
            *(count_if(col("stage") == stage).alias(stage) for stage in stages),
        )
        .groupBy(
            "block_date", *((col(stage) > 0).alias(f"in_{stage}") for stage in stages)
        )
        .agg(
            F.count("*").alias("tx_count"),
            *(F.sum(stage).alias(f"{stage}_copies") for stage in stages),
        )
    )


def partition_audit(records: DataFrame) -> DataFrame:
    """Report each partition's volume, offset gaps, null and duplicate keys, and topic share."""
    min_offset = F.min("record_offset")
    max_offset = F.max("record_offset")
    count = F.count("*")
    partition_stats = records.groupBy("topic", "partition_id").agg(
        count.alias("record_count"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset - count + 1).alias("missing_offsets"),
        zero_if_null(F.sum(octet_length("payload"))).alias("payload_bytes"),
        (count - F.count("record_key")).alias("null_keys"),
        (F.count("record_key") - countDistinct("record_key")).alias("repeated_keys"),
    )
    topic_count = F.sum("record_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("topic_share", col("record_count") / topic_count)


def _decode_arrivals(records: DataFrame) -> DataFrame:
    """Return the position, arrival time, hash and event time of valid records from both topics."""
    metadata_cols = ["topic", "partition_id", "record_offset", "broker_time"]
    topic_dfs = (
        decode_valid(records, dataset, optional=[]).select(
            *metadata_cols, "hash", col(dataset.time_column).alias("event_time")
        )
        for dataset in DATASETS
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def publish_lag(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-arrival lag in seconds, per topic and arrival hour."""
    percentiles = {"p50_lag_seconds": 50, "p99_lag_seconds": 99, "max_lag_seconds": 100}
    lags = _decode_arrivals(records).select(
        "topic",
        clock.utc_hour("broker_time").alias("arrival_hour"),
        clock.micros_between("event_time", "broker_time").alias("lag"),
    )
    group_keys = ["topic", "arrival_hour"]
    return exact_percentiles(
        materialize(lags, "lags"), group_keys, "lag", percentiles
    ).select(
        *group_keys,
        col("value_count").alias("record_count"),
        *((col(name) / clock.SECOND).alias(name) for name in percentiles),
    )


def late_records(records: DataFrame, allowed_lateness: int = clock.HOUR) -> DataFrame:
    """Return records that are more than `allowed_lateness` microseconds late.

    Lateness is measured against the maximum event time of earlier arrivals on the same topic.
    """
    arrivals = materialize(_decode_arrivals(records), "arrivals")
    arrival_keys = ["topic", "broker_time"]
    event_time_bounds = look_back(
        arrivals.groupBy(*arrival_keys).agg(
            F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
        ),
        keys=["topic"],
        order=unix_micros("broker_time"),
        chunks=[clock.truncate_to_period("broker_time", clock.MINUTE)],
        newest_seen=col("newest"),
    )
    candidates = event_time_bounds.filter(
        clock.micros_between("oldest", "newest_seen") > allowed_lateness
    )
    return (
        HotKeys.of(arrivals, *arrival_keys)
        .join(arrivals, candidates, arrival_keys, "record_offset")
        .filter(clock.micros_between("event_time", "newest_seen") > allowed_lateness)
        .select(
            "topic",
            "partition_id",
            "record_offset",
            "hash",
            "event_time",
            "newest_seen",
        )
    )
