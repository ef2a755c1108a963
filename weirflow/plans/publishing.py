"""Queries that serialize rows as keyed JSON records and publish them to topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirflow.jobs.publish import publish_export, publish_rows
from weirflow.jobs.repartition import (
    PARTITIONS,
    repartition_topics,
    with_version_numbers,
)
from weirflow.jobs.schedule import (
    PAUSE_SECONDS,
    ROWS_PER_INCREMENT,
    build_schedule,
    stage_increments,
)
from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, DATASETS, TRANSACTIONS, Dataset
from weirflow.scratch import scratch_folder
from weirflow.sources import records
from weirflow.sources.snapshot import Snapshot
from weirflow.sources.topics import Broker, FolderBroker
from weirflow.streaming.feed import MAX_ROWS, Feed, run_feeds
from weirflow.streaming.runner import UNTIL_CAUGHT_UP


def _create_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(spark, scratch_folder(spark, "topics"))


def _read_published(broker: Broker) -> DataFrame:
    string_cols = (col(name).cast("string") for name in ("record_key", "payload"))
    return broker.read(*(dataset.topic for dataset in DATASETS)).select(
        "topic", *string_cols
    )


def _publish_exports(
    spark: SparkSession, folder: str, max_rows: int, *datasets: Dataset
) -> DataFrame:
    feeds = [
        Feed(d, Snapshot(spark, folder).unpack_export(d), max_rows) for d in datasets
    ]
    broker = _create_broker(spark)
    run_feeds(spark, feeds, broker, scratch_folder(spark, "feeds"), UNTIL_CAUGHT_UP)
    return _read_published(broker)


def record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message key for each stored transaction."""
    return Snapshot(spark, folder).transactions().select(records.record_key())


RECORD_KEY_SQL = "SELECT hash AS record_key FROM chain_transactions"


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stored block as a keyed JSON record without publishing it."""
    return records.encode(Snapshot(spark, folder).blocks(), BLOCKS)


JSON_ENCODE_SQL = sql.encode_records(sql.STORED_BLOCKS, BLOCKS)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored transactions to their topic and read the records back."""
    broker = _create_broker(spark)
    publish_rows(broker, [(TRANSACTIONS, Snapshot(spark, folder).transactions())])
    return _read_published(broker)


TOPIC_PUBLISH_SQL = sql.encode_records(sql.STORED_TRANSACTIONS, TRANSACTIONS)


def multi_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both serving tables to their topics in one write and read the records back."""
    broker = _create_broker(spark)
    publish_rows(broker, [(d, Snapshot(spark, folder).table(d)) for d in DATASETS])
    return _read_published(broker)


MULTI_TOPIC_PUBLISH_SQL = f"{TOPIC_PUBLISH_SQL} UNION ALL {JSON_ENCODE_SQL}"


def bulk_publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the entire transaction export, including invalid rows, and read the records back."""
    broker = _create_broker(spark)
    publish_export(
        spark, Snapshot(spark, folder).unpack_export(TRANSACTIONS), TRANSACTIONS, broker
    )
    return _read_published(broker)


BULK_PUBLISH_TRANSACTIONS_SQL = sql.encode_records(
    sql.parsed_lines(TRANSACTIONS), TRANSACTIONS
)


def rate_limited_publish(
    spark: SparkSession, folder: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Backfill the block topic from its export in size-limited batches and return the records."""
    return _publish_exports(spark, folder, max_rows, BLOCKS)


RATE_LIMITED_PUBLISH_SQL = sql.encode_records(sql.valid_lines(BLOCKS), BLOCKS)


def paced_publish_exports(
    spark: SparkSession, folder: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Publish both exports' valid rows to their topics concurrently and return the records."""
    return _publish_exports(spark, folder, max_rows, *DATASETS)


PACED_PUBLISH_EXPORTS_SQL = " UNION ALL ".join(
    sql.encode_records(sql.valid_lines(d), d) for d in DATASETS
)


def export_replay_schedule(
    spark: SparkSession,
    folder: str,
    rows: int = ROWS_PER_INCREMENT,
    pause: int = PAUSE_SECONDS,
) -> DataFrame:
    """Stage both exports as numbered increments and return each one's due time and summary."""
    snapshot = Snapshot(spark, folder)
    run_dir = scratch_folder(spark, "increments")
    staged_dfs = (
        stage_increments(snapshot.export_lines(d), d, run_dir, rows, pause)
        for d in DATASETS
    )
    return build_schedule(reduce(DataFrame.union, staged_dfs))


EXPORT_REPLAY_SCHEDULE_SQL = " UNION ALL ".join(f"""
SELECT '{dataset.name}' AS dataset, increment_no, increment_no * {PAUSE_SECONDS} AS due_seconds,
    count(*) AS row_count, min(file_name) AS first_file, arg_min(line_no, n) AS first_line,
    max(file_name) AS last_file, arg_max(line_no, n) AS last_line,
    min({dataset.height_column}) AS min_block, max({dataset.height_column}) AS max_block
FROM (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS n,
        n // {ROWS_PER_INCREMENT} AS increment_no
    FROM {sql.valid_lines(dataset)})
GROUP BY increment_no""" for dataset in DATASETS)


def repartition_topics_by_key(
    spark: SparkSession, folder: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Repartition both topics by key and return each record's old and new partition and offset."""
    source_broker = Snapshot(spark, folder).broker()
    target_dir = scratch_folder(spark, "repartitioned")
    return with_version_numbers(
        repartition_topics(source_broker, target_dir, partitions)
    ).select(
        "topic",
        col("old_partition").alias("partition_id"),
        col("old_offset").alias("record_offset"),
        *(col(name).cast("string") for name in ("record_key", "payload")),
        col("partition_id").alias("new_partition"),
        col("record_offset").alias("new_offset"),
        "version_no",
    )
