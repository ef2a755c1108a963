"""Message topics backed by Kafka or by a directory of Parquet files on shared storage.

Both brokers accept (topic, record_key, payload) and return records matching `RECORD_SCHEMA`, so
jobs are broker-agnostic. The starting position is 'earliest', 'latest' or an ISO-8601 timestamp,
and applies only until a stream has its own checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from weirflow.schemas import RECORD_SCHEMA
from weirflow.sources import files
from weirflow.sources.tables import Table

EARLIEST, LATEST = "earliest", "latest"
KAFKA_SCHEME = "kafka://"

# Micro-batch size limits, so that a large backlog is processed and checkpointed incrementally.
MAX_BATCH_BYTES = 64 << 30
MAX_BATCH_RECORDS = 20_000_000

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_OFFSETS_PER_TASK = 1 << 33


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Hash a record key to its partition in a `FolderBroker` topic."""
    return pmod(xxhash64(key.cast("binary")), lit(num_partitions))


class Broker(Protocol):
    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Publish records to their topics, blocking until all are acknowledged. Raise on failure.

        `label` is the batch's idempotency key, for brokers that can deduplicate retries.
        """

    def read(self, *topics: str) -> DataFrame:
        """Read all records currently in the topics as a batch DataFrame."""

    def subscribe(
        self, *topics: str, starting: str = EARLIEST, state: str = ""
    ) -> DataFrame:
        """Read the topics as a streaming DataFrame.

        `state` is the consumer's state directory, for brokers that must persist the offsets that
        'latest' resolved to.
        """


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by the spark-sql-kafka connector, with at-least-once delivery.

    `options` are passed through to the connector, e.g. security settings, `minPartitions` to read a
    topic with more tasks than partitions, or `maxOffsetsPerTrigger` to override the batch limit.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        messages = records.select(
            "topic", col("record_key").alias("key"), col("payload").alias("value")
        )
        messages.write.save(
            format="kafka", mode="append", **self._options(producer_options)
        )

    def read(self, *topics: str) -> DataFrame:
        offset_range = {"startingOffsets": EARLIEST, "endingOffsets": LATEST}
        return self._load(self.spark.read, topics, offset_range)

    def subscribe(
        self, *topics: str, starting: str = EARLIEST, state: str = ""
    ) -> DataFrame:
        start_options = {"startingOffsets": starting}
        if starting not in (EARLIEST, LATEST):
            start_options = {
                "startingTimestamp": str(
                    int(_parse_timestamp(starting).timestamp() * 1000)
                ),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        rate_limit = {"maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS)}
        return self._load(
            self.spark.readStream, topics, {**start_options, **rate_limit}
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(
        self, reader, topics: tuple[str, ...], offset_options: Mapping[str, str]
    ) -> DataFrame:
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        options = {
            "subscribe": ",".join(topics),
            "minPartitions": min_partitions,
            **offset_options,
        }
        return reader.load(format="kafka", **self._options(options)).select(
            "topic",
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("broker_time"),
            col("key").alias("record_key"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files under one path, which may also be a dump of Kafka topics.

    Publishing is atomic, and idempotent when given a label. Records are partitioned by key, and
    offsets increase across publishes but are not contiguous. Each topic supports only one publisher
    at a time. `max_batch_bytes` limits the micro-batch size.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int = MAX_BATCH_BYTES
    partitions: int = 8

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        num_tasks = max(records.rdd.getNumPartitions(), 1)
        first_offset = (
            Table(self.spark, self.path).take_numbers(num_tasks) * _OFFSETS_PER_TASK
        )
        messages = records.coalesce(num_tasks).select(
            "topic",
            partition_for_key(col("record_key"), self.partitions).alias("partition_id"),
            (monotonically_increasing_id() + first_offset).alias("record_offset"),
            current_timestamp().alias("broker_time"),
            col("record_key").cast("binary"),
            col("payload").cast("binary"),
        )
        Table(self.spark, self.path).write(messages, label)

    def mirror(self, records: DataFrame, label: str | None = None) -> None:
        """Copy records from another broker, preserving partitions, offsets and arrival times."""
        table = Table(self.spark, self.path)
        observation = Observation()
        messages = records.select(*RECORD_SCHEMA.fieldNames())
        table.write(
            messages.observe(observation, F.max("record_offset").alias("last")), label
        )
        # Advance the counter so that records published later get higher offsets.
        table.take_numbers(max(observation.get["last"] or 0, 0) // _OFFSETS_PER_TASK)

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, self.path, topics)

    def subscribe(
        self, *topics: str, starting: str = EARLIEST, state: str = ""
    ) -> DataFrame:
        files.ensure_exists(self.spark, self.path)
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        records = self._load(
            reader, files.to_stream_path(self.spark, self.path), topics
        )
        if starting == EARLIEST:
            return records
        if starting != LATEST:
            return records.filter(col("broker_time") >= _parse_timestamp(starting))
        if not state:
            raise ValueError(
                "starting from the latest position needs a folder to save it in"
            )
        last_offsets = get_last_offsets(self.read(*topics))
        offsets_table = Table(self.spark, f"{state}/joined", last_offsets.schema)
        if not offsets_table.has_commit():
            # A stream with an existing checkpoint is resuming and must not skip any records.
            has_checkpoint = files.is_folder(self.spark, f"{state}/checkpoint")
            offsets_table.write(
                last_offsets.limit(0) if has_checkpoint else last_offsets
            )
        return split_at_offsets(records, offsets_table.read())[1]

    @staticmethod
    def _load(reader, path: str, topics: tuple[str, ...]) -> DataFrame:
        records = (
            reader.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        return records.filter(col("topic").isin(*topics))


def get_last_offsets(records: DataFrame) -> DataFrame:
    """Return (topic, partition_id, last_offset) for each topic partition present in `records`."""
    return records.groupBy("topic", "partition_id").agg(
        F.max("record_offset").alias("last_offset")
    )


def split_at_offsets(
    records: DataFrame, last_offsets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those at or before `last_offsets` and those after.

    `last_offsets` has one row per topic partition, as returned by `get_last_offsets`.
    """
    joined_df = records.join(broadcast(last_offsets), ["topic", "partition_id"], "left")
    in_range = coalesce(col("record_offset") <= col("last_offset"), lit(False))
    return joined_df.filter(in_range).drop("last_offset"), joined_df.filter(
        ~in_range
    ).drop("last_offset")


def open_broker(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Broker:
    """Return the broker for ``kafka://host:port[,host:port]`` (with connector options) or a path."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME), options or {})
    return FolderBroker(spark, location)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
