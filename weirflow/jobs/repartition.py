"""Repartition topics by hash, keeping all versions of a key in order in one partition."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from weirflow.operators.ordered import with_row_number
from weirflow.schemas import ARRIVAL_ORDER, DATASETS, POSITION_COLUMNS, Dataset
from weirflow.scratch import materialize
from weirflow.session import default_settings
from weirflow.sources import records
from weirflow.sources.topics import Broker, FolderBroker, partition_for_key

PARTITIONS = 8

_CACHE_SETTINGS = {
    # Payloads can be large, so use small batches to limit memory per task.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
    # Cache compression only helps with repeated values, and payloads rarely repeat.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def repartition_topics(
    source: Broker, output_dir: str, num_partitions: int = PARTITIONS
) -> DataFrame:
    """Copy both topics' valid records to a new ``output_dir/topics`` and return the written rows.

    Each record is keyed by its decoded hash and keeps its payload, arrival time and original
    position (`old_partition`, `old_offset`). Offsets start at 0 in each partition and follow
    arrival order. Invalid records are written to ``output_dir/rejects``.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    topics = {dataset.topic: source.read(dataset.topic) for dataset in DATASETS}

    def get_valid_records(dataset: Dataset) -> DataFrame:
        decoded = records.decode_valid(topics[dataset.topic], dataset, optional=[])
        target_partition = partition_for_key(col("hash"), num_partitions).alias("home")
        return decoded.select(
            "topic", *ARRIVAL_ORDER, "hash", "payload", target_partition
        )

    def get_rejects(dataset: Dataset) -> DataFrame:
        return records.rejections(
            records.decode_and_validate(topics[dataset.topic], dataset, []), dataset
        )

    # Cache the decoded records, which are reused by the sort, its range sampling and the rejects.
    with _cached_on_disk(
        [records.decode(topics[d.topic], d, optional=[]) for d in DATASETS]
    ):
        keyed = reduce(DataFrame.union, map(get_valid_records, DATASETS))
        numbered = with_row_number(keyed, "position", ["topic", "home"], ARRIVAL_ORDER)
        reduce(DataFrame.union, map(get_rejects, DATASETS)).write.parquet(
            f"{output_dir}/rejects"
        )
    output_df = numbered.select(
        "topic",
        col("home").alias("partition_id"),
        col("position").alias("record_offset"),
        "broker_time",
        col("hash").cast("binary").alias("record_key"),
        "payload",
        col("partition_id").alias("old_partition"),
        col("record_offset").alias("old_offset"),
        concat_ws("-", "topic", "home").alias("log"),
    )
    output_df.write.partitionBy("log").parquet(f"{output_dir}/topics")
    return (
        output_df.sparkSession.read.schema(output_df.schema)
        .parquet(f"{output_dir}/topics")
        .drop("log")
    )


@contextmanager
def _cached_on_disk(tables: Sequence[DataFrame]) -> Iterator[None]:
    """Persist the DataFrames with DISK_ONLY so each is computed only once within the context."""
    with default_settings(tables[0].sparkSession, _CACHE_SETTINGS):
        try:
            for df in tables:
                df.persist(StorageLevel.DISK_ONLY)
            yield
        finally:
            for df in tables:
                df.unpersist()


def open_partition(
    spark: SparkSession, base_dir: str, topic: str, partition: int
) -> Broker:
    """Return a broker that restricts a consumer to one partition of a repartitioned topic."""
    return FolderBroker(spark, f"{base_dir}/topics/log={topic}-{partition}")


def with_version_numbers(df: DataFrame) -> DataFrame:
    """Add `version_no`, a 1-based sequence number per key in offset order."""
    key_columns = ["topic", "record_key"]
    # A key with a single record is always version 1, so only duplicate keys need sorting.
    # Materialize them first, as Spark cannot split a skewed key in a join that also aggregates.
    key_counts = df.groupBy(*key_columns).count()
    duplicate_keys = materialize(
        key_counts.filter(col("count") > 1).select(*key_columns), "repeated"
    )
    versions = df.select(*POSITION_COLUMNS, "record_key").join(
        duplicate_keys, key_columns, "semi"
    )
    numbered = with_row_number(
        materialize(versions, "versions"), "earlier", key_columns, ["record_offset"]
    )
    later_versions = numbered.filter(col("earlier") > 0).drop("record_key")
    version = (coalesce("earlier", lit(0)) + 1).alias("version_no")
    return df.join(later_versions, POSITION_COLUMNS, "left").select(
        *df.columns, version
    )
