"""Outbox publishing: records are staged in a table and a streaming query sends each one once."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.sources import files
from weirflow.sources.exports import MAX_FILE_AGE
from weirflow.sources.topics import Broker
from weirflow.streaming import runner


def start_outbox_publisher(
    spark: SparkSession,
    state_dir: str,
    broker: Broker,
    max_files: int,
    interval: str | None,
) -> StreamingQuery:
    """Publish the table at ``state_dir/outbox``, at most `max_files` files per micro-batch.

    A micro-batch is committed to the ``state_dir/sent`` checkpoint only after the broker has
    acknowledged all of its records.
    """
    reader = spark.readStream.schema("topic string, record_key string, payload string")
    reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
    )
    stream = reader.parquet(files.ensure_exists(spark, f"{state_dir}/outbox"))
    return runner.start(stream, broker.publish, f"{state_dir}/sent", interval)
