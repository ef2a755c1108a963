"""Helpers for starting checkpointed streaming queries and supervising concurrent ones."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.session import default_settings, get_shuffle_partitions

DEFAULT_INTERVAL = "2 seconds"

# Interval value for the `availableNow` trigger: process all available data in batches, then stop.
UNTIL_CAUGHT_UP = None

# Receives a micro-batch and a label (idempotency key) that is stable across replays of that batch.
BatchWriter = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.1
_START_LOCK = Lock()

_STREAM_SETTINGS = {
    # State can outgrow the executor heap, so keep it on local disk and checkpoint it as changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition of each stateful operator has its own off-heap write buffers.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Each state store would otherwise preallocate megabytes of disk, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Cached micro-batches are short-lived and consist mostly of hashes, which do not compress.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass the stream's new rows to `write_batch` every `interval`, resuming from the checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, keeping labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    # A query copies the session's settings on startup, so only one may start at a time.
    with _START_LOCK, default_settings(spark, {**_STREAM_SETTINGS, **shuffle_settings}):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` for the duration of the block, e.g. to reuse a micro-batch across two writes."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def supervise(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    If `queries` is a generator that starts them, startup failures are handled the same way.
    """
    active_queries = []
    try:
        for query in queries:
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
