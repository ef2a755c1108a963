"""Rate-limited publishing of CSV exports to their topics.

A file stream cannot split a file across micro-batches, and an export may be a single file of any
size. One query therefore encodes new files into an outbox of small files, and a second publishes a
limited number of those per micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.rows import is_valid, missing_columns
from weirflow.schemas import Dataset
from weirflow.sources.exports import stream_export
from weirflow.sources.records import encode
from weirflow.sources.tables import Table
from weirflow.sources.topics import Broker
from weirflow.streaming import runner
from weirflow.streaming.outbox import start_outbox_publisher

MAX_ROWS = 5_000

# Larger micro-batches are split into multiple files so that tasks can publish them in parallel.
_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Feed:
    """An export to publish, limited to `max_rows` rows per micro-batch.

    The `outbox`, `rejects` and both queries' checkpoints are stored in a directory named after the
    dataset. Rows already in the outbox keep the limit that applied when they were written.
    """

    dataset: Dataset
    path: str
    max_rows: int = MAX_ROWS

    def __post_init__(self):
        if self.max_rows < 1:
            raise ValueError("an increment must have room for at least one row")

    def start_encoding(
        self, spark: SparkSession, state_dir: str, interval: str | None
    ) -> StreamingQuery:
        """Stream existing and new files, routing valid rows to the outbox and others to rejects."""
        dataset = self.dataset
        dataset_dir = f"{state_dir}/{self.dataset.name}"
        rows_per_file = min(self.max_rows, _ROWS_PER_FILE)
        outbox = Table(spark, f"{dataset_dir}/outbox", maxRecordsPerFile=rows_per_file)
        rejects = Table(spark, f"{dataset_dir}/rejects")

        def write_batch(batch_df: DataFrame, label: str) -> None:
            # A single file may be too large to cache, so the batch is reread for each write.
            outbox.write(encode(batch_df.filter(is_valid(dataset)), dataset), label)
            annotated_df = batch_df.withColumn(
                "missing_columns", missing_columns(dataset)
            )
            rejects.write_if_any(annotated_df.filter(~is_valid(dataset)), label)

        stream = stream_export(spark, self.path, dataset)
        return runner.start(stream, write_batch, f"{dataset_dir}/encoded", interval)


def run_feeds(
    spark: SparkSession,
    feeds: Sequence[Feed],
    broker: Broker,
    state_dir: str,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> None:
    """Run the feeds concurrently until all finish or one fails.

    Restarting with the same `state_dir` neither skips rows nor republishes committed micro-batches.
    """

    def start_publisher(feed: Feed) -> StreamingQuery:
        dataset_dir = f"{state_dir}/{feed.dataset.name}"
        max_files = feed.max_rows // _ROWS_PER_FILE
        return start_outbox_publisher(
            spark, dataset_dir, broker, max(max_files, 1), interval
        )

    encoding_queries = (
        feed.start_encoding(spark, state_dir, interval) for feed in feeds
    )
    if interval is runner.UNTIL_CAUGHT_UP:
        runner.supervise(encoding_queries)
        runner.supervise(map(start_publisher, feeds))
    else:
        runner.supervise(chain(encoding_queries, map(start_publisher, feeds)))
