"""Streaming ingestion from topics into the serving tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.rows import is_valid
from weirflow.schemas import DATASETS, Dataset
from weirflow.sources import records
from weirflow.sources.databases import Database
from weirflow.sources.tables import Table
from weirflow.sources.topics import EARLIEST, Broker
from weirflow.streaming import runner


def start_load(
    broker: Broker,
    database: Database,
    dataset: Dataset,
    state_dir: str,
    starting: str = EARLIEST,
    interval: str | None = runner.DEFAULT_INTERVAL,
    positions: bool = False,
) -> StreamingQuery:
    """Append all valid records from a dataset's topic to its serving table, including late data.

    The checkpoint is stored in ``state_dir/<dataset>/checkpoint``. Invalid records are written to
    ``state_dir/<dataset>/rejects`` with their raw bytes and rejection reason. If `positions` is
    true, the target table is defined by ``dataset.with_positions()``.
    """
    dataset_dir = f"{state_dir}/{dataset.name}"
    target_dataset = dataset.with_positions() if positions else dataset
    raw_stream = broker.subscribe(dataset.topic, starting=starting, state=dataset_dir)
    stream = records.decode_and_validate(raw_stream, dataset)
    rejects = Table(stream.sparkSession, f"{dataset_dir}/rejects")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with runner.cached(batch_df):
            database.append(batch_df.filter(is_valid(dataset)), target_dataset, label)
            rejects.write_if_any(records.rejections(batch_df, dataset), label)

    return runner.start(stream, write_batch, f"{dataset_dir}/checkpoint", interval)


def ingest(
    broker: Broker,
    database: Database,
    state_dir: str,
    datasets: Sequence[Dataset] = DATASETS,
    starting: str = EARLIEST,
    interval: str | None = runner.DEFAULT_INTERVAL,
    positions: bool = False,
) -> None:
    """Run one independent load per dataset concurrently until all finish or one fails."""
    runner.supervise(
        start_load(broker, database, dataset, state_dir, starting, interval, positions)
        for dataset in datasets
    )


def stream_valid_rows(
    broker: Broker, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Stream a topic's valid records, decoded into the required and `optional` columns."""
    return records.decode_valid(broker.subscribe(dataset.topic), dataset, optional)


def stream_dead_letters(
    broker: Broker, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Stream invalid records from the datasets' topics, with their rejection reasons."""
    decoded_streams = [
        records.decode_and_validate(broker.subscribe(d.topic), d, optional=[])
        for d in datasets
    ]
    return reduce(
        DataFrame.unionByName, map(records.rejections, decoded_streams, datasets)
    )
