"""Publish rows to their topics in a single batch job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from weirflow.schemas import Dataset
from weirflow.sources.exports import read_export
from weirflow.sources.records import encode
from weirflow.sources.topics import Broker


def publish_rows(
    broker: Broker, dataset_dfs: Sequence[tuple[Dataset, DataFrame]]
) -> None:
    """Publish each dataset's typed rows to its topic in a single write without a shuffle.

    Blocks until every record is acknowledged and raises if any could not be sent.
    """
    encoded_dfs = (encode(df, dataset) for dataset, df in dataset_dfs)
    broker.publish(reduce(DataFrame.unionByName, encoded_dfs))


def publish_export(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    broker: Broker,
    header: bool = False,
) -> None:
    """Publish every line of a CSV export, leaving validation to the consumers."""
    publish_rows(broker, [(dataset, read_export(spark, path, dataset, header))])
