"""Aggregate a topic's full history in a single batch job."""

from pyspark.sql import DataFrame

from weirflow.analytics.dashboards import Dashboard
from weirflow.sources.records import decode_valid
from weirflow.sources.topics import Broker


def aggregate_topic_history(
    broker: Broker, dashboard: Dashboard, bucket_size: int | None = None
) -> DataFrame:
    """Compute dashboard metrics over all valid records, including duplicates.

    Returns a single row if `bucket_size` is None.
    """
    records_df = broker.read(dashboard.dataset.topic)
    return dashboard.per(bucket_size).compute(
        decode_valid(records_df, dashboard.dataset, dashboard.inputs)
    )
