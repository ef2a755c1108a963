"""Run the end-to-end pipeline from a CSV export to its dashboard."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics.dashboards import Dashboard
from weirflow.jobs.publish import publish_export
from weirflow.operators.copies import coalesce_duplicates
from weirflow.sources.databases import Database
from weirflow.sources.topics import Broker
from weirflow.streaming.ingest import ingest
from weirflow.streaming.runner import UNTIL_CAUGHT_UP


def compute_serving_dashboard(database: Database, dashboard: Dashboard) -> DataFrame:
    """Compute a dashboard from its serving table, merging duplicates by hash to fill in nulls."""
    serving_df = database.read(dashboard.dataset).select("hash", *dashboard.columns)
    return dashboard.compute(coalesce_duplicates(serving_df))


def export_to_dashboard(
    spark: SparkSession,
    path: str,
    dashboard: Dashboard,
    broker: Broker,
    database: Database,
    state_folder: str,
) -> DataFrame:
    """Publish a CSV export, load its topic into the serving table and compute the dashboard."""
    publish_export(spark, path, dashboard.dataset, broker)
    ingest(
        broker, database, state_folder, [dashboard.dataset], interval=UNTIL_CAUGHT_UP
    )
    return compute_serving_dashboard(database, dashboard)
