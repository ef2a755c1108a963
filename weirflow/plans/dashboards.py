"""Cost and block dashboards computed from serving tables, topic history, live streams or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirflow.analytics.dashboards import BLOCK_DASHBOARD, COST_DASHBOARD, Dashboard
from weirflow.functions.clock import HOUR
from weirflow.jobs.end_to_end import export_to_dashboard
from weirflow.jobs.history import aggregate_topic_history
from weirflow.operators.copies import deduplicate_by_key
from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, TRANSACTIONS
from weirflow.scratch import scratch_folder
from weirflow.sources.databases import Warehouse
from weirflow.sources.snapshot import Snapshot
from weirflow.sources.topics import FolderBroker
from weirflow.streaming.topic_views import dashboard_view


def _compute_from_table(
    spark: SparkSession, folder: str, dashboard: Dashboard
) -> DataFrame:
    table_df = Snapshot(spark, folder).table(dashboard.dataset)
    return dashboard.compute(deduplicate_by_key(table_df, *dashboard.columns))


def _compute_from_topic(
    spark: SparkSession, folder: str, dashboard: Dashboard
) -> DataFrame:
    view = dashboard_view(Snapshot(spark, folder).broker(), dashboard)
    return view.catch_up(scratch_folder(spark, "live-dashboard"))


def _compute_from_export(
    spark: SparkSession, folder: str, dashboard: Dashboard
) -> DataFrame:
    path = Snapshot(spark, folder).unpack_export(dashboard.dataset)
    run_dir = scratch_folder(spark, "end-to-end")
    broker = FolderBroker(spark, f"{run_dir}/topics")
    database = Warehouse(spark, f"{run_dir}/serving")
    return export_to_dashboard(
        spark, path, dashboard, broker, database, f"{run_dir}/ingest"
    )


def _cost_sql(rows: str, period: str = "day") -> str:
    bucket_expr = f"date_trunc('{period}', block_timestamp)::TIMESTAMP"
    return f"SELECT {bucket_expr} AS bucket_start, {sql.COST_METRICS} FROM {rows} GROUP BY 1"


def _blocks_sql(rows: str) -> str:
    bucket_expr = """date_trunc('hour', "timestamp")"""
    return f"SELECT {bucket_expr} AS bucket_start, {sql.BLOCK_METRICS} FROM {rows} GROUP BY 1"


def _coalesce_duplicates_sql(rows: str) -> str:
    return f"(SELECT max(COLUMNS(*)) FROM {rows} GROUP BY hash)"


def avg_ether_cost_per_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost dashboard: daily average transaction fee and value in ether."""
    return _compute_from_table(spark, folder, COST_DASHBOARD)


AVG_ETHER_COST_PER_TX_SQL = _cost_sql(sql.DISTINCT_TRANSACTIONS)


def block_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the block dashboard: hourly throughput, size, gas usage, difficulty and base fee."""
    return _compute_from_table(spark, folder, BLOCK_DASHBOARD)


BLOCK_METRICS_SQL = _blocks_sql(sql.DISTINCT_BLOCKS)


def history_transaction_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the transaction topic's full history into one row of cost metrics."""
    return aggregate_topic_history(Snapshot(spark, folder).broker(), COST_DASHBOARD)


HISTORY_TRANSACTION_COST_SQL = (
    f"SELECT {sql.COST_METRICS} FROM {sql.valid_records(TRANSACTIONS)}"
)


def history_block_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the block topic's full history into one row of block metrics."""
    return aggregate_topic_history(Snapshot(spark, folder).broker(), BLOCK_DASHBOARD)


HISTORY_BLOCK_METRICS_SQL = (
    f"SELECT {sql.BLOCK_METRICS} FROM {sql.valid_records(BLOCKS)}"
)


def batch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the history of both topics in one job.

    Returns one row per topic, for comparing published and declared transaction counts.
    """
    broker = Snapshot(spark, folder).broker()
    cost_df, blocks_df = (
        aggregate_topic_history(broker, dashboard).select(
            lit(dashboard.dataset.topic).alias("topic"), "*"
        )
        for dashboard in (COST_DASHBOARD, BLOCK_DASHBOARD)
    )
    return cost_df.unionByName(blocks_df, allowMissingColumns=True)


BATCH_HISTORY_SQL = f"""
SELECT 'eth_transactions' AS topic, * FROM ({HISTORY_TRANSACTION_COST_SQL})
UNION ALL BY NAME
SELECT 'eth_blocks' AS topic, * FROM ({HISTORY_BLOCK_METRICS_SQL})"""


def live_transaction_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the daily cost dashboard and return the result once caught up."""
    return _compute_from_topic(spark, folder, COST_DASHBOARD)


LIVE_TRANSACTION_COST_SQL = _cost_sql(sql.valid_records(TRANSACTIONS))


def live_block_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the hourly block dashboard and return the result once caught up."""
    return _compute_from_topic(spark, folder, BLOCK_DASHBOARD)


LIVE_BLOCK_METRICS_SQL = _blocks_sql(sql.valid_records(BLOCKS))


def live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live cost dashboard by hour, to chart alongside the hourly block dashboard."""
    return _compute_from_topic(spark, folder, COST_DASHBOARD.per(HOUR))


LIVE_METRICS_SQL = _cost_sql(sql.valid_records(TRANSACTIONS), "hour")


def export_to_cost_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transaction pipeline end to end: CSV, topic, serving table, cost dashboard."""
    return _compute_from_export(spark, folder, COST_DASHBOARD)


EXPORT_TO_COST_DASHBOARD_SQL = _cost_sql(
    _coalesce_duplicates_sql(sql.valid_lines(TRANSACTIONS))
)


def export_to_block_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the block pipeline end to end: CSV, topic, serving table, block dashboard."""
    return _compute_from_export(spark, folder, BLOCK_DASHBOARD)


EXPORT_TO_BLOCK_DASHBOARD_SQL = _blocks_sql(
    _coalesce_duplicates_sql(sql.valid_lines(BLOCKS))
)
