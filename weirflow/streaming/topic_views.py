"""Registry of live views that depend only on the transaction and block topics."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from weirflow.analytics.dashboards import BLOCK_DASHBOARD, COST_DASHBOARD, Dashboard
from weirflow.schemas import ARRIVAL_ORDER, BLOCKS, TRANSACTIONS
from weirflow.sources.topics import Broker
from weirflow.streaming import views
from weirflow.streaming.ingest import stream_dead_letters, stream_valid_rows
from weirflow.streaming.sinks import LatestView, LiveView


def dashboard_view(broker: Broker, dashboard: Dashboard) -> LiveView:
    """Build a live dashboard over the valid records in its dataset's topic."""
    return views.live_dashboard(
        stream_valid_rows(broker, dashboard.dataset, dashboard.inputs), dashboard
    )


def _stream_transactions(broker: Broker) -> DataFrame:
    """Stream valid transactions with their amounts and receipt status. Call data is not decoded."""
    optional_columns = ["value", "gas_price", "receipt_gas_used", "receipt_status"]
    return stream_valid_rows(broker, TRANSACTIONS, optional_columns)


def _stream_transactions_and_blocks(broker: Broker) -> tuple[DataFrame, DataFrame]:
    block_headers = stream_valid_rows(
        broker, BLOCKS, ["miner", "transaction_count", "base_fee_per_gas"]
    )
    return _stream_transactions(broker), block_headers.drop("nonce")


def _build_view_over_latest(
    build_view: Callable[..., LiveView], *streams: DataFrame
) -> LiveView:
    """Build a view over the latest version of each hash, regardless of processing order.

    Incremental updates would require retracting an earlier version's contribution. Instead, a
    narrow projection of the latest row per hash is materialized and the view is computed on read.
    """

    def compute_view(latest_df: DataFrame) -> DataFrame:
        view = build_view(
            *(latest_df.filter(col("stream") == i) for i in range(len(streams)))
        )
        return view.present(view.stream) if view.present else view.stream

    tagged_streams = (
        stream.withColumn("stream", lit(i)) for i, stream in enumerate(streams)
    )
    versions_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    projected_df = versions_df.drop("topic", "record_key", "payload")
    return LatestView(
        projected_df, ["stream", "hash"], ARRIVAL_ORDER, present=compute_view
    )


def _deduplicated_transactions_view(broker: Broker) -> LiveView:
    latest_view = views.latest_versions(
        stream_valid_rows(broker, TRANSACTIONS), TRANSACTIONS
    )
    return replace(latest_view, present=lambda df: df.select(*TRANSACTIONS.columns))


TOPIC_VIEWS: dict[str, Callable[[Broker], LiveView]] = {
    "cost": lambda broker: dashboard_view(broker, COST_DASHBOARD),
    "block-metrics": lambda broker: dashboard_view(broker, BLOCK_DASHBOARD),
    "dead-letters": lambda broker: LiveView(stream_dead_letters(broker)),
    "unique-transactions": _deduplicated_transactions_view,
    "newest-blocks": lambda broker: views.latest_versions(
        stream_valid_rows(broker, BLOCKS), BLOCKS
    ),
    "block-details": lambda broker: _build_view_over_latest(
        views.with_block_details, *_stream_transactions_and_blocks(broker)
    ),
    "block-completeness": lambda broker: views.block_completeness(
        *_stream_transactions_and_blocks(broker)
    ),
    "gas-price": lambda broker: _build_view_over_latest(
        views.sliding_gas_price, _stream_transactions(broker)
    ),
    "sender-sessions": lambda broker: _build_view_over_latest(
        views.sender_sessions, _stream_transactions(broker)
    ),
    "sender-totals": lambda broker: _build_view_over_latest(
        views.sender_totals, _stream_transactions(broker)
    ),
    "throughput": lambda broker: views.hourly_throughput(_stream_transactions(broker)),
}
