"""Cluster senders into behavioural segments, such as occasional users, traders and payout wallets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, log1p

from weirflow.functions.amounts import wei_to_ether, total
from weirflow.functions.transactions import has_call_data
from weirflow.models.clustering import cluster
from weirflow.operators.copies import deduplicate_by_key


def segment_senders(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return each sender's activity metrics and zero-based segment id.

    The metrics are transaction count, recipient count, ether sent and share of contract calls. The
    first three are heavy-tailed, so they are clustered on a log scale.
    """
    senders = (
        deduplicate_by_key(
            transactions,
            "from_address",
            "to_address",
            "value",
            has_call_data().alias("calls"),
        )
        .groupBy("from_address")
        .agg(
            count("*").alias("tx_count"),
            countDistinct("to_address").alias("recipient_count"),
            wei_to_ether(total("value")).alias("sent_eth"),
            (count_if("calls") / count("*")).alias("call_share"),
        )
    )
    log_features = {
        name: log1p(name) for name in ("tx_count", "recipient_count", "sent_eth")
    }
    points, model = cluster(
        senders, {**log_features, "call_share": col("call_share")}, k, 50
    )
    predictions = (
        model.transform(points) if model else points.withColumn("prediction", lit(0))
    )
    return predictions.select(*senders.columns, col("prediction").alias("segment"))
