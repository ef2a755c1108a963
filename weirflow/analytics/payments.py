"""Payment graph analytics. A payment is an executed, nonzero ether transfer to another address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from weirflow.functions import clock
from weirflow.functions import transactions as tx
from weirflow.functions.amounts import zero_if_null
from weirflow.operators.adjacency import with_endpoint_labels
from weirflow.operators.communities import louvain_communities
from weirflow.operators.components import connected_components
from weirflow.operators.copies import deduplicate_by_key
from weirflow.operators.forest import Forest
from weirflow.operators.ordered import look_back, with_row_number
from weirflow.operators.pagerank import pagerank
from weirflow.operators.ranking import top_k_distinct_per_key
from weirflow.operators.reachability import find_earliest_arrivals
from weirflow.operators.skew import HotKeys, duplicate_salt, with_group_aggregates
from weirflow.scratch import materialize


def payment_edges(transactions: DataFrame) -> DataFrame:
    """Return payments as graph edges from sender (`source`) to recipient (`target`)."""
    endpoint_renames = {"from_address": "source", "to_address": "target"}
    return transactions.filter(tx.is_payment()).withColumnsRenamed(endpoint_renames)


def largest_transfers(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` largest ether transfers per day, including creations and self-transfers."""
    output_cols = ["hash", "from_address", "to_address", "value"]
    transfers = transactions.filter(tx.transfers_ether()).select(
        clock.utc_date("block_timestamp").alias("block_date"), *output_cols
    )
    top_transfers = top_k_distinct_per_key(
        transfers, ["block_date"], [desc("value"), "hash"], k
    )
    return top_transfers.select("block_date", "place", *output_cols)


def returned_payments(transactions: DataFrame, max_gap: int = clock.DAY) -> DataFrame:
    """Match payments to their earliest return payment, dropping those without one.

    A return payment goes in the opposite direction and is strictly later, by at most `max_gap`
    microseconds. A self-join would be quadratic for high-volume address pairs. Instead, each pair's
    timestamps are scanned in descending order, tracking the next payment in each direction.
    """
    address_pair = {
        "low": least("source", "target"),
        "high": greatest("source", "target"),
    }
    payments = payment_edges(transactions).withColumns(
        {**address_pair, "time": unix_micros("block_timestamp")}
    )
    is_low_to_high = col("source") == col("low")
    payment = struct("time", "hash", "value")
    payments_by_time = payments.groupBy(*address_pair, "time").agg(
        F.min(when(is_low_to_high, payment)).alias("up"),
        F.min(when(~is_low_to_high, payment)).alias("down"),
    )
    with_next_payments = look_back(
        payments_by_time,
        keys=list(address_pair),
        order=-col("time"),
        chunks=[floor(-col("time") / clock.MINUTE)],
        pick=F.min,
        next_up=col("up"),
        next_down=col("down"),
    )
    directions = stack(
        lit(2), "low", "high", "up", "next_down", "high", "low", "down", "next_up"
    )
    gap = col("answer.time") - col("time")
    return_payments = (
        with_next_payments.select(
            "time", directions.alias("source", "target", "asked", "answer")
        )
        .filter(col("asked").isNotNull() & (gap <= max_gap))
        .drop("asked")
    )
    join_keys = ["source", "target", "time"]
    return (
        HotKeys.of(payments, *join_keys)
        .join(
            payments,
            materialize(return_payments, "answers"),
            join_keys,
            duplicate_salt(),
        )
        .select(
            "hash",
            col("source").alias("from_address"),
            col("target").alias("to_address"),
            "value",
            col("answer.hash").alias("return_hash"),
            col("answer.value").alias("return_value"),
            (gap / clock.SECOND).alias("gap_seconds"),
        )
        .distinct()
    )


def rank_addresses(transactions: DataFrame) -> DataFrame:
    """Compute the PageRank of each address in the payment graph."""
    return pagerank(payment_edges(transactions)).withColumnRenamed("node", "address")


def address_components(transactions: DataFrame) -> DataFrame:
    """Find connected components of the payment graph, each labeled by its minimum address."""
    labels = connected_components(payment_edges(transactions)).withColumnRenamed(
        "node", "address"
    )
    return with_group_aggregates(
        labels, "component", "address", component_size=count("*")
    )


def address_communities(transactions: DataFrame) -> DataFrame:
    """Detect Louvain communities in the payment graph, each labeled by its minimum address.

    Edges are weighted by payment count, so one large transfer does not outweigh recurring payments.
    """
    payments = deduplicate_by_key(payment_edges(transactions), "source", "target")
    edges = materialize(payments.groupBy("source", "target").count(), "edges")
    addresses = edges.select(
        explode(array("source", "target")).alias("address")
    ).distinct()
    # Use row numbers as node IDs: they are collision-free and a fifth the size of an address.
    node_ids = materialize(with_row_number(addresses, "node", [], ["address"]), "ranks")
    indexed_edges = with_endpoint_labels(edges, node_ids).select(
        "source_label", "target_label", "count"
    )
    labels = louvain_communities(indexed_edges.toDF("source", "target", "weight")).toDF(
        "node", "label"
    )
    address_labels = node_ids.join(labels, "node").drop("node")
    measures = {"community": F.min("address"), "community_size": count("*")}
    communities = with_group_aggregates(
        materialize(address_labels, "communities"), "label", "address", **measures
    )
    return communities.drop("label")


def trace_miner_funds(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find addresses that miner funds could have reached, with the earliest time and payment."""
    miners = blocks.select(col("miner").alias("node")).dropna().distinct()
    time = unix_micros("block_timestamp").alias("time")
    grouped_payments = payment_edges(transactions).groupBy("source", "target", time)
    payments = materialize(
        grouped_payments.agg(F.min("hash").alias("hash")), "payments"
    )
    arrivals = find_earliest_arrivals(payments, miners).withColumnRenamed(
        "node", "source"
    )
    first_payment = F.min(struct("time", "hash", "source"))
    return (
        HotKeys.of(payments, "source")
        .join(payments, arrivals, ["source"], "hash")
        .filter(col("time") > col("reached"))
        .groupBy(col("target").alias("address"))
        .agg(
            timestamp_micros(first_payment["time"]).alias("reached_at"),
            first_payment["hash"].alias("via_hash"),
            first_payment["source"].alias("via_address"),
        )
        .join(miners.toDF("address"), "address", "left_anti")
    )


def funding_roots(transactions: DataFrame) -> DataFrame:
    """Return each address's first funder and depth, and the root and size of its funding tree.

    An address is a root if its first payment is outgoing. A funder's own first payment is never
    later than the funding payment, so the funding graph is acyclic.
    """
    endpoints = array(
        struct(col("source").alias("node"), lit(None).cast("string").alias("parent")),
        struct(col("target").alias("node"), col("source").alias("parent")),
    )
    funders = materialize(
        payment_edges(transactions)
        .select(*tx.CHAIN_ORDER, inline(endpoints))
        .groupBy("node")
        .agg(F.min(struct(*tx.CHAIN_ORDER, "parent"))["parent"].alias("parent")),
        "funders",
    )
    roots = Forest(funders.filter(col("parent").isNotNull())).roots()
    lineage = funders.join(roots, "node", "left").select(
        col("node").alias("address"),
        col("parent").alias("funder"),
        coalesce("root", "node").alias("root_address"),
        zero_if_null("depth").alias("depth"),
    )
    return with_group_aggregates(
        materialize(lineage, "funding-lines"),
        "root_address",
        "address",
        family_size=count("*"),
    )
