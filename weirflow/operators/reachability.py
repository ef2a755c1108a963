"""Earliest arrival times along time-respecting paths in a temporal graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
)

from weirflow.operators.adjacency import Adjacency
from weirflow.operators.forest import Forest
from weirflow.operators.ordered import look_back
from weirflow.operators.skew import HotKeys
from weirflow.scratch import ScratchTable, materialize

# Arrival time assigned to origins, earlier than any edge time.
MIN_TIME = -(2**63)

HOPS_PER_PASS = 3

_PASSES_PER_MERGE = 16

# With microsecond timestamps, these give chunks of about 19 hours and about one minute.
_CHUNK_BITS = (36, 26)


def find_earliest_arrivals(
    edges: DataFrame, origins: DataFrame, passes_before_compression: int = 8
) -> DataFrame:
    """Return (node, reached): the earliest arrival at each origin and each node reachable from one.

    `edges` is a materialized table of (source, target, time), where `time` is a long, and `origins`
    has a `node` column. Edge times must be strictly increasing along a path.

    Arrival times propagate from the most recently improved nodes until convergence, which takes as
    many hops as the longest optimal path. Long paths mostly run through chains of nodes with a
    single sender, so after `passes_before_compression` passes such chains are compressed into
    single edges.
    """
    origin_nodes = origins.select("node").distinct()
    arrivals = materialize(
        origin_nodes.withColumn("reached", lit(MIN_TIME)), "arrivals"
    )
    hops = edges.select("source", "target", col("time").alias("departs"), "time")
    arrivals, converged = _propagate_arrivals(hops, arrivals, passes_before_compression)
    if not converged:
        arrivals, _ = _propagate_arrivals(
            _compress_relay_chains(hops, origin_nodes),
            materialize(arrivals, "arrivals"),
            None,
        )
    return arrivals


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(F.min("reached").alias("reached"))


def _propagate_arrivals(
    hops: DataFrame, arrivals: DataFrame, max_passes: int | None
) -> tuple[DataFrame, bool]:
    """Propagate arrival times for up to `max_passes` passes, or until convergence if it is None.

    Returns (arrivals, converged). Each pass materializes only the arrivals it improved.
    """
    frontier, pass_count = arrivals, 0
    with Adjacency(hops) as graph:
        while pass_count != max_passes:
            known_arrivals = arrivals.toDF("known", "known_since")
            is_not_earlier = expr("node = known AND reached >= known_since")
            improved = _expand_frontier(graph, frontier).join(
                known_arrivals, is_not_earlier, "left_anti"
            )
            improved_table = ScratchTable(improved, "arrivals", fresh=count_if("fresh"))
            frontier = improved_table.rows.filter("fresh").drop("fresh")
            arrivals, pass_count = (
                arrivals.union(improved_table.rows.drop("fresh")),
                pass_count + 1,
            )
            if not improved_table.measured["fresh"]:
                return _min_arrival_per_node(arrivals), True
            if pass_count % _PASSES_PER_MERGE == 0:
                arrivals = materialize(_min_arrival_per_node(arrivals), "arrivals")
    return _min_arrival_per_node(arrivals), False


def _expand_frontier(graph: Adjacency, frontier: DataFrame) -> DataFrame:
    """Return the earliest arrivals within `HOPS_PER_PASS` hops of the frontier.

    The `fresh` column flags arrivals that have not been propagated yet.
    """
    candidates = frontier.withColumn("fresh", lit(False)).limit(0)
    for hop in range(1, HOPS_PER_PASS + 1):
        frontier = _min_arrival_per_node(
            graph.follow(frontier)
            .filter((col("departs") > col("reached")) & col("target").isNotNull())
            .select(col("target").alias("node"), col("time").alias("reached"))
        )
        candidates = candidates.unionByName(
            frontier.withColumn("fresh", lit(hop == HOPS_PER_PASS))
        )
    earliest_propagated = F.min(when(~col("fresh"), col("reached")))
    return candidates.groupBy("node").agg(
        F.min("reached").alias("reached"),
        (~F.min("reached").eqNullSafe(earliest_propagated)).alias("fresh"),
    )


def _compress_relay_chains(hops: DataFrame, origins: DataFrame) -> DataFrame:
    """Rewrite each edge that leaves a relay chain to start at the chain's entry point.

    A relay is a non-origin node with a single sender. If one of its incoming edges is traversable,
    so are all later ones. An outgoing edge is therefore traversable if and only if the latest
    incoming edge before it is. These dependencies form a forest of edges, whose roots are found by
    pointer jumping.
    """
    edges_with_ids = hops.drop("departs").withColumn(
        "edge", monotonically_increasing_id()
    )
    edges = materialize(edges_with_ids, "edges")
    relays = (
        edges.groupBy(col("target").alias("node"))
        .agg((F.min("source") == F.max("source")).alias("one_payer"))
        .filter("one_payer")
        .join(origins, "node", "left_anti")
    )
    endpoints = posexplode(array("source", "target")).alias("arrives", "node")
    events = edges.select("edge", "time", endpoints)
    events = HotKeys.of(events, "node").join(events, relays, ["node"], "edge")
    parent_links = (
        look_back(
            materialize(events, "events"),
            keys=["node"],
            order="time",
            chunks=[shiftright("time", bits) for bits in _CHUNK_BITS],
            last=when(col("arrives") == 1, struct("time", "edge")),
        )
        .filter((col("arrives") == 0) & col("last").isNotNull())
        .select(col("edge").alias("node"), col("last.edge").alias("parent"))
    )
    roots = (
        Forest(materialize(parent_links, "links"))
        .roots()
        .withColumnRenamed("node", "edge")
    )
    root_lookup = edges.select("edge", "source", "time").toDF(
        "root", "entrance", "entered"
    )
    entry_points = HotKeys.of(roots, "root").join(roots, root_lookup, ["root"], "edge")
    compressed = edges.join(entry_points, "edge", "left").select(
        coalesce("entrance", "source").alias("source"),
        "target",
        coalesce("entered", "time").alias("departs"),
        "time",
    )
    return materialize(compressed, "hops")
