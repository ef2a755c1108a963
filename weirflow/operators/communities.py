"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

Label propagation would be cheaper, but exchanges and other hubs make it merge nearly the whole
graph. Modularity counts only the intra-community weight in excess of that expected by chance.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, struct, when

from weirflow.functions.amounts import zero_if_null
from weirflow.operators.adjacency import Adjacency, with_endpoint_labels
from weirflow.operators.components import connected_components
from weirflow.operators.skew import HotKeys, salted_join, with_shuffle_hint
from weirflow.scratch import ScratchTable, materialize


def louvain_communities(edges: DataFrame, min_gain: float = 1e-12) -> DataFrame:
    """Return (node, community) for the endpoints of the (source, target, weight) edges.

    Direction and self-loops are ignored, and weights must be positive integers. At each level, all
    nodes move simultaneously to their best neighbouring community until a sweep no longer improves
    modularity. The communities then become the nodes of a coarser graph. The algorithm stops at the
    first level with no improvement. The default `min_gain` is only a tolerance for rounding error.

    Simultaneous moves can leave a community disconnected. Each connected component becomes its own
    community, which further increases modularity, and is labelled with its minimum node id.
    """
    source, target = col("source"), col("target")
    both_directions = arrays_zip(array(source, target), array(target, source))
    endpoints = inline(both_directions).alias("source", "target")
    base_level = level = _Level(
        edges.filter(source != target).select(endpoints, "weight")
    )
    communities = level.nodes.select("node", col("node").alias("community"))
    while (members := level.move_nodes(min_gain)) is not None:
        merged = HotKeys.of(communities, "community").join(
            communities,
            with_shuffle_hint(members.toDF("community", "merged")),
            ["community"],
            "node",
        )
        communities = materialize(
            merged.select("node", "merged").toDF(*members.columns), "members"
        )
        coarse_edges = with_endpoint_labels(level.edges, members).select(
            "source_label", "target_label", "weight"
        )
        level = _Level(coarse_edges.toDF("source", "target", "weight"))

    internal_edges = with_endpoint_labels(base_level.edges, communities).filter(
        "source_label = target_label"
    )
    components = base_level.nodes.join(
        with_shuffle_hint(connected_components(internal_edges)), "node", "left"
    )
    return components.select("node", coalesce("component", "node").alias("community"))


class _Level:
    """One Louvain level, with edges in both directions. Self-loops hold a merged node's internal weight."""

    def __init__(self, edges: DataFrame):
        edge_weights = edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        edge_table = ScratchTable(edge_weights, "edges", total=F.sum("weight"))
        strengths = edge_table.rows.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        self.edges = edge_table.rows
        self.nodes = materialize(strengths, "nodes")
        self._total = edge_table.measured["total"] or 1

    def move_nodes(self, min_gain: float) -> DataFrame | None:
        """Return (node, community) after the last sweep that improved modularity, or None if none did."""
        members = self.nodes.withColumns(
            {"community": col("node"), "volume": col("strength")}
        )
        # Each sweep also computes the modularity of its input assignment.
        excess_weight = zero_if_null("weight") - col("strength") / self._total * col(
            "volume"
        )
        metrics = {"modularity": zero_if_null(F.sum(excess_weight)) / self._total}
        best_members, best_modularity = None, -1.0
        with Adjacency(self.edges) as graph:
            for sweep in itertools.count():
                # On the first sweep, double each candidate's volume to account for other nodes joining it.
                sweep_result = self._sweep(graph, members, crowding=1 if sweep else 2)
                sweep_table = ScratchTable(sweep_result, "members", **metrics)
                if (
                    sweep
                    and sweep_table.measured["modularity"] > best_modularity + min_gain
                ):
                    best_members = members.select("node", "community")
                elif sweep > 1:
                    return best_members
                best_modularity = max(
                    sweep_table.measured["modularity"], best_modularity
                )
                assignments = sweep_table.rows.drop("weight", "volume")
                volumes = assignments.groupBy("community").agg(
                    F.sum("strength").alias("volume")
                )
                members = salted_join(
                    assignments, with_shuffle_hint(volumes), "community", "node"
                )

    def _sweep(self, graph: Adjacency, members: DataFrame, crowding: int) -> DataFrame:
        strength = col("strength")
        volume = col("volume")
        weight = col("weight")
        community_weights = (
            graph.follow(members.select("node", "community", "volume"))
            .groupBy("target", "community", "volume")
            .agg(F.sum(when(col("source") != col("target"), weight).otherwise(0)))
            .toDF("node", "other", "other_volume", "weight")
        )
        is_own_community = col("other") == col("community")
        move_score = weight - strength / self._total * crowding * col("other_volume")
        best_moves = (
            graph.hubs.join(
                community_weights, with_shuffle_hint(members), ["node"], "other"
            )
            .groupBy("node", "strength", "community", "volume")
            .agg(
                F.sum(when(is_own_community, weight)).alias("weight"),
                F.max(
                    when(
                        ~is_own_community,
                        struct(move_score.alias("appeal"), "other_volume", "other"),
                    )
                ).alias("best"),
            )
        )
        # A node with no intra-community edge, not even a self-loop, always prefers to move.
        stay_score = weight - strength / self._total * (volume - strength)
        has_gain = weight.isNull() | (col("best.appeal") > stay_score)
        # Two nodes that each dominate their community would just swap places, so a dominant node
        # (a singleton or a hub) may only move to a higher-volume community, with ties broken by id.
        can_move = (volume > 3 * strength) | (
            struct("best.other_volume", "best.other") > struct("volume", "community")
        )
        community = when(has_gain & can_move, col("best.other")).otherwise(
            col("community")
        )
        return best_moves.select(
            "node", strength, weight, volume, community.alias("community")
        )
