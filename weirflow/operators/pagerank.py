"""PageRank by power iteration (Page, Brin, Motwani and Winograd, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from weirflow.operators.adjacency import Adjacency, with_endpoint_labels
from weirflow.scratch import ScratchTable, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, in_degree, out_degree, score) for the graph of distinct (source, target) edges.

    Dangling nodes distribute their score evenly across all nodes. Each score is therefore a uniform
    base plus the damped inflow from incoming edges. Only the inflow is materialized. Since scores
    sum to 1, the base is derived from the total inflow, which is measured during the same write.
    """
    edges = materialize(edges.select("source", "target").distinct(), "edges")
    nodes = ScratchTable(_assign_node_ids(edges), "nodes", count=count("*"))
    node_count = max(nodes.measured["count"], 1)
    links = with_endpoint_labels(
        edges, nodes.rows.select("node", struct("id", "out_degree"))
    ).select(
        col("source_label.id").alias("source"),
        col("target_label.id").alias("target"),
        col("source_label.out_degree"),
    )

    def compute_score(total_inflow: float):
        return (1 - damping * total_inflow) / node_count + damping * coalesce(
            "inflow", lit(0.0)
        )

    inflow_table, total = None, 0.0
    inflow = nodes.rows.select(col("id").alias("node"), lit(0.0).alias("inflow"))
    with Adjacency(materialize(links, "links")) as graph:
        for _ in range(iterations):
            next_inflow = (
                graph.follow(inflow, "left")
                .groupBy(col("target").alias("node"))
                .agg(F.sum(compute_score(total) / col("out_degree")).alias("inflow"))
            )
            previous_table, inflow_table = inflow_table, ScratchTable(
                next_inflow, "inflow", total=F.sum("inflow")
            )
            inflow, total = inflow_table.rows, inflow_table.measured["total"] or 0.0
            if previous_table:
                previous_table.discard()

    nodes_with_inflow = nodes.rows.join(
        inflow.withColumnRenamed("node", "id"), "id", "left"
    )
    return nodes_with_inflow.select(
        "node", "in_degree", "out_degree", compute_score(total).alias("score")
    )


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Compute node degrees and assign a long `id`, which is much cheaper to shuffle than a name."""
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )
    return degrees.withColumn("id", monotonically_increasing_id())
