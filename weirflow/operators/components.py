"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from weirflow.operators.adjacency import with_endpoint_labels
from weirflow.operators.forest import Forest
from weirflow.operators.skew import HotKeys, with_shuffle_hint
from weirflow.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (source, target) edges with the smallest node in its component.

    Each node takes its smallest neighbour as its parent, if that neighbour is smaller than itself.
    The resulting trees are contracted into their roots, and the process repeats on the much smaller
    graph of roots. The number of iterations is logarithmic in component size, regardless of
    diameter. Returns (node, component); self-loops are ignored.
    """
    root_mappings = []
    graph = _to_undirected_edges(edges)
    while graph.measured["edges"] or not root_mappings:
        parent_links = graph.rows.groupBy(col("target").alias("node")).agg(
            F.min("source").alias("parent")
        )
        roots = (
            Forest(materialize(parent_links, "links")).roots().select("node", "root")
        )
        root_mappings.append(roots)
        endpoint_roots = {
            endpoint: coalesce(f"{endpoint}_label", endpoint)
            for endpoint in ("source", "target")
        }
        contracted = _to_undirected_edges(
            with_endpoint_labels(graph.rows, roots).withColumns(endpoint_roots)
        )
        graph.discard()
        graph = contracted

    components = root_mappings.pop().toDF("node", "component")
    for roots in reversed(root_mappings):
        component_lookup = with_shuffle_hint(
            components.withColumnRenamed("node", "root")
        )
        joined = HotKeys.of(roots, "root").join(
            roots, component_lookup, ["root"], "node", "left"
        )
        labeled_nodes = joined.select("node", coalesce("component", "root"))
        components = materialize(components.union(labeled_nodes), "components")
    component_roots = components.select(
        col("component").alias("node"), "component"
    ).distinct()
    return components.unionByName(component_roots)


def _to_undirected_edges(edges: DataFrame) -> ScratchTable:
    """Drop self-loops, normalize edges so that source < target, and deduplicate them."""
    normalized = edges.filter(col("source") != col("target")).select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ScratchTable(normalized.distinct(), "edges", edges=count("*"))
