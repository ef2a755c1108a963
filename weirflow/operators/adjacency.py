"""Join (source, target) edges to their nodes in graphs skewed by high-degree hubs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, struct

from weirflow.operators.skew import SALT_COLUMN, HotKeys, with_shuffle_hint
from weirflow.session import get_shuffle_partitions


class Adjacency:
    """Context manager that caches materialized edges, partitioned by `source`.

    Each `follow` call then shuffles only the nodes, never the edges. Hub edges are salted across
    many partitions. If an executor is lost, its partitions are recomputed from the materialized table.
    """

    def __init__(self, edges: DataFrame):
        self.hubs = HotKeys.of(edges, "source")
        salted = self.hubs.spread(edges, ["source"], by=struct(*edges.columns))
        partitioned = salted.repartition(
            get_shuffle_partitions(edges.sparkSession), "source", SALT_COLUMN
        )
        self._edges = partitioned.sortWithinPartitions("source", SALT_COLUMN)

    def __enter__(self) -> "Adjacency":
        self._edges.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def follow(self, nodes: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges to `nodes` on `source` = `node`, adding each source node's columns."""
        source_nodes = self.hubs.replicate(
            nodes.withColumnRenamed("node", "source"), ["source"]
        )
        return self._edges.join(
            with_shuffle_hint(source_nodes), ["source", SALT_COLUMN], how
        ).drop(SALT_COLUMN)


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join (node, label) rows to materialized edges as `source_label` and `target_label`."""
    hubs = HotKeys.of(
        edges.select(explode(array("source", "target")).alias("node")), "node"
    )
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        edges = hubs.join(
            edges,
            with_shuffle_hint(labels.toDF(endpoint, f"{endpoint}_label")),
            [endpoint],
            opposite,
            "left",
        )
    return edges
