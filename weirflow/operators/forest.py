"""Roots, depths and ancestors in trees of any depth, computed by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
)

from weirflow.operators.skew import HotKeys, with_shuffle_hint
from weirflow.scratch import ScratchTable


class Forest:
    """A forest defined by acyclic (node, parent) links, with one row per non-root node.

    Each node holds a pointer to an ancestor, and each iteration replaces it with that ancestor's
    pointer. The distance covered doubles, so a chain of a billion nodes takes 30 iterations. Each
    iteration is written to shared storage. `parent_links` is read more than once, so it should
    be materialized too.
    """

    def __init__(self, parent_links: DataFrame):
        pointers = parent_links.select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("at_root"),
        )
        self._passes = [pointers]
        has_unresolved = True
        while has_unresolved:
            pointer_table = ScratchTable(
                _jump_pointers(pointers), "forest", open=count_if(~col("at_root"))
            )
            pointers = pointer_table.rows
            has_unresolved = pointer_table.measured["open"] > 0
            self._passes.append(pointers)

    def roots(self) -> DataFrame:
        """Return (node, root, depth) for every non-root node."""
        return self._passes[-1].select("node", col("ancestor").alias("root"), "depth")

    def with_ancestors(self, nodes: DataFrame) -> DataFrame:
        """Return the given nodes (at most one per tree) and all their ancestors in a `node` column.

        Pointers are applied from the longest jump to the shortest. Each step adds the ancestors
        halfway between those already found.
        """
        node_and_ancestor = explode(array_compact(array("node", "ancestor"))).alias(
            "node"
        )
        for pointers in reversed(self._passes[:-1]):
            nodes = nodes.join(pointers, "node", "left").select(node_and_ancestor)
        return nodes.distinct()


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance the pointers that have not reached a root. An ancestor with no pointer is a root."""
    unresolved = pointers.filter(~col("at_root"))
    ancestor_pointers = pointers.toDF("ancestor", "_next", "_depth", "_at_root")
    advanced = (
        HotKeys.of(unresolved, "ancestor")
        .join(
            unresolved,
            with_shuffle_hint(ancestor_pointers),
            ["ancestor"],
            "node",
            "left",
        )
        .select(
            "node",
            coalesce("_next", "ancestor"),
            col("depth") + coalesce("_depth", lit(0)),
            coalesce("_at_root", lit(True)),
        )
    )
    return pointers.filter("at_root").union(advanced)
