"""Distinguish the main chain from stale forks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lag,
    last,
    lead,
    lit,
    when,
)

from weirflow.operators.copies import deduplicate_by_key
from weirflow.operators.forest import Forest
from weirflow.operators.ordered import integer_chunk
from weirflow.operators.ranking import top_k_per_key
from weirflow.operators.skew import SALT_COLUMN, HotKeys
from weirflow.scratch import materialize


def resolve_main_chain(blocks: DataFrame) -> DataFrame:
    """Return each block's tree root, chain head, main-chain flag and confirmation count.

    A block links to its stored parent if the parent has a lower number; otherwise it is a root. A
    tree's head is chosen by highest number, then highest total difficulty, then lowest hash.

    Chains are very long but rarely fork, so linear runs of blocks are first collapsed into
    segments. Root lookup and ancestor traversal then run on the much smaller segment graph.
    """
    segmented_blocks = materialize(_with_segments(blocks), "segment-members")
    edges = materialize(_build_segment_edges(segmented_blocks), "segment-links")
    forest = Forest(edges.select("node", "parent"))

    tips = segmented_blocks.filter("is_last").join(forest.roots(), "node", "left")
    segments = materialize(
        tips.withColumn("root", coalesce("root", "node")), "segments"
    )
    head_order = [desc("number"), desc_nulls_last("total_difficulty"), "hash"]
    heads = materialize(top_k_per_key(segments, ["root"], head_order, 1), "heads")

    # The main chain covers the head's entire segment and each ancestor up to its branch point.
    main_chain_bounds = (
        edges.join(forest.with_ancestors(heads.select("node")), "node")
        .select("parent", "parent_number")
        .union(heads.select("node", "number"))
        .toDF("node", "main_until")
    )
    tree_heads = heads.select("root", "hash", "number").toDF(
        "root", "head_hash", "head_number"
    )
    resolved_segments = (
        HotKeys.of(segments, "root")
        .join(segments.select("node", "root"), tree_heads, ["root"], "node")
        .join(main_chain_bounds, "node", "left")
    )
    on_main = coalesce(col("number") <= col("main_until"), lit(False))
    return segmented_blocks.join(resolved_segments, "node").select(
        "hash",
        "number",
        col("root").alias("root_hash"),
        "head_hash",
        on_main.alias("on_main"),
        when(on_main, col("head_number") - col("number")).alias("confirmations"),
    )


def _with_segments(blocks: DataFrame) -> DataFrame:
    """Assign each block to a segment: a parent-to-child path whose first hash is its `node` ID.

    Within a chunk of heights, a block extends the preceding row's segment if that row is its
    parent. Any split into paths gives a correct result, so skewed heights can safely be salted.
    """
    deduplicated = deduplicate_by_key(
        blocks, "hash", "number", "parent_hash", "total_difficulty"
    )
    salted = HotKeys.of(blocks, "number").spread(deduplicated, ["number"], by="hash")
    window = Window.partitionBy(integer_chunk("number"), SALT_COLUMN).orderBy(
        "number", "hash"
    )
    extends_segment = (col("parent_hash") == lag("hash").over(window)) & (
        col("number") > lag("number").over(window)
    )
    first_hash = last(when(col("is_first"), col("hash")), ignorenulls=True)
    return (
        salted.withColumn("is_first", ~extends_segment.eqNullSafe(True))
        .withColumn("node", first_hash.over(window))
        .withColumn("is_last", lead("is_first", default=True).over(window))
        .drop(SALT_COLUMN)
    )


def _build_segment_edges(segmented_blocks: DataFrame) -> DataFrame:
    """Return (node, parent, parent_number): each segment's parent segment and branch height."""
    first_blocks = segmented_blocks.filter("is_first").select(
        "node", "number", "parent_hash"
    )
    parent_renames = {
        "hash": "parent_hash",
        "node": "parent",
        "number": "parent_number",
    }
    parents = segmented_blocks.select(*parent_renames).withColumnsRenamed(
        parent_renames
    )
    return (
        HotKeys.of(first_blocks, "parent_hash")
        .join(first_blocks, parents, ["parent_hash"], "node")
        .filter(col("parent_number") < col("number"))
        .select("node", "parent", "parent_number")
    )
