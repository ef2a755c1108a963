"""Exact top-k set similarity join by Jaccard index.

Pairing all sets that share a member is quadratic as soon as one member, such as a bot, appears in
a large fraction of them. Members are therefore processed iteratively, rarest first, and each pair
is found in the iteration of its rarest shared member. Two optimizations keep later iterations small:

* Processed members are removed, and sets that become identical are merged into one group.
  Candidate pairs are generated between groups rather than sets, and each group is represented by
  its few smallest sets, which have the highest similarity. Sets that share the same bots form one
  group, regardless of the number of bots.
* A set's current k-th best match defines its similarity threshold. A group stops probing for
  candidates once its remaining members cannot meet the threshold of any of its sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from weirflow.operators.ranking import top_k_per_key
from weirflow.operators.skew import salted_join, with_group_aggregates
from weirflow.scratch import ScratchTable, materialize
from weirflow.session import get_shuffle_partitions

MIN_SHARED = 2

_GROUPS_PER_LIST = 4096
_DIGEST_PIECES = 1024


def find_most_similar_sets(
    memberships: DataFrame, k: int, initial_max_degree: int = 64, growth_factor: int = 8
) -> DataFrame:
    """Return the `k` most similar sets for each set as (set, place, other, shared, similarity).

    `memberships` holds (set, member) rows and may contain duplicates. Matches share at least two
    members and are ranked by descending similarity, then by name. The first iteration processes
    members that appear in up to `initial_max_degree` groups, and each later one multiplies that
    limit by `growth_factor`. These two parameters affect only performance.
    """
    deduplicated = materialize(
        memberships.select("set", "member").distinct(), "memberships"
    )
    sizes = (
        deduplicated.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(f"size >= {MIN_SHARED}")
    )
    sets = materialize(sizes.withColumn("group", monotonically_increasing_id()), "sets")
    entries = salted_join(deduplicated, sets, "set", "member")
    entries = materialize(entries["group", "member"], "entries")
    empty_pairs = sets.selectExpr(
        "*", "set AS other", "size AS other_size", "size AS shared"
    ).limit(0)
    top_pairs, max_degree = _get_top_pairs(empty_pairs, k), initial_max_degree
    while True:
        degrees = with_group_aggregates(entries, "member", "group", degree=count("*"))
        degree_table = ScratchTable(degrees, "entries", least=F.min("degree"))
        if degree_table.measured["least"] is None:
            return top_pairs.select("set", "place", "other", "shared", "similarity")
        max_degree = max(max_degree, 2 * degree_table.measured["least"])
        current_entries, remaining_entries = (
            degree_table.rows.filter(f"degree {op} {max_degree}") for op in ("<=", ">")
        )

        groups = materialize(
            _compute_min_overlaps(sets, top_pairs, k).join(
                _find_group_merges(remaining_entries), "group", "left"
            ),
            "groups",
        )
        next_entries = salted_join(
            remaining_entries, groups.filter("group = next"), "group", "member"
        )
        next_entries = materialize(
            next_entries["group", "member", "remaining"], "entries"
        )
        group_pairs = _compute_overlaps(
            current_entries,
            groups.fillna({"remaining": 0}),
            next_entries.drop("remaining"),
        )
        top_pairs = materialize(
            _get_top_pairs(
                _expand_group_pairs(group_pairs, sets, k).unionByName(top_pairs, True),
                k,
            ),
            "partners",
        )

        has_enough_members = col("remaining") >= MIN_SHARED
        merged = salted_join(sets, groups.filter(has_enough_members), "group", "set")
        sets = materialize(
            merged.select("set", "size", col("next").alias("group")), "sets"
        )
        entries, max_degree = (
            next_entries.filter(has_enough_members).drop("remaining"),
            max_degree * growth_factor,
        )


def _get_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    # A pair can reappear in a later iteration with a partial count; the maximum is its full overlap.
    overlaps = pairs.groupBy("set", "size", "other", "other_size").agg(
        F.max("shared").alias("shared")
    )
    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    scored = overlaps.withColumn("similarity", similarity)
    return top_k_per_key(scored, ["set"], [desc("similarity"), "other"], k)


def _compute_min_overlaps(sets: DataFrame, top_pairs: DataFrame, k: int) -> DataFrame:
    """Return (group, need): the minimum overlap for any set in the group to gain a top-k match."""
    thresholds = top_pairs.filter(col("place") == k).select("set", "similarity")
    min_overlap = greatest(
        ceil(col("similarity") * col("size") - 1e-6), lit(MIN_SHARED)
    )
    return (
        sets.join(thresholds, "set", "left")
        .groupBy("group")
        .agg(F.min(min_overlap).alias("need"))
    )


def _find_group_merges(remaining_entries: DataFrame) -> DataFrame:
    """Map each group to the lowest group ID that has the same remaining members.

    Returns (group, next, remaining), where `next` is that ID and `remaining` is the member count.
    """

    def compute_digest(column: str) -> Column:
        return sha2(to_json(sort_array(collect_list(column))), 256).alias("digest")

    bucket = pmod(xxhash64("member"), lit(_DIGEST_PIECES))
    digests = (
        remaining_entries.groupBy("group", bucket)
        .agg(compute_digest("member"), count("*").alias("remaining"))
        .groupBy("group")
        .agg(compute_digest("digest"), F.sum("remaining").alias("remaining"))
    )
    canonical_groups = digests.groupBy("digest").agg(F.min("group").alias("next"))
    return digests.join(canonical_groups, "digest").drop("digest")


def _compute_overlaps(
    current_entries: DataFrame, groups: DataFrame, next_entries: DataFrame
) -> DataFrame:
    """Compute the overlap of group pairs that share a member in `current_entries`.

    Returns (group, other_group, shared) for the pairs that meet the minimum overlap, `need`.
    """
    member_counts = current_entries.groupBy("group").agg(count("*").alias("used"))
    probe_groups = groups.join(member_counts, "group").filter(
        "used + remaining >= need"
    )
    # Shuffle each member's groups as bounded posting lists, then generate and count pairs locally.
    bucket = pmod(xxhash64("group"), ceil(col("degree") / _GROUPS_PER_LIST)).alias(
        "part"
    )
    posting_lists = current_entries.groupBy("member", bucket).agg(
        collect_list("group").alias("others")
    )
    other_groups = groups.select(
        *(col(c).alias(f"other_{c}") for c in ("group", "next", "remaining"))
    )
    candidates = materialize(
        current_entries.join(probe_groups, "group")
        .join(posting_lists, "member")
        .repartition(get_shuffle_partitions(current_entries.sparkSession), "group")
        .select(
            "group", "need", "next", "remaining", explode("others").alias("other_group")
        )
        .groupBy("group", "need", "next", "remaining", "other_group")
        .agg(count("*").alias("shared"))
        .filter("shared + remaining >= need")
        .join(other_groups, "other_group")
        .filter("shared + least(remaining, other_remaining) >= need"),
        "pairs",
    )
    # Count the overlap in unprocessed members by looking up the smaller group's in the larger group.
    is_smaller = col("remaining") <= col("other_remaining")
    sides = {
        "smaller": when(is_smaller, col("next")).otherwise(col("other_next")),
        "larger": when(is_smaller, col("other_next")).otherwise(col("next")),
    }
    candidates = candidates.withColumns(sides)
    remaining_overlaps = (
        candidates.select(*sides)
        .distinct()
        .join(next_entries.toDF("smaller", "member"), "smaller")
        .join(next_entries.toDF("larger", "member"), ["larger", "member"])
        .groupBy(*sides)
        .count()
    )
    joined = candidates.filter("smaller IS NOT NULL").join(
        remaining_overlaps, list(sides), "left"
    )
    return (
        joined.unionByName(
            candidates.filter("smaller IS NULL"), allowMissingColumns=True
        )
        .withColumn("shared", col("shared") + coalesce("count", lit(0)))
        .filter("shared >= need")
        .select("group", "other_group", "shared")
    )


def _expand_group_pairs(group_pairs: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """Expand group pairs into their best set pairs, keeping k + 1 to allow for a self-match."""
    size_order = ["other_size", "other"]
    other_sets = sets.select("set", "size", "group").toDF(
        "other", "other_size", "other_group"
    )
    candidates = group_pairs.join(
        top_k_per_key(other_sets, ["other_group"], size_order, k + 1), "other_group"
    )
    return (
        sets.join(
            top_k_per_key(candidates, ["group", "shared"], size_order, k + 1), "group"
        )
        .filter(col("set") != col("other"))
        .select("set", "size", "other", "other_size", "shared")
    )
