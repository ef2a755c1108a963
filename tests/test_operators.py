"""Test the generic operators against plain Python on data with hot keys, ties and nulls."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, nullifzero, when

from tests.compare import assert_same_rows, collect_sorted_rows, shuffled_rows
from weirflow.operators.copies import coalesce_duplicates, deduplicate_by_key
from weirflow.operators.nearby import drop_duplicates_within_batch
from weirflow.operators.ordered import look_back, with_row_number, with_trailing_values
from weirflow.operators.overlap import find_most_similar_sets
from weirflow.operators.percentiles import exact_percentiles
from weirflow.operators.ranking import top_k_distinct_per_key
from weirflow.operators.skew import SALT_COLUMN, HotKeys
from weirflow.session import default_settings


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which have the key 0."""
    return spark.range(9000).select("id", expr("if(id % 3 = 0, 0, id) AS key"))


def test_equal_rows_with_different_hashes_are_not_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("A", 1), ("", 1)], "hash string, n long"
    )
    assert collect_sorted_rows(deduplicate_by_key(df, "n")) == [(1,)] * 3


def test_deduplication_compares_hashes_exactly_and_collapses_incomplete_versions(spark):
    # These two synthetic values are constructed to collide under 64-bit hashing.
    hash_a = "0x0000001fc261d80000000000000000000000006fa008a1000000000000000000"
    hash_b = "0x00000005c6f4a7000000000000000000000000f1ff9f9f000000000000000000"
    hashes = [hash_a, hash_b, "0x" + hash_a[2:].upper(), "0x" + "61" * 32, "a" * 32]
    rows = [(row_hash, n) for row_hash in hashes for n in (None, 1)]
    assert (
        collect_sorted_rows(
            deduplicate_by_key(spark.createDataFrame(rows, "hash string, n long"), "n")
        )
        == [(1,)] * 5
    )


def test_coalesce_duplicates_merges_non_null_values(spark):
    rows = [("a", None, "x"), ("a", 2, None), ("a", 1, "é"), ("b", None, None)]
    merged_df = coalesce_duplicates(
        spark.createDataFrame(rows, "hash string, n long, text string")
    )
    assert collect_sorted_rows(merged_df) == [("a", 2, "é"), ("b", None, None)]


def test_hot_key_is_distributed_across_all_salts(skewed):
    hot_keys = HotKeys.of(skewed, "key")
    sizes = collect_sorted_rows(
        hot_keys.spread(skewed, ["key"], "id")
        .groupBy("key", SALT_COLUMN)
        .count()
        .select("count")
    )
    (num_salts,) = hot_keys.salts.values()
    assert num_salts > 4 and max(sizes)[0] < 2 * 3000 / num_salts


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "x"), (0, "y"), (1, "z"), (None, "")], "key long, v string"
    )
    salted_df = HotKeys.of(skewed, "key").join(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(salted_df, skewed.join(lookup_df, ["key"], how))


def test_hot_key_threshold_scales_with_input_size_and_partition_count(spark):
    assert HotKeys.of(spark.range(100), lit(0)).salts
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    assert (
        len(HotKeys.of(session.range(10**6), expr("if(id % 2500 = 0, 0, id)")).salts)
        == 1
    )


def test_batch_deduplication_reduces_duplicates_and_preserves_all_keys(skewed):
    counts = Counter(
        key
        for _, key in collect_sorted_rows(
            drop_duplicates_within_batch(skewed.coalesce(2), ["key"])
        )
    )
    assert counts[0] == 2 and len(counts) == 6001


def test_row_numbers_are_consecutive_when_key_spans_partitions(skewed):
    expected = [(n, n if n % 3 else 0, 0 if n % 3 else n // 3) for n in range(9000)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(skewed.sparkSession, no_coalesce_conf):
        assert_same_rows(with_row_number(skewed, "position", ["key"], ["id"]), expected)


@pytest.mark.parametrize("sizes", [(), (7,), (12, 3)], ids=str)
@pytest.mark.parametrize("pick, extreme", [(F.max, max), (F.min, min)])
def test_look_back_spans_chunks_and_excludes_other_keys_and_ties(
    spark, pick, extreme, sizes
):
    rng = Random(2)
    values = [None, None, *range(1000)]
    rows = [
        (rng.choice("aab"), rng.randrange(90), rng.choice(values)) for _ in range(300)
    ]
    expected = [
        (
            *row,
            extreme(
                (v for k, t, v in rows if k == row[0] and t < row[1] and v),
                default=None,
            ),
        )
        for row in rows
    ]
    df = spark.createDataFrame(rows, "key string, time long, value long")
    chunks = [when(col("key") == "a", floor(col("time") / size)) for size in sizes]
    result_df = look_back(df, ["key"], "time", chunks, pick, seen=nullifzero("value"))
    assert_same_rows(result_df, expected)


def test_trailing_values_cross_chunk_boundaries(spark):
    heights = [0, 3, *range(8185, 8198), 16382, 16386, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(height,) for height in heights], "height long")
    expected = [
        (current, [h for h in heights if current - 4 <= h < current])
        for current in heights
    ]
    assert_same_rows(
        with_trailing_values(df, "before", "height", "height", 4), expected
    )


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(3)
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    values_by_period = {
        "spread": [rng.randrange(-(10**9), 10**9) for _ in range(20_000)],
        "tied": [rng.choice([5, 5, 5, 7, 900]) for _ in range(3000)],
        "huge": [2**62 + rng.randrange(5000) for _ in range(999)],
        **{f"few{size}": rng.sample(range(500), size) for size in range(1, 130)},
    }
    rows = [
        (period, value)
        for period, values in values_by_period.items()
        for value in values
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "period string, value long")
    expected = [
        (
            period,
            len(v),
            *(sorted(v)[-(-len(v) * p // 100) - 1] for p in percentiles.values()),
            len(v),
        )
        for period, v in values_by_period.items()
    ]
    result_df = exact_percentiles(
        df, ["period"], "value", percentiles, {"rows": lit(1)}, accuracy
    )
    assert_same_rows(result_df, expected)


def test_top_k_ignores_duplicates(skewed):
    df = skewed.select(lit("day").alias("day"), "key")
    expected = [("day", 0, 1), ("day", 1, 2), ("day", 2, 3)]
    assert (
        collect_sorted_rows(top_k_distinct_per_key(df, ["day"], ["key"], 3)) == expected
    )


@pytest.mark.parametrize("limits", [(1, 500), (1, 3), (6, 500), (1000, 8)], ids=str)
def test_similar_sets_are_exact_regardless_of_frequent_member_thresholds(spark, limits):
    rng, sets = Random(4), defaultdict(set)
    names = [f"s{number:02d}" for number in range(90)]
    for member, degree in enumerate(
        [90, 70, 30, 12, 9, *rng.choices(range(1, 6), k=180)]
    ):
        for name in rng.sample(names, degree):
            sets[name].add(member)

    candidates_by_set = defaultdict(list)
    for a, b in permutations(sets, 2):
        if (overlap := len(sets[a] & sets[b])) >= 2:
            candidates_by_set[a].append((-overlap / len(sets[a] | sets[b]), b, overlap))
    expected = [
        (name, rank, other, overlap, -neg_jaccard)
        for name, candidates in candidates_by_set.items()
        for rank, (neg_jaccard, other, overlap) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    rows = [(name, member) for name, members in sets.items() for member in members]
    memberships_df = spark.createDataFrame(rows + rows[:50], "set string, member long")
    assert_same_rows(find_most_similar_sets(memberships_df, 3, *limits), expected)


def test_similar_sets_shuffle_scales_linearly_with_many_shared_members(spark):
    def count_shuffled_rows(num_sets: int) -> int:
        df = spark.range(1000 * num_sets).selectExpr(
            "id div 1000 AS set", "id % 1000 AS member"
        )
        with shuffled_rows(spark) as shuffle_counts:
            match_counts_df = (
                find_most_similar_sets(df, 1).groupBy("other", "shared").count()
            )
            assert collect_sorted_rows(match_counts_df) == [
                (0, 1000, num_sets - 1),
                (1, 1000, 1),
            ]
        return sum(shuffle_counts)

    assert count_shuffled_rows(400) < 2.2 * count_shuffled_rows(200)
