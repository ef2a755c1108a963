"""Test signatures against exact similarity, and duplicate clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_df, make_edge_case_documents, add_conflicting_columns
from weirflow.llm import frames, near_duplicates
from weirflow.llm.near_duplicates import NearDuplicates
from weirflow.llm.probminhash import Shingles, probability_jaccard, compute_signatures


def words(random: Random, count: int) -> list[str]:
    return [f"w{random.randrange(10**9)}" for _ in range(count)]


def replace_random_words(
    random: Random, original: list[str], num_changes: int
) -> list[str]:
    positions = set(random.sample(range(len(original)), num_changes))
    return [
        words(random, 1)[0] if i in positions else word
        for i, word in enumerate(original)
    ]


def shingled(text: list[str], width: int = 5) -> Counter:
    return Counter(tuple(text[i : i + width]) for i in range(len(text) - width + 1))


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def make_documents_df(spark, texts: list[list[str]]):
    return make_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )


@pytest.mark.parametrize("seed", range(5))
def test_signature_match_rate_approximates_probability_jaccard(seed):
    random = Random(seed)
    weights = [[random.random() ** 3 for _ in range(10)] for _ in range(2)]
    texts = [
        random.choices("abcdefghij", word_weights, k=70) for word_weights in weights
    ]
    expected = reference_probability_jaccard(*(shingled(text, 1) for text in texts))
    shingles = Shingles.of(pa.array(map(" ".join, texts)), 1)
    left, right = compute_signatures(shingles, 4096)

    actual = probability_jaccard(
        shingles.texts(slice(0, 1)), shingles.texts(slice(1, 2))
    )
    assert actual == pytest.approx(expected)
    assert (left == right).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    random = Random(17)
    batch = Shingles.of(
        pa.array(" ".join(words(random, n)) for n in (0, 3, 300, 50_000)), 5
    )
    batch_signatures = compute_signatures(batch, 64)
    for i in range(4):
        assert (
            compute_signatures(batch.texts(slice(i, i + 1)), 64) == batch_signatures[i]
        ).all()


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1], ids=["broadcast", "salted"])
def test_clusters_match_all_pairs_comparison(spark, broadcast_bytes):
    random, texts = Random(18), []
    for _ in range(4):
        original = words(random, 150)
        texts += [
            replace_random_words(random, original, random.randrange(6))
            for _ in range(25)
        ]
    for _ in range(15):
        texts.append(replace_random_words(random, texts[-1], 2))
    repeated_phrase = words(random, 8)
    texts += [texts[0] + repeated_phrase * repeats for repeats in (2, 30, 32)]
    random.shuffle(texts)

    shingles, clusters = list(map(shingled, texts)), [
        {doc_id} for doc_id in range(len(texts))
    ]
    for a, b in combinations(range(len(texts)), 2):
        if (
            not shingles[a].keys().isdisjoint(shingles[b])
            and reference_probability_jaccard(shingles[a], shingles[b]) > 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if doc_id in merged else cluster
                for doc_id, cluster in enumerate(clusters)
            ]
    with patch.object(frames, "BROADCAST_BYTES", broadcast_bytes):
        dedup = NearDuplicates(make_documents_df(spark, texts))
        assert_same_rows(
            dedup.classes(), [(n, min(c), len(c)) for n, c in enumerate(clusters)]
        )
        assert_same_rows(
            dedup.survivors().select("doc_id"), list({(min(c),) for c in clusters})
        )


def test_finds_non_pivot_pair_at_exact_threshold(spark):
    class SingleBucketConfig(near_duplicates.SimilarityConfig):
        def buckets(self, texts):
            return pa.array([[0]] * len(texts))

    random, texts = Random(19), []
    for suffix_length in (10, 10, 11):
        prefix = words(random, 84)
        texts += [prefix + words(random, 10), prefix + words(random, suffix_length)]
    clusters_df = NearDuplicates(
        make_documents_df(spark, texts), SingleBucketConfig()
    ).classes()
    assert [label for _, label, _ in collect_sorted_rows(clusters_df)] == [
        0,
        0,
        2,
        2,
        4,
        5,
    ]


def test_comparisons_are_bounded_for_large_clusters_outliers_and_shared_passage(spark):
    random, comparison_counts = Random(20), []
    passage = words(random, 150)
    base_texts = [passage + words(random, 40) for _ in range(2)]
    texts = [
        replace_random_words(random, base_text, 1)
        for base_text in base_texts
        for _ in range(400)
    ]
    texts += [passage + words(random, 40) for _ in range(400)]
    for _ in range(200):
        edit_positions = range(random.randrange(5, 37), 185, 37)
        texts.append(
            [
                words(random, 1)[0] if n in edit_positions else w
                for n, w in enumerate(base_texts[0])
            ]
        )
    original_links = near_duplicates._SimilarityVerifier.links

    def spy_on_links(verifier, pairs):
        comparison_counts.append(pairs.distinct().count())
        return original_links(verifier, pairs)

    with patch.object(near_duplicates._SimilarityVerifier, "links", spy_on_links):
        clusters_df = NearDuplicates(make_documents_df(spark, texts)).classes()
    expected = [(n, n // 400 * 400 if n < 800 else n) for n in range(1200)]
    assert_same_rows(clusters_df.filter("doc_id < 1200").drop("class_size"), expected)
    assert sum(comparison_counts) < 10 * len(texts)


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    rows = [*make_edge_case_documents(), (None, " ONE\n", "bb", "x")]
    docs = add_conflicting_columns(
        make_df(spark, rows), "digest", "row", "identity", "class_id", "node"
    )
    dedup = NearDuplicates(docs)
    duplicate_rows = [row for row in collect_sorted_rows(dedup.classes()) if row[2] > 1]
    blank_cluster = [(doc_id, 9000, 4) for doc_id in (9000, 9001, 9002, None)]
    assert_same_rows(
        duplicate_rows,
        [*blank_cluster, (9003, 9003, 2), (None, 9003, 2), *[(9038, 9038, 2)] * 2],
    )

    deduplicated_df = dedup.survivors()
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.count() == len(rows) - 5
    )
