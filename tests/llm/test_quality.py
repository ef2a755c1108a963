"""Tests for the quality filter on synthetic text and the labelled sample."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from weirflow.llm import queries
from weirflow.llm.quality import QualityModel, compute_base_metrics, count_ngrams

NEUTRAL_MODEL = QualityModel((0.0,))


def make_distinct_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def test_base_metrics_match_expected_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n ": (0, 0, 0, 0, 0),
        "é 😀 <b>": (2, 6, 2, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "x y\nx y\nx y \nx y": (8, 8, 0, 2, 8),
    }
    metrics_df = make_df(spark, list(enumerate(cases))).select(
        "text", compute_base_metrics(col("text"))
    )
    assert {text: tuple(metrics) for text, metrics in metrics_df.collect()} == cases


def test_base_rule_and_threshold_boundaries(spark):
    texts = [make_distinct_words(49), make_distinct_words(50)]
    texts += [make_distinct_words(30) + " x" * repeats for repeats in (30, 31)]
    docs = add_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "kept", "N_WORDS", "log_ratio"
    )
    scored_df = NEUTRAL_MODEL.judge(docs, threshold=0.0)
    assert collect_sorted_rows(scored_df.select("doc_id", "kept")) == list(
        enumerate([False, True, True, False])
    )
    assert NEUTRAL_MODEL.judge(docs, threshold=1e-9).filter("kept").isEmpty()


def test_log_ratio_matches_multinomial_reference(spark):
    rng = Random(5)
    docs = make_df(
        spark, [(n, generate_text(rng, 60, "aa" if n < 9 else "bb")) for n in range(12)]
    )
    ngrams_by_doc = defaultdict(list)
    for doc_id, bucket, count in collect_sorted_rows(
        count_ngrams(docs, col("doc_id"), 64)
    ):
        ngrams_by_doc[doc_id] += [bucket] * count
    raw_counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    trusted_counts = Counter(ngram for n in range(4) for ngram in ngrams_by_doc[n])

    def compute_log_ratio(ngram: int) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 64)
        return math.log(
            (trusted_counts[ngram] + 128 * raw_prob)
            / (trusted_counts.total() + 128)
            / raw_prob
        )

    model = QualityModel.fit(docs, expr("doc_id < 4"), buckets=64, prior=2)
    expected = {
        n: sum(map(compute_log_ratio, ngrams)) / len(ngrams)
        for n, ngrams in ngrams_by_doc.items()
    }
    actual = dict(collect_sorted_rows(model.judge(docs).select("doc_id", "log_ratio")))
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("trusted", ["false", "doc_id < 3", "doc_id % 2 = 0"])
def test_clean_corpus_passes_for_any_trusted_subset(spark, trusted):
    rng = Random(6)
    docs = make_df(
        spark, [(n, generate_text(rng, rng.randint(60, 600))) for n in range(200)]
    )
    assert (
        QualityModel.fit(docs, expr(trusted)).judge(docs).filter("kept").count() == 200
    )


def test_predicts_held_out_labels(spark, sample):
    docs, labels = (
        queries.table(spark, sample, name) for name in ("documents", "labels")
    )
    scored_df = queries.judge_quality(docs, labels.filter("doc_id % 3 != 0"))
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    pass_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 0.1
    assert not any(
        operator in get_executed_plan(scored_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
