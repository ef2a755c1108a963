"""Test temperature-based source mixing against its mathematical definition."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_df, make_edge_case_documents, add_conflicting_columns
from weirflow.llm.mixing import Mixture, mix_sources

SIZES = {9000: 1, 450: 2, 100: 1}
TOKENS = np.array([9000, 450, 450, 100])


def weights(mixture: Mixture) -> np.ndarray:
    return TOKENS**mixture.exponent / mixture.normaliser


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(14)
    sources = random.choices(["web", "books", "", None], [30, 4, 1, 1], k=3000)
    return [
        (n, "w " * random.randint(1, 40), "aa", source)
        for n, source in enumerate(sources)
    ]


def test_exponent_achieves_target_entropy():
    source_weights = weights(Mixture.solve(SIZES, None, 1.5, max_epochs=100))
    assert source_weights.sum() == pytest.approx(1) and -source_weights @ np.log2(
        source_weights
    ) == pytest.approx(1.5)


@pytest.mark.parametrize("entropy, exponent", [(0.1, 1), (9, 0)])
def test_unreachable_entropy_clamps_exponent(entropy, exponent):
    assert Mixture.solve(SIZES, None, entropy, 100).exponent == pytest.approx(
        exponent, abs=1e-9
    )


def test_max_epochs_takes_precedence_over_entropy():
    epochs = 20_000 * weights(Mixture.solve(SIZES, 20_000, 2, max_epochs=5)) / TOKENS
    assert epochs.max() == pytest.approx(5)
    with pytest.raises(ValueError, match="cannot fill"):
        Mixture.solve(SIZES, 50_001, 2, max_epochs=5)


def test_sampling_fills_source_quotas_evenly_and_epoch_by_epoch(spark, rows):
    sampled = (
        mix_sources(make_df(spark, rows), budget=50_000, block_docs=16)
        .toArrow()
        .to_pandas()
    )
    totals = Counter()
    for _, text, _, source in rows:
        totals[str(source)] += len(text.split())
    mixture = Mixture.solve(Counter(totals.values()), 50_000, None, 4)

    assert (
        not sampled.duplicated(["doc_id", "epoch"]).any() and sampled.epoch.max() == 3
    )
    for source, group in sampled.groupby(sampled.source.map(str)):
        quota = 50_000 * totals[source] ** mixture.exponent / mixture.normaliser
        assert group.n_tokens.sum() == pytest.approx(quota, abs=21)
        assert group.n_tokens[group.progress < 0.3].sum() == pytest.approx(
            0.3 * quota, abs=21
        )
        assert (group.groupby("epoch").n_tokens.sum().iloc[:-1] == totals[source]).all()
    first_epoch_ids, second_epoch_ids = (
        sampled[(sampled.source == "") & (sampled.epoch == epoch)]
        .sort_values("progress")
        .doc_id.tolist()
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_sampling_depends_on_seed_not_row_order(spark, rows):
    sampled_rows = collect_sorted_rows(mix_sources(make_df(spark, rows)))
    assert_same_rows(
        mix_sources(make_df(spark, rows[::-1]).repartition(5)), sampled_rows
    )
    assert (
        collect_sorted_rows(mix_sources(make_df(spark, rows), seed=1)) != sampled_rows
    )


def test_heavily_duplicated_row_is_spread_across_blocks(spark, rows):
    skewed_rows = rows + [(None, "same again", "aa", "web")] * 1500
    sampled_df = mix_sources(make_df(spark, skewed_rows), entropy=0, block_docs=16)
    ordered_ids = (
        sampled_df.where("source = 'web'")
        .orderBy("progress")
        .toArrow()["doc_id"]
        .to_pylist()
    )
    run_lengths = [
        len(list(run)) for doc_id, run in groupby(ordered_ids) if doc_id is None
    ]
    assert sum(run_lengths) == 1500 and max(run_lengths) <= 16

    reordered_df = make_df(spark, skewed_rows[::-1]).repartition(5)
    assert_same_rows(
        mix_sources(reordered_df, entropy=0, block_docs=16),
        collect_sorted_rows(sampled_df),
    )


def test_proportional_weights_sample_each_non_blank_row_once(spark):
    docs = add_conflicting_columns(
        make_df(spark, make_edge_case_documents()),
        "key",
        "block",
        "weight",
        "column0",
        "Epoch",
    )
    sampled_df = mix_sources(docs, entropy=0)
    assert (
        sampled_df.columns[4:]
        == "key block column0 a.b n_tokens weight epoch progress".split()
    )
    expected = [row for row in make_edge_case_documents() if (row[1] or "").strip()]
    assert_same_rows(sampled_df.select("doc_id", "text", "lang", "source"), expected)


def test_accepts_custom_token_count_column(spark):
    docs = make_df(spark, [(3, "a"), (5, None), (None, "b"), (-2, "c")])
    assert collect_sorted_rows(mix_sources(docs, col("doc_id")).select("n_tokens")) == [
        (3,),
        (5,),
    ]
