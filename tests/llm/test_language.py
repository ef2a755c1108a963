"""Test language identification accuracy on held-out synthetic and sample data."""

from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from weirflow.llm import queries
from weirflow.llm.language import (
    LanguageModel,
    sample_labelled_texts,
    rejection_threshold,
)


def generate_corpus(seed: int, num_docs: int, num_words: int) -> list[tuple]:
    random = Random(seed)
    languages = random.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (n, generate_text(random, num_words, lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        make_df(spark, generate_corpus(9, 300, 80) + make_edge_case_documents())
    )


def test_held_out_accuracy_on_sample(spark, sample):
    docs = queries.table(spark, sample, "documents")
    predictions = (
        queries.language_id(spark, sample).join(docs, "doc_id").toArrow().to_pandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.99 and held_out.rejected.mean() < 0.01


def test_single_word_scores_are_calibrated(spark, sample):
    docs = queries.table(spark, sample, "documents")
    words_df = docs.where("doc_id % 2 = 0").selectExpr(
        "lang", "explode(split(text, ' ')) AS text"
    )
    predictions = (
        LanguageModel.fit(docs.where("doc_id % 2 = 1"))
        .identify(words_df)
        .toArrow()
        .to_pandas()
    )
    predictions = predictions.groupby("lang").sample(3000, random_state=0)
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.05
    assert (
        is_correct[predictions.rejected].mean()
        < 0.6
        < 0.85
        < is_correct[~predictions.rejected].mean()
    )


def test_scores_full_text_and_rejects_unknown_script(spark, model):
    random = Random(10)
    mixed_text = (
        generate_text(random, 3000, "aa") + " " + generate_text(random, 30_000, "cc")
    )
    texts = [mixed_text, "가나다 라마바사 아자" * 9]
    mixed_row, unknown_row = (
        model.identify(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert (mixed_row.lang_pred, mixed_row.rejected, unknown_row.rejected) == (
        "cc",
        False,
        True,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        make_df(spark, make_edge_case_documents()), "score", "lang_pred", "rejected"
    )
    predictions = model.identify(docs).collect()
    assert len(predictions) == len(make_edge_case_documents())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize(
    "lang, verdict", [(None, ("und", 0.0, False)), ("x", ("x", 1.0, False))]
)
def test_fits_with_zero_or_one_language(spark, lang, verdict):
    docs = add_conflicting_columns(make_df(spark, [(1, "word", lang)]), "place", "size")
    predictions_df = LanguageModel.fit(docs).identify(docs)
    assert collect_sorted_rows(
        predictions_df.select("lang_pred", "score", "rejected")
    ) == [verdict]


def test_sample_is_bounded_balanced_and_independent_of_order_and_duplicates(spark):
    rows = generate_corpus(11, 900, 10)
    sampled_df = sample_labelled_texts(make_df(spark, rows), 60, 10**6)
    assert collect_sorted_rows(sampled_df.groupBy("lang").count()) == [
        (lang, 20) for lang in SYLLABLES
    ]
    assert_same_rows(
        sample_labelled_texts(make_df(spark, rows[::-1] + rows[:1] * 500), 60, 10**6),
        sampled_df,
    )
    texts = (
        sample_labelled_texts(make_df(spark, rows), 60, 1500).select("text").collect()
    )
    assert 0 < sum(len(text.encode()) for (text,) in texts) <= 1500


def test_rejection_threshold_is_limited_by_target_precision_and_max_loss():
    scores = np.array([0.99, 0.9, 0.8, 0.7, 0.6, 0.3])
    is_correct = np.array([1, 1, 1, 0, 1, 0], bool)
    settings = [(0.8, 0.5), (0.9, 0.5), (0.9, 0.2)]
    assert [
        rejection_threshold(scores, is_correct, *params) for params in settings
    ] == [0.5, 0.8, 0.7]
