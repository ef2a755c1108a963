"""Tests comparing the suffix tree with a recursive reference implementation."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_df, make_edge_case_documents, add_conflicting_columns
from tests.stages import stages_of
from weirflow.llm import queries
from weirflow.llm.suffix_tree import SuffixTree

END = "<end>"
RARE = "<rare>"
DISCOUNT = 0.8
SUPPORT = 8


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str]):
        self.words = Counter(token for text in texts for token in tokens(text))
        self.mass = self.words.total() + 0.1 * (len(self.words) + 1)
        self.rare = 0.1 + sum(
            n + 0.1 for w, n in self.words.items() if self.symbol(w) == RARE
        )
        next_symbol_counts = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for length in range(1, len(history) + 1):
                    next_symbol_counts[history[-length:]][self.symbol(word)] += 1
        self.following = {
            context: counts
            for context, counts in next_symbol_counts.items()
            if counts.total() >= SUPPORT
        }
        informative_contexts = [
            context for context in self.following if self.divergence(context) >= 0.01
        ]
        self.retained = {()} | {
            context[start:]
            for context in informative_contexts
            for start in range(len(context))
        }

    def symbol(self, word: str) -> str:
        return word if self.words[word] >= SUPPORT or word == END else RARE

    def steps(self, text: str):
        history = (END,)
        for word in tokens(text):
            yield history, word
            history = (*history, self.symbol(word))[-3:]

    def chance(self, symbol: str, context: tuple, held_out_count: int = 0) -> float:
        if not context:
            smoothed_count = self.rare if symbol == RARE else self.words[symbol] + 0.1
            return (smoothed_count - held_out_count) / (self.mass - held_out_count)
        counts = self.following[context] - Counter({symbol: held_out_count})
        backoff = (
            DISCOUNT * len(counts) * self.chance(symbol, context[1:], held_out_count)
        )
        return (max(counts[symbol] - DISCOUNT, 0) + backoff) / counts.total()

    def divergence(self, context: tuple) -> float:
        counts = self.following[context]
        ratios = {
            x: self.chance(x, context, 1) / self.chance(x, context[1:], 1)
            for x in counts
        }
        return sum(counts[x] * math.log(ratios[x]) for x in counts) / counts.total()

    def word_chance(self, word: str, history: tuple) -> float:
        context = next(
            history[start:] for start in range(4) if history[start:] in self.retained
        )
        emission_prob = (
            (self.words[word] + 0.1) / self.rare if self.symbol(word) == RARE else 1
        )
        return emission_prob * self.chance(self.symbol(word), context)

    def score(self, text: str) -> float:
        return sum(
            math.log10(self.word_chance(word, history))
            for history, word in self.steps(text)
        )


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate noise mixed with four-word phrases whose first word determines the last."""
    rng = Random(seed)
    parts = ["Up of the hill", "down of the dale", "a", "b", "c"]
    return [
        " ".join([*rng.choices(parts, k=rng.randrange(12)), f"rare{rng.randrange(90)}"])
        for _ in range(count)
    ]


def count_nodes(tree: SuffixTree) -> int:
    return 1 + sum(non_root_df.count() for non_root_df in tree.nodes)


@pytest.fixture(scope="module")
def trees(spark) -> tuple[SuffixTree, ReferenceSuffixTree]:
    texts = [*generate_sentences(15, 200), None, ""]
    docs = add_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "word", "n", "symbols"
    )
    return SuffixTree.fit(docs), ReferenceSuffixTree(texts)


@pytest.mark.parametrize("broadcast_bytes", [0, 400, 10**6])
def test_scores_match_reference_for_any_broadcast_limit(spark, trees, broadcast_bytes):
    tree, reference = trees
    rows = [*enumerate(generate_sentences(16, 40)), *make_edge_case_documents()]
    docs = add_conflicting_columns(
        make_df(spark, rows), "row", "words", "score", "n_tokens"
    )
    scores = tree.score(docs, broadcast_bytes).select("doc_id", "n_tokens", "score")
    assert_same_rows(
        scores, [(n, len(tokens(text)), reference.score(text)) for n, text, *_ in rows]
    )


def test_prunes_uninformative_contexts_and_probabilities_sum_to_one(trees):
    tree, reference = trees
    assert count_nodes(tree) == len(reference.retained) < len(reference.following) / 2
    assert ("up", "of", "the") in reference.retained
    for context in reference.retained:
        total = sum(
            reference.word_chance(word, context)
            for word in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_min_support_is_independent_of_corpus_size_and_word_length(spark):
    rare_phrases = ["up of the hill", "down of the dale", f"{'long' * 100} word"]
    texts = [*rare_phrases * SUPPORT, *["a b " * 500] * 820]
    tree = SuffixTree.fit(make_df(spark, list(enumerate(texts))))
    reference = ReferenceSuffixTree(texts)
    scores = tree.score(make_df(spark, list(enumerate(rare_phrases)))).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores, [(n, reference.score(text)) for n, text in enumerate(rare_phrases)]
    )
    assert count_nodes(tree) == len(reference.retained)


def test_fit_matches_reference_when_broadcast_limit_forces_joins(spark):
    texts = [*generate_sentences(15, 200), None, ""]
    docs = make_df(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts)
    tree = SuffixTree.fit(docs, broadcast_bytes=50)
    scores = tree.score(docs).select("doc_id", "score")
    assert_same_rows(
        scores, [(n, reference.score(text)) for n, text in enumerate(texts)]
    )
    assert count_nodes(tree) == len(reference.retained)


@pytest.mark.parametrize("range_tokens", [25, 400])
def test_fit_matches_reference_when_contexts_span_range_partitions(spark, range_tokens):
    texts = [*generate_sentences(15, 200), "a b " * 500, None, ""]
    docs = make_df(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts)
    tree = SuffixTree.fit(docs, range_tokens=range_tokens)
    assert tree.branches.count() > 4
    rows = list(enumerate([*texts, *generate_sentences(16, 40)]))
    scores = tree.score(make_df(spark, rows)).select("doc_id", "score")
    assert_same_rows(scores, [(n, reference.score(text)) for n, text in rows])
    assert count_nodes(tree) == len(reference.retained)


def test_does_not_shuffle_individual_tokens(spark):
    rng = Random(17)
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(100)]
    docs = make_df(spark, list(enumerate(texts)))
    with stages_of(spark) as stages:
        SuffixTree.fit(docs).score(docs).collect()
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 10_000


@pytest.mark.parametrize("texts", [[], ["a b"]], ids=str)
def test_falls_back_to_unigram_scores_without_contexts(spark, texts):
    scores = SuffixTree.fit(make_df(spark, list(enumerate(texts)))).score(
        make_df(spark, [(1, "a z")])
    )
    expected = ReferenceSuffixTree(texts).score("a z")
    assert_same_rows(scores.select("base_score", "score"), [(expected, expected)])


def test_outperforms_unigram_model_on_held_out_documents(spark, sample):
    held_out_df = queries.suffix_tree_scores(spark, sample).filter("held_out")
    ((gain,),) = collect_sorted_rows(
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)")
    )
    assert gain > 0.2
