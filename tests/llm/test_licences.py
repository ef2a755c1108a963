"""Test licence scanning against a brute-force comparison of every passage with every template."""

import re
from itertools import pairwise
from random import Random

import pytest

from tests.compare import collect_dicts, collect_sorted_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from weirflow.llm import queries
from weirflow.llm.licence_templates import TEMPLATES
from weirflow.llm.licences import scan_licences

WORD_PATTERN = r"[^\W_]+(?:\.\d+)*"


def words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower().replace("licenc", "licens"))


def extract_bigrams(text: str) -> set:
    return set(pairwise(words(text)))


def find_best_windows(text: str, threshold: float) -> set[tuple]:
    """Match templates to equal-length word windows, dropping those mostly inside a better match."""
    word_matches = list(re.finditer(WORD_PATTERN, text))
    bigrams = list(pairwise(words(text)))
    candidates = []
    selected = []
    for licence, template in TEMPLATES:
        template_bigrams = extract_bigrams(template)
        length = len(words(template))
        for start in range(len(word_matches) - length + 1):
            window_bigrams = set(bigrams[start : start + length - 1])
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= threshold:
                candidates.append((-dice, licence, start, start + length))
    for *rank_key, start, end in sorted(candidates):
        if all(
            2 * (min(end, b) - max(start, a)) <= end - start for *_, a, b in selected
        ):
            selected.append((*rank_key, start, end))
    return {
        (*rank_key, text[word_matches[a].start() : word_matches[b - 1].end()])
        for *rank_key, a, b in selected
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    random = Random(7)
    licence_bigrams = [
        (licence, extract_bigrams(template)) for licence, template in TEMPLATES
    ]
    texts = []
    for _, template in [*random.sample(TEMPLATES, 30), *TEMPLATES[-16:]]:
        # Words are replaced at random, so these are not the real licence notices.
        noisy_text = " ".join(
            word if random.random() > 0.08 else "zork" for word in template.split()
        )
        texts.append(
            random.choice(["\n", "\n\n", ". "]).join(
                [generate_text(random, 9), noisy_text, "end"]
            )
        )

    for row in collect_dicts(
        scan_licences(make_df(spark, list(enumerate(texts))), threshold=threshold)
    ):
        splits = (
            re.split(delimiter, row["text"])
            for delimiter in (r"[.!?]\s+", "\n", "\n\n")
        )
        expected = []
        for passage in {row["text"]}.union(*splits):
            bigrams = extract_bigrams(passage)
            scores = (
                (
                    -2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams)),
                    name,
                )
                for name, template_bigrams in licence_bigrams
            )
            expected.append((*min(scores), passage))
        expected += [
            (score, name, window)
            for score, name, window in find_best_windows(row["text"], threshold)
            if not any(
                s <= score and n == name and window in passage
                for s, n, passage in expected
            )
        ]
        actual = [
            (-match["dice"], match["licence"], match["passage"])
            for match in row["matches"]
        ]
        assert actual == sorted(
            candidate for candidate in expected if -candidate[0] >= threshold
        )


def test_detects_notices_regardless_of_formatting(spark):
    header = next(text for name, text in TEMPLATES if name == "MIT" and "\n\n" in text)
    cases = {
        "RELEASED  under the *MIT* licence!": ["MIT"],
        "(c) Nobody. All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "# " + header.replace("\n", "\n# ") + "\n\n" + "x = y\n" * 500: ["MIT"],
        generate_text(Random(8), 30_000)
        + "\nLicensed under the Apache 2.0 License.": ["Apache-2.0"],
        "The suspect was released under the terms of a plea.": [],
    }
    scanned_df = scan_licences(make_df(spark, list(enumerate(cases))))
    assert dict(collect_sorted_rows(scanned_df.select("text", "licences"))) == cases


def test_match_is_independent_of_surrounding_text(spark):
    templates = dict(TEMPLATES)
    cases = [
        ("BSD-2-Clause", templates["BSD-2-Clause"].removesuffix(".")),
        ("CC-BY-NC-4.0", "this work is licensed under CC BY-NC 4.0"),
        ("MIT", "released under the MIT License"),
    ]
    # The text surrounding these notices is synthetic.
    prefix = f"İstanbul {generate_text(Random(9), 300)} This software is"
    suffix = generate_text(Random(10), 300)
    texts = [f"{prefix} {notice} {suffix}" for _, notice in cases]
    scanned_df = scan_licences(make_df(spark, list(enumerate(texts))))
    actual = collect_sorted_rows(
        scanned_df.select("licences", "dice", "matches.passage")
    )
    assert sorted(actual) == [([licence], 1.0, [notice]) for licence, notice in cases]


def test_tie_at_threshold_is_broken_by_licence_name(spark):
    docs = add_conflicting_columns(
        make_df(spark, [(1, "a b c")]), "licence", "dice", "matches"
    )
    scanned_df = scan_licences(
        docs, [("Z", "a b c d"), ("Y", "z a b c"), ("empty", "")]
    )
    assert collect_sorted_rows(scanned_df.select("licence", "dice")) == [("Y", 0.8)]


def test_edge_case_rows_have_no_licence_and_scan_stays_in_jvm(spark, odd_corpus):
    scanned_df = queries.licence_scan(spark, odd_corpus)
    assert collect_sorted_rows(scanned_df.drop("doc_id")) == [
        (None, None, None, "")
    ] * len(make_edge_case_documents())
    assert not re.search(
        "Python|Arrow|Exchange|from_json", get_executed_plan(scanned_df)
    )
