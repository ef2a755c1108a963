"""Licence detection using the Dice coefficient between word bigrams of passages and templates.

Each row is scanned independently with Spark expressions, so no shuffle is needed.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from weirflow.llm.frames import with_struct_fields, evaluate_once
from weirflow.llm.licence_templates import TEMPLATES

# A word is a sequence of letters and digits. A dotted version number counts as one word.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)*+"
# Sentence, line and paragraph delimiters. A line with only comment markers counts as blank.
_PASSAGE_DELIMITERS = (r"[.!?]\s+", "\n", r"\n[ \t\r#*/;-]*+\n")
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]*+"
# A raw word with its leading separator. A dotted capital I (U+0130) ends the word, because its
# lowercase form ends in a combining mark rather than a letter.
_RAW_WORD_PATTERN = rf"\G{_WORD_SEPARATOR_PATTERN}(?:[\p{{L}}\p{{N}}&&[^\u0130]]*+\u0130|{_WORD_PATTERN})"
_TEMPLATE_TYPE = "array<struct<licence: string, bigrams: array<string>, length: int>>"
_WINDOW_TYPE = (
    "array<struct<minus_dice: double, licence: string, start: int, length: int>>"
)


def _words(text: Column) -> Column:
    """Tokenize text, normalising case, punctuation, whitespace and the spelling of "licence"."""
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)


def _bigram(words: Column, i: Column) -> Column:
    return concat(words[i], lit(" "), get(words, i + 1))


def _bigram_set(words: Column) -> Column:
    return array_distinct(
        array_compact(transform(words, lambda _, i: _bigram(words, i)))
    )


def _normalise_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigram set and word count, tokenizing it the same way as passages."""
    pairs = explode(from_json(lit(json.dumps(templates)), "array<array<string>>"))
    licence = col("pair")[0]
    words = _words(col("pair")[1])
    pairs_df = spark.range(1, numPartitions=1).select(pairs.alias("pair"))
    templates_df = pairs_df.select(
        licence, evaluate_once(words, _bigram_set), size(words)
    )
    return [
        row.asDict()
        for row in templates_df.toDF("licence", "bigrams", "length").collect()
    ]


def _select_anchor_bigrams(
    normalised_templates: list[dict], threshold: float
) -> list[str]:
    """Select bigrams such that every match contains one, so text without any can be skipped.

    At threshold t, a match shares at least t / (2 - t) of a template's bigrams, so it must overlap
    any subset larger than the remainder (prefix filtering). The longest bigrams are selected
    because they are the rarest in other text.
    """
    anchors = set()
    for template in normalised_templates:
        by_length = sorted(template["bigrams"], key=len)
        min_overlap = math.ceil(threshold / (2 - threshold) * len(by_length) - 1e-9)
        anchors.update(by_length[max(min_overlap - 1, 0) :])
    return sorted(anchors)


def _find_matching_windows(
    bigrams: Column, templates_col: Column, anchors: list[str], threshold: float
) -> Column:
    """Find all sliding windows that match a template of the same word count, as `_WINDOW_TYPE`.

    `bigrams` has one entry per word of the text. Only windows that contain an anchor can match.
    """

    def match_template(
        template: Column, anchor_positions: Column, known_bigrams: Column
    ) -> Column:
        template_bigrams = template["bigrams"]
        length = template["length"]

        def dice(candidate_bigrams: Column) -> Column:
            overlap = size(array_intersect(candidate_bigrams, template_bigrams))
            return try_divide(
                2 * overlap, size(candidate_bigrams) + size(template_bigrams)
            )

        def get_window_starts(anchor_position: Column) -> Column:
            first_start = greatest(anchor_position - length + 2, lit(0))
            return sequence(first_start, least(anchor_position, size(bigrams) - length))

        def score_window(start: Column) -> Column:
            window_bigrams = array_distinct(F.slice(bigrams, start + 1, length - 1))
            return struct(
                (-evaluate_once(window_bigrams, dice)).alias("minus_dice"),
                template["licence"].alias("licence"),
                start.alias("start"),
                length.alias("length"),
            )

        positions = F.filter(
            anchor_positions, lambda i: array_contains(template_bigrams, bigrams[i])
        )
        starts = array_distinct(flatten(transform(positions, get_window_starts)))
        matches = F.filter(
            transform(starts, score_window),
            lambda window: -window["minus_dice"] >= threshold,
        )
        # The full text's overlap with the template gives an upper bound on any window's score.
        can_match = (
            evaluate_once(array_intersect(known_bigrams, template_bigrams), dice)
            >= threshold
        )
        return when((size(bigrams) >= length) & can_match, matches).otherwise(array())

    def match_all_templates(features: Column) -> Column:
        matches = transform(
            templates_col,
            lambda template: match_template(
                template, features["anchored"], features["known"]
            ),
        )
        return flatten(matches)

    anchor_positions = transform(
        bigrams, lambda bigram, i: when(bigram.isin(anchors), i)
    )
    known_bigrams = array_intersect(
        bigrams, array_distinct(flatten(templates_col["bigrams"]))
    )
    return evaluate_once(
        struct(
            array_compact(anchor_positions).alias("anchored"),
            known_bigrams.alias("known"),
        ),
        match_all_templates,
    )


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Drop windows that are more than half covered by a retained, higher-ranked window.

    Without this non-maximum suppression, a notice would also match similarly worded licences.
    """

    def append_unless_covered(acc: Column, window: Column) -> Column:
        def covers_window(retained: Column) -> Column:
            end = least(
                *(span["start"] + span["length"] for span in (retained, window))
            )
            return (
                2 * (end - greatest(retained["start"], window["start"]))
                > window["length"]
            )

        return when(exists(acc, covers_window), acc).otherwise(
            concat(acc, array(window))
        )

    return aggregate(
        sort_array(windows), array().cast(_WINDOW_TYPE), append_unless_covered
    )


def _extract_passages(windows: Column, text: Column) -> Column:
    """Convert windows to (minus_dice, licence, passage), taking passages verbatim from `text`."""

    def extract_passage(window: Column, raw_words: Column) -> Column:
        passage = array_join(
            F.slice(raw_words, window["start"] + 1, window["length"]), ""
        )
        fields = (window[name].alias(name) for name in ("minus_dice", "licence"))
        return struct(
            *fields,
            regexp_replace(passage, f"^{_WORD_SEPARATOR_PATTERN}", "").alias("passage"),
        )

    words = regexp_extract_all(text, lit(_RAW_WORD_PATTERN), 0)
    return evaluate_once(
        words,
        lambda raw_words: transform(
            windows, lambda window: extract_passage(window, raw_words)
        ),
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in `text` by comparing its passages to (licence, template text) pairs.

    The passages are every sentence, line and paragraph, plus the full text. To make matches
    independent of the surrounding text, each template is also compared to every sliding window of
    the same word count. A window counts as a passage unless it is mostly covered by a better
    window, or fully contained in a passage that matches the same licence at least as well.

    Adds these columns, replacing any with the same names:

    - `matches`: one (dice, licence, passage) per distinct passage whose best template reaches
      `threshold`, sorted by descending score, then by licence and passage.
    - `licence`, `dice`: the licence and score of the top match.
    - `licences`: all matched licences, sorted.

    If nothing matches, as with null and empty texts, the arrays are empty and the other columns
    are null. Texts are never truncated, and duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    normalised_templates = _normalise_templates(docs.sparkSession, templates)
    templates_col = from_json(lit(json.dumps(normalised_templates)), _TEMPLATE_TYPE)
    anchors = _select_anchor_bigrams(normalised_templates, threshold)
    anchor_first_words = sorted({anchor.partition(" ")[0] for anchor in anchors})

    def contains_anchor(words: Column) -> Column:
        def is_anchor_start(word: Column, i: Column) -> Column:
            return word.isin(anchor_first_words) & _bigram(words, i).isin(anchors)

        return size(F.filter(words, is_anchor_start)) > 0

    def find_best_template(passage: Column, bigrams: Column) -> Column:
        def dice(overlap: Column, template: Column) -> Column:
            return 2 * overlap / (size(bigrams) + size(template["bigrams"]))

        # The overlap cannot exceed the smaller set, so sizes alone rule out most templates.
        def passes_size_filter(template: Column) -> Column:
            return (
                dice(least(size(bigrams), size(template["bigrams"])), template)
                >= threshold
            )

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(bigrams, template["bigrams"]))
            return struct(
                (-dice(overlap, template)).alias("minus_dice"),
                template["licence"].alias("licence"),
                passage.alias("passage"),
            )

        return array_min(
            transform(F.filter(templates_col, passes_size_filter), score_template)
        )

    def match_passage(passage: Column) -> Column:
        def match_words(words: Column) -> Column:
            best_match = evaluate_once(
                _bigram_set(words), lambda bigrams: find_best_template(passage, bigrams)
            )
            return when(contains_anchor(words), best_match)

        return evaluate_once(_words(passage), match_words)

    def format_match(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("licence", "passage"))
        return struct((-match["minus_dice"]).alias("dice"), *fields)

    def summarise_matches(matches: Column) -> Column:
        return struct(
            *(get(matches, 0)[name].alias(name) for name in ("licence", "dice")),
            array_sort(array_distinct(matches["licence"])).alias("licences"),
            matches.alias("matches"),
        )

    def add_window_matches(passage_matches: Column, words: Column) -> Column:
        def is_new_match(window: Column) -> Column:
            def subsumes_window(match: Column) -> Column:
                scores_as_high = match["minus_dice"] <= window["minus_dice"]
                same_licence = match["licence"] == window["licence"]
                return (
                    scores_as_high
                    & same_licence
                    & match["passage"].contains(window["passage"])
                )

            return ~exists(passage_matches, subsumes_window)

        ordered_bigrams = transform(words, lambda _, i: _bigram(words, i))
        windows = evaluate_once(
            ordered_bigrams,
            lambda bigrams: _find_matching_windows(
                bigrams, templates_col, anchors, threshold
            ),
        )
        return array_union(
            passage_matches,
            F.filter(
                _extract_passages(_suppress_overlapping_windows(windows), text),
                is_new_match,
            ),
        )

    def find_matches(words: Column) -> Column:
        splits = (split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        candidates = transform(
            array_distinct(concat(*splits, array(text))), match_passage
        )
        passage_matches = F.filter(
            candidates, lambda match: -match["minus_dice"] >= threshold
        )
        all_matches = evaluate_once(
            passage_matches, lambda matches: add_window_matches(matches, words)
        )
        return when(contains_anchor(words), sort_array(all_matches)).otherwise(array())

    text = coalesce(col("text"), lit(""))
    return with_struct_fields(
        docs,
        evaluate_once(
            transform(evaluate_once(_words(text), find_matches), format_match),
            summarise_matches,
        ),
    )
