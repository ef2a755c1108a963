"""Quality filtering by the likelihood ratio of a trusted and a raw n-gram model.

Both models are multinomials over hashed unigrams and bigrams (Xie et al., 2023). Fitting shuffles
one row per bucket and task, and scoring needs no shuffle. Only native Spark expressions are used.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from weirflow.llm.frames import WORD, with_struct_fields, evaluate_once

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# A term is a run of ASCII punctuation or of other non-whitespace characters. Case is preserved
# because all-caps text signals low quality.
_PUNCTUATION = re.escape(string.punctuation)
_TERM_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]++|[{_PUNCTUATION}]++"

_MAX_POSITIONS = 1 << 31


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _find_duplicates(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the entries that match an adjacent entry in sorted order, in O(n log n)."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_match(entry: Column, i: Column) -> Column:
            return is_match(get(sorted_entries, i - 1), entry) | is_match(
                entry, get(sorted_entries, i + 1)
            )

        return F.filter(sorted_entries, has_adjacent_match)

    return evaluate_once(sort_array(entries), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into one integer for fast sorting. Only trigrams
    whose hash is not unique are then compared by their text.
    """

    def encode_trigram(third_word: Column, i: Column) -> Column:
        return F.hash(words[i], words[i + 1], third_word) * _MAX_POSITIONS + i

    def decode_trigram(entry: Column) -> Column:
        i = pmod(entry, lit(_MAX_POSITIONS)).cast("int")
        text = concat(words[i], lit(" "), words[i + 1], lit(" "), words[i + 2])
        return struct(text.alias("text"), i.alias("at"))

    trigrams = transform(F.slice(words, 3, size(words)), encode_trigram)
    candidates = transform(
        _find_duplicates(trigrams, lambda low, high: high - low < _MAX_POSITIONS),
        decode_trigram,
    )
    starts = _find_duplicates(
        candidates, lambda low, high: low["text"] == high["text"]
    )["at"]
    covered_positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
    return size(array_distinct(covered_positions))


def compute_base_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    The fields are n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier line) and n_repeat_words. All are 0 for null or empty text.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(_extract_matches(text, WORD), build_metrics)


def _buckets(term: Column, next_term: Column, buckets: int) -> list[Column]:
    """Return a term's unigram and bigram hash buckets. `next_term` is null for the last term."""
    return [pmod(F.hash(*ngram), lit(buckets)) for ngram in ([term], [term, next_term])]


def count_ngrams(docs: DataFrame, group: Column, buckets: int) -> DataFrame:
    """Count the hashed unigrams and bigrams of every `text`, returning (group, bucket, count)."""
    term_pairs = arrays_zip("terms", F.slice("terms", 2, size("terms")))
    ngram_buckets = array(*_buckets(col("term"), col("follower"), buckets))
    return (
        docs.select(
            group.alias("group"),
            _extract_matches(col("text"), _TERM_PATTERN).alias("terms"),
        )
        .select("group", inline(term_pairs).alias("term", "follower"))
        .select("group", explode(ngram_buckets).alias("bucket"))
        .groupBy("group", "bucket")
        .count()
    )


@dataclass(frozen=True)
class QualityModel:
    """Holds the natural log of the trusted-to-raw probability ratio for each bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: Column,
        buckets: int = 1 << 14,
        prior: float = 10.0,
    ) -> "QualityModel":
        """Count the n-grams of all rows and of `trusted` rows in one pass, including duplicates.

        The trusted model is smoothed towards the raw one with `prior` pseudocounts per bucket, so
        scores stay near 0 with little trusted text, and every document scores 0 with none.
        """
        raw_counts, trusted_counts = Counter(), Counter()
        for is_trusted, bucket, count in count_ngrams(docs, trusted, buckets).collect():
            raw_counts[bucket] += count
            trusted_counts[bucket] += count if is_trusted else 0
        raw_total = raw_counts.total() + buckets
        pseudocounts = prior * buckets
        trusted_total = trusted_counts.total() + pseudocounts

        def log_ratio(bucket: int) -> float:
            raw_prob = (raw_counts[bucket] + 1) / raw_total
            return math.log(
                (trusted_counts[bucket] / raw_prob + pseudocounts) / trusted_total
            )

        return cls(tuple(round(log_ratio(bucket), 6) for bucket in range(buckets)))

    def log_ratio(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams, or 0 if it has none."""
        ratio_lookup = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def compute_mean(terms: Column) -> Column:
            def score_term(term: Column, i: Column) -> Column:
                unigram, bigram = _buckets(
                    term, get(terms, i + 1), len(self.log_ratios)
                )
                return ratio_lookup[unigram] + ratio_lookup[bigram]

            total = aggregate(
                transform(terms, score_term), lit(0.0), lambda acc, x: acc + x
            )
            return total / greatest(2 * size(terms), lit(1))

        return evaluate_once(_extract_matches(text, _TERM_PATTERN), compute_mean)

    def judge(self, docs: DataFrame, threshold: float = -0.1) -> DataFrame:
        """Add the `compute_base_metrics` fields for `text`, `base_failed`, `kept` and `log_ratio`.

        A text fails the base rules if it has fewer than 50 words (including null and empty text) or
        over half of its words are repeats. Otherwise it is kept if its log ratio is >= `threshold`.
        The default is negative because in a clean corpus all log ratios are close to 0.
        Duplicate rows get the same result, and existing columns with these names are overwritten.
        """
        text = col("text")
        scored = with_struct_fields(docs, compute_base_metrics(text))
        scored = with_struct_fields(
            scored, struct(self.log_ratio(text).alias("log_ratio"))
        )
        num_words = col("n_words")
        num_repeated = col("n_repeat_words")
        base_failed = (num_words < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEATED_PERCENT * num_words
        )
        is_kept = ~base_failed & (col("log_ratio") >= threshold)
        return scored.withColumns({"base_failed": base_failed, "kept": is_kept})
