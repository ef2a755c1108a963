"""Language identification, trained on a bounded sample and applied to every row.

Inference needs no shuffle. The broadcast model has at most 2^18 16-dimensional embeddings (16 MB).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from weirflow.llm.frames import with_struct_fields
from weirflow.llm.subword_classifier import SubwordClassifier, split_words
from weirflow.llm.tasks import arrow_batch_column

UNDETERMINED = "und"

# Never accept a language that is less likely than all the others combined.
MIN_THRESHOLD = 0.5

_LETTER_PATTERN = r"\p{L}"
_CALIBRATE_EVERY = 5


def sample_labelled_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts by hash, with equal row and byte quotas per language.

    Returns (lang, text, place), where `place` is the row number within the language.
    """
    valid_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    valid_df = valid_df.filter(col("text").rlike(_LETTER_PATTERN))
    lang_counts = (
        valid_df.groupBy("lang").agg(approx_count_distinct("text")).take(max_rows + 1)
    )
    if len(lang_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot cover all languages")
    row_quota, byte_quota = (
        limit // max(len(lang_counts), 1) for limit in (max_rows, max_bytes)
    )

    # Downsample first, so that even a common language's window holds only about twice its quota.
    fractions = [
        lit(value)
        for lang, count in lang_counts
        for value in (lang, (2 * row_quota + 20) / count)
    ]
    sample_key = shiftrightunsigned(xxhash64("text"), 1) / float(1 << 63)
    lang_window = Window.partitionBy("lang").orderBy(sample_key, "text")
    return (
        valid_df.filter(
            sample_key < create_map(*fractions).cast("map<string, double>")[col("lang")]
        )
        .filter(octet_length("text") <= byte_quota)
        .distinct()
        .withColumn("place", row_number().over(lang_window))
        .withColumn("size", F.sum(octet_length("text")).over(lang_window))
        .filter((col("place") <= row_quota) & (col("size") <= byte_quota))
        .drop("size")
    )


def rejection_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float, max_loss: float
) -> float:
    """Return the lowest score threshold at which accepted predictions reach `precision`.

    Label noise can make that target unreachable, so the threshold rejects at most a fraction
    `max_loss` of the predictions that meet `MIN_THRESHOLD`.
    """
    order = np.argsort(-scores, kind="stable")
    order = order[scores[order] >= MIN_THRESHOLD]
    ranks = np.arange(1, len(order) + 1)
    valid_cutoffs = ranks[np.cumsum(is_correct[order]) >= precision * ranks]
    num_accepted = valid_cutoffs.max(initial=len(order) - int(max_loss * len(order)))
    return (
        float(scores[order[num_accepted - 1]])
        if num_accepted < len(order)
        else MIN_THRESHOLD
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    classifier: SubwordClassifier | None
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 16 << 20,
        precision: float = 0.98,
        max_loss: float = 0.005,
        steps_per_language: int = 250,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on `text` and `lang` from a sample limited to `max_rows` and `max_bytes`.

        Rows with no language or no letters are skipped, and texts are deduplicated. Every fifth
        text is held out to calibrate the scores and tune the threshold for `precision`. The model
        does not depend on row order or partitioning.
        """
        sample = sample_labelled_texts(docs, max_rows, max_bytes).toArrow()
        if not len(sample):
            return cls((), None, 0.0)
        sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        texts = sample["text"].combine_chunks()
        holdout = sample["place"].to_numpy()
        holdout = holdout % _CALIBRATE_EVERY == 0

        steps = steps_per_language * len(languages)
        train_words = split_words(texts.filter(~holdout))
        classifier = SubwordClassifier.train(train_words, labels[~holdout], steps, seed)
        if not holdout.any():
            return cls(tuple(languages), classifier, MIN_THRESHOLD)
        holdout_words = split_words(texts.filter(holdout))
        classifier = classifier.calibrated(holdout_words, labels[holdout], seed)
        probs = classifier.probabilities(holdout_words)
        is_correct = probs.argmax(axis=1) == labels[holdout]
        threshold = rejection_threshold(
            probs.max(axis=1), is_correct, precision, max_loss
        )
        pa.default_memory_pool().release_unused()
        return cls(tuple(languages), classifier, threshold)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score` and `rejected`, based only on the full `text`.

        A text that scores below the threshold is rejected but keeps its most likely language. Ties
        go to the language that sorts first. A text that is null or has no letters is labelled `und`
        with score 0 and rejected. A model with no languages labels all other texts `und` too, but
        does not reject them. Duplicate rows are preserved, and existing columns with these names
        are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "struct<lang_pred: string, score: double, rejected: boolean>"
        return with_struct_fields(
            docs,
            arrow_batch_column(
                lambda texts: broadcast_model.value._label(texts), schema, "text"
            ),
        )

    def _label(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.classifier:
            probs[:, 1:] = (
                self.classifier.probabilities(split_words(texts)) * has_letter[:, None]
            )
        lang_pred = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        score = probs.max(axis=1)
        columns = [lang_pred, score, ~has_letter | (score < self.threshold)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])
