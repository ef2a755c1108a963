"""A linear softmax classifier over mean-pooled hashed subword embeddings (Joulin et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.arrays import Words, offsets_of, ranges, row_sums

LONGEST_SUBWORD = 4
BUCKET_BITS = 18
DIMENSION = 16

_EXAMPLES_PER_STEP, _LONGEST_EXAMPLE = 32, 64
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.02
_CALIBRATION_EXAMPLES = 4000
_WORD_BATCH_SIZE = 4096


def split_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts))


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each space-padded word and return (buckets, word offsets)."""
    starts = range(0, max(len(words), 1), _WORD_BATCH_SIZE)
    buckets, counts = zip(
        *(_hash_subword_batch(words.slice(start, _WORD_BATCH_SIZE)) for start in starts)
    )
    return np.concatenate(buckets), offsets_of(np.concatenate(counts))


def _hash_subword_batch(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = "".join(pc.binary_join_element_wise(" ", words, " ", "").to_numpy(False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((len(code_points), LONGEST_SUBWORD), np.int32)
    for shift in range(LONGEST_SUBWORD):
        hashes = ((hashes ^ (hashes >> 29)) + np.roll(code_points, -shift)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        buckets[:, shift] = hashes >> (64 - BUCKET_BITS)
    shifts = np.arange(LONGEST_SUBWORD)
    remaining_chars = -ranges(-lengths, lengths)
    counts = np.maximum(lengths[:, None] - shifts, 0).sum(axis=1)
    return buckets[remaining_chars[:, None] > shifts], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _sample_excerpts(
    texts: Words, text_indices: np.ndarray, rng: np.random.Generator
) -> Words:
    """Sample a random span of words, with log-uniform length, from each selected text."""
    word_counts = np.diff(texts.offsets)[text_indices]
    lengths = np.minimum(
        word_counts, (_LONGEST_EXAMPLE ** rng.random(len(text_indices))).astype(int)
    )
    starts = texts.offsets[text_indices] + rng.integers(word_counts - lengths + 1)
    return Words(
        texts.distinct, texts.ids[ranges(starts, lengths)], offsets_of(lengths)
    )


@dataclass(frozen=True)
class SubwordClassifier:
    """A fastText-style text classifier with length-dependent temperature scaling.

    For a text of n subwords, logits are scaled by `sharpness` * n / (n + `caution`). If the
    fraction of its subwords `seen` in training is below the `familiar` threshold, the text is
    probably out of distribution, so all its probabilities are scaled down proportionally.
    """

    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    caution: float = 0.0
    familiar: float = 0.25

    @classmethod
    def train(
        cls, texts: Words, labels: np.ndarray, steps: int, seed: int
    ) -> "SubwordClassifier":
        """Train with SGD on cross-entropy loss, decaying the learning rate linearly to zero.

        Each step samples new excerpts, because full texts are too easy to classify for the model
        to generalize to short ones.
        """
        rng = np.random.default_rng(seed)
        buckets, bucket_offsets = hash_subwords(texts.distinct)
        bucket_counts = np.diff(bucket_offsets)
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSION), np.float32)
        output_weights = rng.normal(0, DIMENSION**-0.5, (DIMENSION, labels.max() + 1))
        for step in range(steps):
            batch_indices = rng.integers(len(labels), size=_EXAMPLES_PER_STEP)
            examples = _sample_excerpts(texts, batch_indices, rng)
            features = buckets[
                ranges(bucket_offsets[examples.ids], bucket_counts[examples.ids])
            ]
            counts = row_sums(bucket_counts[examples.ids], examples.offsets)
            means = row_sums(embeddings[features], offsets_of(counts)) / counts[:, None]

            logit_grad = _softmax(means @ output_weights)
            logit_grad[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            logit_grad *= 1 - step / steps
            update = (
                _EMBEDDING_RATE * logit_grad @ output_weights.T / counts[:, None]
            ).astype(np.float32)
            flat_indices = (
                DIMENSION * features[:, None] + np.arange(DIMENSION)
            ).ravel()
            np.subtract.at(
                embeddings.ravel(),
                flat_indices,
                np.repeat(update, counts, axis=0).ravel(),
            )
            output_weights -= _OUTPUT_RATE * means.T @ logit_grad

        # With fewer classes than dimensions, QR decomposition drops the redundant dimensions.
        rotation, output_weights = np.linalg.qr(output_weights)
        seen = np.zeros(len(embeddings), np.float32)
        seen[buckets] = 1
        return cls(
            np.asfortranarray(embeddings @ rotation, np.float32), output_weights, seen
        )

    def _evidence(self, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen in training."""
        buckets, bucket_offsets = hash_subwords(texts.distinct)
        counts = row_sums(np.diff(bucket_offsets)[texts.ids], texts.offsets)[
            :, None
        ].clip(1)
        sums = [
            row_sums(
                row_sums(column[buckets], bucket_offsets).astype(float)[texts.ids],
                texts.offsets,
            )
            for column in (*self.embeddings.T, self.seen)
        ]
        means = np.column_stack(sums) / counts
        return means[:, :-1] @ self.output, counts, means[:, -1:]

    def _tempered(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * counts / (counts + self.caution))

    def probabilities(self, texts: Words) -> np.ndarray:
        """Return probabilities of shape (n_texts, n_classes), using every word of each text."""
        logits, counts, seen_fraction = self._evidence(texts)
        return self._tempered(logits, counts) * np.minimum(
            seen_fraction / self.familiar, 1
        )

    def calibrated(
        self, texts: Words, labels: np.ndarray, seed: int
    ) -> "SubwordClassifier":
        """Return a copy calibrated on held-out excerpts by temperature scaling (Guo et al., 2017)."""
        rng = np.random.default_rng(seed)
        sample_indices = rng.integers(len(labels), size=_CALIBRATION_EXAMPLES)
        logits, counts, seen_fraction = self._evidence(
            _sample_excerpts(texts, sample_indices, rng)
        )

        def log_loss(model: SubwordClassifier) -> float:
            true_class_probs = model._tempered(logits, counts)[
                np.arange(len(sample_indices)), labels[sample_indices]
            ]
            return -np.log(true_class_probs + 1 / _CALIBRATION_EXAMPLES).mean()

        grid = (
            replace(
                self,
                sharpness=logit_scale,
                caution=length_smoothing,
                familiar=seen_fraction.mean() / 2,
            )
            for logit_scale in np.geomspace(0.25, 8, 16)
            for length_smoothing in (0, *np.geomspace(4, 512, 8))
        )
        return min(grid, key=log_loss)
