"""Encode texts as sequences of token IDs (symbols), one Arrow batch at a time.

The vocabulary table can be arbitrarily large. The most frequent words are broadcast, and the
remaining words in each text are looked up with a join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from weirflow.llm import arrays
from weirflow.llm.arrays import Words
from weirflow.llm.frames import LookupTable, with_struct_fields
from weirflow.llm.tasks import arrow_batch_column
from weirflow.scratch import materialize, sparing_disk

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
END, RARE = 0, 1


def tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split each text into words and append the end token."""
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.ids, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def spell(
    docs: DataFrame, vocab: DataFrame, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign row IDs and encode `text` with one lookup per token in `vocab` (word, n, symbol, gain).

    Returns two DataFrames: the encoded texts (row, symbols), which is the last table materialized,
    and the remaining columns of `docs` plus (row, n_tokens, n_known, gain). Out-of-vocabulary words
    are encoded as RARE with zero gain.
    """
    spark = docs.sparkSession
    head, tail = _divide(vocab, octet_length("word") + 20, broadcast_bytes)
    fits_in_broadcast = tail.isEmpty()
    broadcast_vocab = spark.sparkContext.broadcast(
        _BroadcastVocabulary(head.drop("n").toArrow(), fits_in_broadcast)
    )
    encoded_col = arrow_batch_column(
        lambda texts: broadcast_vocab.value.spell(texts),
        _BroadcastVocabulary.SCHEMA,
        "text",
    )
    with sparing_disk(spark):
        indexed_df = with_struct_fields(docs, encoded_col).withColumn(
            "row", monotonically_increasing_id()
        )
        encoded_df = materialize(indexed_df.drop("text"), "symbols")
    encoded_texts = encoded_df.select("row", "symbols")
    doc_stats = encoded_df.drop("symbols", "asked")
    if fits_in_broadcast:
        return encoded_texts, doc_stats

    with sparing_disk(spark):
        tail_matches = LookupTable(tail, "tail").join(
            encoded_df.select("row", inline("asked")), ["word"], "row"
        )
        tail_matches = materialize(
            tail_matches.select("row", "at", "symbol", "gain"), "found"
        )
    tail_stats = tail_matches.groupBy("row").agg(
        count("*").alias("more"), F.sum("gain").alias("more_gain")
    )
    totals = {
        "n_known": col("n_known") + coalesce("more", lit(0)),
        "gain": col("gain") + coalesce("more_gain", lit(0)),
    }
    doc_stats = (
        doc_stats.join(tail_stats, "row", "left")
        .withColumns(totals)
        .select(*doc_stats.columns)
    )
    return (
        _apply_symbol_corrections(
            encoded_texts, tail_matches.filter(col("symbol") > RARE)
        ),
        doc_stats,
    )


def _divide(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the most frequent rows (by `n`) that fit in `max_bytes`, and the rest."""
    count_bucket = floor(log2("n")).alias("magnitude")
    bucket_sizes = sorted(
        df.groupBy(count_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in bucket_sizes]) <= max_bytes
    if within_limit.all():
        return df, df.limit(0)
    min_bucket = min(
        (bucket for (bucket, _), fits in zip(bucket_sizes, within_limit) if fits),
        default=64,
    )
    return df.filter(count_bucket >= min_bucket), df.filter(count_bucket < min_bucket)


class _BroadcastVocabulary:
    """The broadcast part of a (word, symbol, gain) vocabulary; `whole` means it has every word."""

    SCHEMA = """struct<n_tokens: long, n_known: long, gain: double, symbols: binary,
        asked: array<struct<word: string, at: long>>>"""

    def __init__(self, vocab: pa.Table, whole: bool):
        hashes = arrays.fingerprints(vocab["word"].combine_chunks())
        vocab = vocab.take(np.argsort(hashes))
        self._prints = np.sort(hashes)
        self._clashing = np.flatnonzero(np.diff(self._prints) == 0) + 1
        self._words = vocab["word"].combine_chunks()
        self._whole = whole
        # Append defaults for missing words, which map to index -1.
        self._symbols = np.append(vocab["symbol"], RARE).astype(np.int32)
        self._gains = np.append(vocab["gain"], 0.0)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if missing. Hash matches are verified byte for byte."""
        hashes, order = arrays.sort_with_indices(
            arrays.fingerprints(words).astype(np.int64)
        )
        candidates = arrays.find(self._prints, hashes.astype(np.uint32))
        matched = order[candidates >= 0]
        candidates = candidates[candidates >= 0]
        indices = np.full(len(words), -1)
        indices[matched] = candidates
        is_collision = pc.not_equal(words.take(matched), self._words.take(candidates))
        unresolved = matched[is_collision.to_numpy(zero_copy_only=False)]
        collision_indices = arrays.places_among(
            words.take(unresolved), self._words.take(self._clashing)
        )
        indices[unresolved] = np.append(self._clashing, -1)[collision_indices]
        return indices

    def spell(self, texts: pa.Array) -> pa.StructArray:
        tokens = tokenize(texts)
        indices = self.places(tokens.distinct)
        symbols = self._symbols[indices]
        symbols[-1] = END
        missing = np.flatnonzero((indices < 0)[tokens.ids])
        unresolved = missing[:0] if self._whole else missing
        offsets = np.searchsorted(unresolved, tokens.offsets)
        positions = unresolved - tokens.offsets[arrays.offsets_to_row_indices(offsets)]
        pending_lookups = _to_structs(
            {"word": tokens.distinct.take(tokens.ids[unresolved]), "at": positions}
        )
        columns = {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.diff(
                tokens.offsets - np.searchsorted(missing, tokens.offsets)
            ),
            "gain": arrays.row_sums(self._gains[indices][tokens.ids], tokens.offsets),
            "symbols": arrays.to_binaries(symbols[tokens.ids], tokens.offsets),
            "asked": arrays.to_lists(pending_lookups, offsets),
        }
        return _to_structs(columns)


def _apply_symbol_corrections(texts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite symbols in the encoded texts with the (row, at, symbol) `corrections`."""

    def correct_batch(encoded: pa.Array, entries: pa.ListArray) -> pa.BinaryArray:
        symbols, offsets = arrays.from_binaries(encoded, np.int32)
        starts = np.repeat(
            offsets[:-1], pc.list_value_length(entries).fill_null(0).to_numpy()
        )
        positions, replacements = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        symbols = symbols.copy()
        symbols[starts + positions] = replacements
        return arrays.to_binaries(symbols, offsets)

    if corrections.isEmpty():
        return texts
    corrections_by_row = corrections.groupBy("row").agg(
        collect_list(struct("at", "symbol")).alias("found")
    )
    corrected = arrow_batch_column(correct_batch, "binary", "symbols", "found").alias(
        "symbols"
    )
    with sparing_disk(texts.sparkSession):
        return materialize(
            texts.join(corrections_by_row, "row", "left").select("row", corrected),
            "symbols",
        )


def _to_structs(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
