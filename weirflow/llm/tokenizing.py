"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from weirflow.llm.arrays import ArrowLruCache, Words, from_lists, to_binaries, to_lists
from weirflow.llm.tasks import arrow_batch_column

_STRINGS_PER_CALL, _WORDS_PER_STRING = 256, 128
_SEPARATOR = " \x01 "


class _Encoder:
    def __init__(self, definition: str, end_id: int, dtype: str, by_word: bool):
        self._definition = definition
        self._end_id = end_id
        self._dtype = dtype
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task gets one core, so tokenizer threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _known_words(self) -> ArrowLruCache:
        return ArrowLruCache(self._encode_words)

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        values = strings.to_numpy(zero_copy_only=False).tolist()
        ids = (
            encoding.ids
            for start in range(0, len(values), _STRINGS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                values[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Like `_encode_each`, but concatenate the words and split the ids on a separator token."""
        sep_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        if len(sep_ids) != 1 or not len(words):
            return self._encode_each(words)
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_STRING), len(words)
        )
        word_groups = to_lists(
            pc.binary_join_element_wise(words, "", _SEPARATOR), group_offsets
        )
        ids, _ = from_lists(self._encode_each(pc.binary_join(word_groups, "")))
        sep_indices = np.flatnonzero(ids == sep_ids[0])
        if len(sep_indices) != len(words):
            return self._encode_each(words)
        return to_lists(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._by_word:
            words = Words.split(texts)
            ids, offsets = words.spell(self._known_words(words.distinct))
        else:
            ids, offsets = from_lists(self._encode_each(texts.fill_null("")))
        terminated_ids = np.insert(ids.astype(self._dtype), offsets[1:], self._end_id)
        return to_binaries(terminated_ids, offsets + np.arange(len(offsets)))


class PackedTokenizer:
    """Encodes whole texts and appends `end_id`, ignoring the file's truncation and padding settings.

    Set `by_word` for a tokenizer that discards whitespace and never uses context across it. The ids
    are identical, but each worker caches them per word instead of tokenising every occurrence.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        config = json.loads(Path(path).read_text("utf-8"))
        definition = json.dumps({**config, "truncation": None, "padding": None})
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
        encoder = _Encoder(definition, end_id, self.dtype, by_word)
        self._encoder = spark.sparkContext.broadcast(encoder)

    def encode(self, text: Column | str) -> Column:
        """Return token ids as the raw bytes of a `dtype` array. Null or empty text yields only `end_id`."""
        broadcast_encoder = self._encoder
        return arrow_batch_column(
            lambda texts: broadcast_encoder.value.encode(texts), "binary", text
        )
