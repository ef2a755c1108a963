"""Tests for word lookup in the broadcast vocabulary. All words are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from weirflow.llm import arrays
from weirflow.llm.spelling import END, RARE, _BroadcastVocabulary


def encode_symbols(vocabulary: list[str], text: str) -> list[int]:
    columns = {
        "word": pa.array(vocabulary, pa.string()),
        "symbol": np.arange(len(vocabulary)) + RARE + 1,
        "gain": np.ones(len(vocabulary)),
    }
    result = _BroadcastVocabulary(pa.table(columns), whole=True).spell(pa.array([text]))
    return arrays.from_binaries(result.field("symbols"), np.int32)[0].tolist()


def test_encodes_batch_without_scanning_vocabulary():
    vocabulary = [f"word{i}" for i in range(50_000)]
    with patch.object(arrays, "places_among", wraps=arrays.places_among) as scan_spy:
        assert encode_symbols(vocabulary, "Word7 unseen word49999") == [
            9,
            RARE,
            50_001,
            END,
        ]
    assert sum(len(call.args[1]) for call in scan_spy.call_args_list) < 10


def test_lookup_resolves_fingerprint_collisions():
    colliding_words = [f"same-head{i}same-tail" for i in range(5)]
    assert len(set(arrays.fingerprints(pa.array(colliding_words)))) == 1
    assert encode_symbols(colliding_words[:4], " ".join(reversed(colliding_words))) == [
        RARE,
        5,
        4,
        3,
        2,
        END,
    ]
    assert encode_symbols(colliding_words[:1], " ".join(colliding_words[:2])) == [
        2,
        RARE,
        END,
    ]


@pytest.mark.parametrize("letter", ["a", "é", "\0"])
def test_lookup_is_independent_of_word_length_and_adjacent_words(letter):
    vocabulary = [letter * length for length in range(1, 20)]
    text = " ".join(f"{word} other{len(word)}" for word in reversed(vocabulary))
    expected = [
        symbol for word_symbol in range(20, 1, -1) for symbol in (word_symbol, RARE)
    ]
    assert encode_symbols(vocabulary, text) == [*expected, END]


def test_empty_vocabulary_encodes_all_words_as_rare():
    assert encode_symbols([], "a b") == [RARE, RARE, END]
