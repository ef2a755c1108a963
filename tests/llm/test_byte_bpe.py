"""Test byte-level BPE against the tiktoken library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_df,
    get_executed_plan,
    get_vocabulary_path,
    add_conflicting_columns,
)
from weirflow.llm import queries
from weirflow.llm.arrays import ArrowLruCache, hash_strings
from weirflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, merge_bytes, read_ranks
from weirflow.llm.perfect_hash import PerfectHash

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=300, unique=True))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys):
    key_array = pa.array(keys)
    table = PerfectHash(key_array)
    assert sorted(table.slots(hash_strings(key_array))) == list(range(len(keys)))
    assert table.find(key_array).tolist() == list(range(len(keys)))
    assert (table.find(pa.array([key + b"unknown" for key in keys])) == -1).all()


def test_equal_ranks_merge_from_the_left():
    assert merge_bytes(b"aaaaa", SINGLE_BYTE_RANKS | {b"aa": 300}) == [
        300,
        300,
        ord("a"),
    ]


def test_matches_whole_token_unreachable_by_merges(spark):
    bpe = ByteBpe(spark, SINGLE_BYTE_RANKS | {b"abc": 700})
    encoded_df = make_df(spark, [(1, "abc"), (2, "abca")]).select(bpe.encode("text"))
    assert collect_sorted_rows(encoded_df) == [([700],), (list(b"abca"),)]


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus", "empty_corpus"])
def test_token_ids_match_tiktoken_and_round_trip(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    encoding = make_tiktoken_encoding(
        read_ranks(get_vocabulary_path(queries.BYTE_RANKS))
    )
    expected = []
    for doc_id, text, *_ in collect_sorted_rows(
        queries.table(spark, data_dir, "documents")
    ):
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_random_text_matches_tiktoken_with_multilingual_vocabulary(spark):
    ranks = read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    random = np.random.default_rng(2)
    code_points = [
        *range(0x250),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        *b"   '\nst" * 90,
    ]
    texts = ["".join(map(chr, random.choice(code_points, 80))) for _ in range(300)]
    encoded_df = make_df(spark, list(enumerate(texts))).select(
        ByteBpe(spark, ranks).encode("text")
    )
    assert_same_rows(
        encoded_df,
        [(ids,) for ids in make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)],
    )


def test_decode_raises_on_unknown_id_and_returns_empty_bytes_for_null(spark):
    bpe = ByteBpe(spark, SINGLE_BYTE_RANKS)
    ids_df = spark.sql("SELECT * FROM VALUES (array(256)), (NULL) AS lists(ids)")
    assert collect_sorted_rows(
        ids_df.filter("ids IS NULL").select(bpe.decode("ids"))
    ) == [(b"",)]
    with pytest.raises(Exception, match="not in the vocabulary"):
        ids_df.select(bpe.decode("ids")).collect()


def test_replaces_conflicting_columns_and_does_not_shuffle(spark):
    encoded_df = queries.encode_and_decode(
        add_conflicting_columns(make_df(spark, [(1, "a b")]), "ids", "n_tokens")
    )
    assert collect_sorted_rows(encoded_df.select("n_tokens", "`a.b`")) == [(2, "extra")]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_cache_evicts_least_recently_used_keys():
    cache_misses = []

    def compute_lengths(keys: pa.Array) -> pa.ListArray:
        cache_misses.extend(keys.to_pylist())
        return pa.array([[len(key)] for key in keys.to_pylist()], pa.list_(pa.int32()))

    cache = ArrowLruCache(compute_lengths, capacity=40)
    for keys in (["a", "bb"], ["ccc", "a"], ["a", "bb"]):
        assert cache(pa.array(keys)).to_pylist() == [[len(key)] for key in keys]
    assert cache_misses == ["a", "bb", "ccc", "bb"]
