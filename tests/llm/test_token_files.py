"""Tests for Huffman codes against exhaustive search, and for token file round trips."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    get_vocabulary_path,
    add_conflicting_columns,
)
from weirflow.llm import queries
from weirflow.llm.arrays import offsets_of
from weirflow.llm.huffman import IDS_PER_BLOCK, HuffmanCode, block_counts, code_lengths
from weirflow.llm.token_files import read_file, read_tokens, write_tokens
from weirflow.llm.tokenizing import PackedTokenizer


def pack_token_ids(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3000), min_size=2, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_limit(counts, limit):
    lengths = code_lengths(np.array(counts), limit).astype(int)
    candidates = itertools.combinations_with_replacement(
        range(1, limit + 1), len(counts)
    )
    feasible = [
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert lengths.max() <= limit and sum(2.0**-lengths) == 1
    assert lengths @ counts == min(
        np.dot(c, sorted(counts, reverse=True)) for c in feasible
    )


def test_codes_are_canonical():
    data, _, _ = HuffmanCode(np.array([3, 1, 0, 3, 2], "u1")).encode(
        np.array([1, 4, 0, 3]), np.array([0, 4])
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000]


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("kinds", [1, 2, 5000])
def test_decodes_documents_and_individual_blocks(kinds):
    sizes = np.array([0, 1, IDS_PER_BLOCK, 0, IDS_PER_BLOCK + 1, 50_000, 0])
    ids = np.random.default_rng(3).zipf(1.2, sizes.sum()) % kinds
    code = HuffmanCode(code_lengths(np.bincount(ids), 13))
    data, byte_offsets, block_bit_offsets = code.encode(ids, offsets_of(sizes))
    block_bit_offsets += 8 * np.repeat(byte_offsets[:-1], block_counts(sizes))

    assert (code.decode(data.tobytes(), block_bit_offsets, sizes) == ids).all()
    decoded_block = code.decode(
        data.tobytes(), block_bit_offsets[9:10], np.array([IDS_PER_BLOCK])
    )
    assert (
        decoded_block == ids[sizes[:5].sum() + 5 * IDS_PER_BLOCK :][:IDS_PER_BLOCK]
    ).all()


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus", "empty_corpus"])
def test_round_trip_matches_reference_tokenizer(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_VOCABULARY))
    for doc_id, text, *_ in collect_sorted_rows(
        queries.table(spark, corpus_dir, "documents")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), zlib.crc32(pack_token_ids(ids))))

    actual = sorted(
        queries.huffman_token_files(spark, corpus_dir).collect(),
        key=lambda row: row.start,
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == list(
        offsets_of([row.n_tokens for row in actual])[:-1]
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_per_word_tokenization_matches_full_text(spark):
    path = get_vocabulary_path(queries.WORD_VOCABULARY)
    token_columns = [
        PackedTokenizer(spark, path, 1, by_word).encode("text")
        for by_word in (False, True)
    ]
    encoded = make_df(spark, make_edge_case_documents()).select(token_columns).collect()
    assert all(full_text_ids == per_word_ids for full_text_ids, per_word_ids in encoded)


def test_files_are_size_limited_sorted_compressed_and_validated(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [
        (int(n), pack_token_ids(rng.zipf(1.5, 900) % 70_000))
        for n in rng.permutation(600)
    ]
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id long, ids binary")
    write_tokens(
        add_conflicting_columns(docs, "serial", "tie", "start"),
        str(tmp_path),
        file_bytes=100_000,
    )

    files = sorted(tmp_path.glob("*.tokens"))
    actual = [
        row
        for path in files
        for batch in read_file(str(path))
        for row in batch.to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        *sorted(rows),
        (600, b""),
    ]
    assert (
        len(files) > 2
        and sum(path.stat().st_size for path in files) < 600 * 900 * 4 / 3
    )
    offsets_df = read_tokens(spark, str(tmp_path)).select("doc_id", "start")
    assert_same_rows(offsets_df, [(n, 900 * n) for n in range(601)])

    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path))
    # Simulate file corruption.
    files[0].write_bytes(files[0].read_bytes()[:-9] + b"corrupted")
    with pytest.raises(ValueError, match="damaged"):
        list(read_file(str(files[0])))
