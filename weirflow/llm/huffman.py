"""Canonical length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from weirflow.llm.arrays import offsets_of, ranges

IDS_PER_BLOCK = 256

# Bounds the decoding table, which has 2^n entries when the longest code is n bits.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits.

    Uses package-merge (Larmore and Hirschberg, 1990). Ids that never occur get length 0, meaning
    no code. Ties favour the larger id.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    leaf_masks, packages = [], np.zeros(0, np.int64)
    for _ in range(max_length):
        weights = np.concatenate((counts[used_ids], packages))
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


def block_counts(doc_lengths: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each document, given its length in tokens."""
    return -(-doc_lengths // IDS_PER_BLOCK)


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._patterns = 1 << (self._width - lengths[self._ids].astype(np.int64))
        table_offsets = offsets_of(self._patterns)[:-1].astype(np.uint64)
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._ids] = table_offsets << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern to `id << 5 | length` of its leading code."""
        entries = (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32)
        return np.repeat(entries, self._patterns)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode documents most significant bit first, starting each on a byte boundary.

        Returns the encoded bytes, the documents' byte offsets, and one checkpoint per block: its
        bit offset from the start of its document.
        """
        doc_lengths = np.diff(offsets)
        bit_offsets = offsets_of(self.lengths[ids])
        num_blocks = block_counts(doc_lengths)
        doc_starts = np.repeat(offsets[:-1], num_blocks)
        checkpoints = (
            bit_offsets[doc_starts + IDS_PER_BLOCK * ranges(0, num_blocks)]
            - bit_offsets[doc_starts]
        )
        byte_offsets = offsets_of((np.diff(bit_offsets[offsets]) + 7) // 8)
        code_starts = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], doc_lengths
        )

        # A code spans at most two 32-bit words: the one it starts in and the next.
        word_idx = code_starts >> 5
        group_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        shifted_codes = self._top_aligned[ids] >> (code_starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, group_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[group_starts]] = word_pairs >> 32
        words[word_idx[group_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Decode documents to token ids. `checkpoints` holds each block's bit offset in `data`.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padding = bytes(-len(data) % 4 + 4 * IDS_PER_BLOCK + 8)
        words = np.frombuffer(data + padding, ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step in range(IDS_PER_BLOCK):
            lookahead = word_pairs[bit_offsets >> 5] << (bit_offsets & 31).view(
                np.uint64
            )
            entries[step] = self._table[
                (lookahead >> (64 - self._width)).view(np.int64)
            ]
            bit_offsets += entries[step] & 31
        num_blocks = block_counts(doc_lengths)
        num_remaining = np.repeat(doc_lengths, num_blocks) - IDS_PER_BLOCK * ranges(
            0, num_blocks
        )
        return entries.T[np.arange(IDS_PER_BLOCK) < num_remaining[:, None]] >> 5
