"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), trained on all rows.

The root is the unigram distribution over all words plus one unknown word, with additive smoothing
of 0.1. A longer context s with parent s' assigns the next symbol x the discounted probability

    P(x | s) = max(n(s, x) - d, 0) / n(s) + backoff(s) P(x | s'),  backoff(s) = d types(s) / n(s),

where types(s) is the number of distinct symbols that follow s.

Rare words map to a single symbol and split its probability in proportion to their unigram
probabilities. A context is retained if its divergence from its parent meets a threshold, or if it
is a suffix of a retained context. The divergence is the mean leave-one-out log-likelihood ratio
over the context's occurrences; without leave-one-out, every sparse context would appear to diverge.

The model's tables have no size limit, so the vocabulary and contexts stay distributed. Tokens are
range-partitioned by context, with one shuffle to train each range's branch and one for scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log10,
    sequence,
    when,
)

from weirflow.llm import arrays
from weirflow.llm.contexts import (
    PARTIAL_SUMS_SCHEMA,
    PIECES_SCHEMA,
    Ranges,
    cogroup_by_partition,
    extract_ngrams_at,
    partial_sums,
    sum_by_row,
)
from weirflow.llm.spelling import END, END_TOKEN, RARE, spell, tokenize
from weirflow.llm.tasks import aggregate_batch_counts, map_arrow_batches
from weirflow.operators.ordered import with_row_number
from weirflow.scratch import ScratchTable, materialize, sparing_disk

SMOOTHING_PSEUDOCOUNT = 0.1
HEAD_BYTES = 32 << 20
RANGE_TOKENS = 1_000_000


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree language model.

    `words` is the vocabulary (word, n, symbol, gain), where gain is the log10 ratio of a word's
    unigram probability to that of an unknown word. `branches` is (part, piece): the serialized
    retained contexts and counts of each range partition.
    """

    words: DataFrame
    branches: DataFrame
    tokens: int
    root: "_Root"

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        depth: int = 3,
        min_count: int = 8,
        min_divergence: float = 0.01,
        discount: float = 0.8,
        broadcast_bytes: int = HEAD_BYTES,
        range_tokens: int = RANGE_TOKENS,
    ) -> "SuffixTree":
        """Train on the `text` column, treating nulls as empty and counting every duplicate row.

        A word needs `min_count` occurrences to get its own symbol, as does a sequence of up to
        `depth` symbols to be a candidate context, regardless of corpus size. `min_divergence` is in
        nats. `broadcast_bytes` is as in `score`, and a task processes about `range_tokens` tokens
        at a time; neither affects the model. With empty input, the model contains only the unknown
        word and scores every text as 0.
        """
        if depth < 1 or min_count < 2 or not 0 < discount < 1:
            raise ValueError(
                "need depth >= 1, min_count >= 2 and a discount between 0 and 1"
            )
        spark = docs.sparkSession
        vocab = _vocabulary(docs, min_count)
        n_tokens, first_symbols, masses, n_symbols, total_mass = _compute_unigram_stats(
            vocab
        )
        with sparing_disk(spark):
            frequent_words = vocab.filter(col("symbol") != RARE)
            with sparing_disk(spark):
                texts, _ = spell(docs.select("text"), frequent_words, broadcast_bytes)
            ranges = Ranges.of(texts, n_symbols, depth, range_tokens)
            root = _Root(ranges, first_symbols, masses, total_mass, discount)
            shared_counts = materialize(ranges.count_shared(texts), "shared")
            pass_results = [
                materialize(
                    _build_branches(
                        texts,
                        shared_counts,
                        root,
                        partitions,
                        min_count,
                        min_divergence,
                    ),
                    "grown",
                )
                for partitions in ranges.passes(spark)
            ]
            combined_df = reduce(DataFrame.union, pass_results)
            retained_shared = {
                tuple(c) for (c,) in combined_df.select(explode("wanted")).collect()
            }
            branches = materialize(combined_df.drop("wanted"), "branches")
        return cls(
            vocab,
            branches,
            n_tokens,
            replace(root, pruned=ranges.shared.keys() - retained_shared),
        )

    @property
    def nodes(self) -> list[DataFrame]:
        """One DataFrame of retained (context, n) per length, with the most recent symbol first."""
        lengths = range(1, self.root.ranges.depth + 1)
        return [_read_nodes(self.branches, self.root, length) for length in lengths]

    def score(self, docs: DataFrame, broadcast_bytes: int = HEAD_BYTES) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) per row, including duplicates.

        `score` is the log10 probability of the whole `text`, with each token conditioned on its
        longest retained context. `base_score` uses only the unigram root. A null or empty text is
        a single end token. Other columns are ignored. `broadcast_bytes` limits how much of the
        vocabulary is broadcast to each worker; it affects performance but not the scores.
        """
        spark = docs.sparkSession
        with sparing_disk(spark):
            texts, doc_stats = spell(
                docs.select("doc_id", "text"), self.words, broadcast_bytes
            )
            pass_results = [
                materialize(
                    _compute_log_prob_gains(
                        texts, self.branches, self.root, partitions
                    ),
                    "lifts",
                )
                for partitions in self.root.ranges.passes(spark)
            ]
            context_gains = (
                reduce(DataFrame.union, pass_results)
                .groupBy("row")
                .agg(F.sum("lift").alias("lift"))
            )
            base_score = col("gain") + col("n_tokens") * math.log10(
                SMOOTHING_PSEUDOCOUNT / self.root.mass
            )
            scores = doc_stats.join(context_gains, "row", "left").select(
                "doc_id",
                "n_tokens",
                "n_known",
                base_score.alias("base_score"),
                (base_score + coalesce("lift", lit(0))).alias("score"),
            )
            return materialize(scores, "scores")


class _Level(NamedTuple):
    """The contexts of one length in a branch. A node's ID is its index in the sorted `edges`.

    `edges` encodes each node as parent * n_symbols + its earliest symbol. `cells` encodes each
    transition as node * n_symbols + next symbol, and `counts` holds the transition counts.
    """

    edges: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    def sums(self, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's total count and number of distinct next symbols."""
        node_ids = self.cells // n_symbols
        n_nodes = len(self.edges)
        return np.bincount(node_ids, self.counts, n_nodes), np.bincount(
            node_ids, minlength=n_nodes
        )


@dataclass(frozen=True)
class _Root:
    """Model state common to all branches.

    Smoothed unigram counts are run-length encoded: `firsts` holds the first symbol of each run and
    `masses` its count. Each branch stores all of its shared contexts; `pruned` lists those that no
    branch retains.
    """

    ranges: Ranges
    firsts: np.ndarray
    masses: np.ndarray
    mass: float
    discount: float
    pruned: frozenset | set = frozenset()

    def mass_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram count of each symbol.

        Frequent symbols use a lookup table of size len(symbols); the rest use binary search.
        """
        table_size = len(symbols)
        table = np.repeat(
            self.masses, np.diff(np.minimum(self.firsts, table_size), append=table_size)
        )
        masses = table.take(symbols, mode="clip")
        misses = np.flatnonzero(symbols >= table_size)
        masses[misses] = self.masses[
            np.searchsorted(self.firsts, symbols[misses], "right") - 1
        ]
        return masses

    def shared_nodes(
        self, partition: int, levels: list[_Level]
    ) -> dict[tuple[int, ...], int]:
        """Map each of a branch's shared contexts to its node ID within its level."""
        node_ids = {(): 0}
        for context, partitions in self.ranges.shared.items():
            if partition in partitions:
                edge = node_ids[context[:-1]] * self.ranges.size + context[-1]
                node_ids[context] = arrays.find(
                    levels[len(context) - 1].edges, np.array([edge])
                )[0]
        return {
            context: node_id
            for context, node_id in node_ids.items()
            if context and node_id >= 0
        }

    def pack(self, levels: list[_Level]) -> bytes:
        """Serialize a branch, delta-encoding its sorted keys to keep the values small."""
        fields = []
        for edges, transitions, counts in levels:
            fields += [
                np.diff(edges, prepend=0),
                np.diff(transitions, prepend=0),
                counts,
            ]
        return arrays.pack(np.concatenate([list(map(len, fields)), *fields])[None])

    def levels(self, partition: int, unpacked: np.ndarray) -> list[_Level]:
        """Decode a stored branch into levels, dropping the pruned shared contexts."""
        lengths, values = np.split(unpacked[0], [3 * self.ranges.depth])
        fields = np.split(values, np.cumsum(lengths)[:-1])
        encoded_levels = zip(fields[::3], fields[1::3], fields[2::3])
        levels = [
            _Level(np.cumsum(edges), np.cumsum(transitions), counts)
            for edges, transitions, counts in encoded_levels
        ]
        keep_masks = [np.ones(len(level.edges), bool) for level in levels]
        for context, node_id in self.shared_nodes(partition, levels).items():
            keep_masks[len(context) - 1][node_id] = context not in self.pruned
        return _prune_levels(levels, keep_masks, self.ranges.size)


def _vocabulary(docs: DataFrame, min_count: int) -> DataFrame:
    """Materialize the vocabulary (word, n, symbol, gain).

    Words that get their own symbol are numbered in descending order of frequency.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize(batch["text"])
            yield pa.record_batch(
                {"word": tokens.distinct, "n": np.bincount(tokens.ids)}
            )

    n, is_end = col("n"), col("word") == END_TOKEN
    is_frequent = (n >= min_count) & ~is_end
    with sparing_disk(docs.sparkSession):
        word_counts = aggregate_batch_counts(
            docs.select("text"), count_words, "word string, n long"
        )
        words = ScratchTable(word_counts, "counts", own=count_if(is_frequent))
        if RARE + 1 + (words.measured["own"] or 0) >= 1 << 31:
            raise OverflowError("too many symbols to number in 32 bits")
        ranked_words = with_row_number(
            words.rows.filter(is_frequent).withColumn("by", -n),
            "rank",
            [],
            ["by", "word"],
        )
        rare_and_end = words.rows.filter(~is_frequent).select(
            "word", n, when(is_end, END).otherwise(RARE)
        )
        symbol = (col("rank") + RARE + 1).cast("int").alias("symbol")
        vocab = ranked_words.select("word", n, symbol).union(rare_and_end)
        return materialize(
            vocab.withColumn("gain", log10(n / SMOOTHING_PSEUDOCOUNT + 1)), "words"
        )


def _compute_unigram_stats(
    vocab: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray, int, float]:
    """Return (token count, first symbol per mass, masses, symbol count, total mass).

    A mass is a smoothed unigram count. Only one row per distinct count is collected to the driver,
    and N tokens have fewer than sqrt(2 N) distinct counts.
    """
    groups = vocab.groupBy(least("symbol", lit(RARE + 1)), "n")
    mass_by_symbol = {END: SMOOTHING_PSEUDOCOUNT, RARE: SMOOTHING_PSEUDOCOUNT}
    n_tokens = 0
    vocab_size = 0
    n_symbols = RARE + 1
    for _, n, first_symbol, n_words in sorted(
        groups.agg(F.min("symbol"), count("*")).collect()
    ):
        n_tokens = n_tokens + n * n_words
        vocab_size = vocab_size + n_words
        if first_symbol == RARE:
            mass_by_symbol[RARE] += (n + SMOOTHING_PSEUDOCOUNT) * n_words
        else:
            mass_by_symbol[first_symbol], n_symbols = n + SMOOTHING_PSEUDOCOUNT, max(
                n_symbols, first_symbol + n_words
            )
    first_symbols, masses = map(np.array, zip(*sorted(mass_by_symbol.items())))
    return (
        n_tokens,
        first_symbols,
        masses,
        n_symbols,
        n_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1),
    )


def _build_branches(
    texts: DataFrame,
    shared_counts: DataFrame,
    root: _Root,
    partitions: range,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Return (part, piece, wanted): each partition's branch and the shared contexts it retains."""
    ranges = root.ranges

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, _ = arrays.from_binaries(batch["symbols"], np.int32)
            ngrams = extract_ngrams_at(
                symbols, ranges.near(symbols, partitions), ranges.depth
            )
            ngram_counts = np.vstack(
                arrays.sum_counts_by_column(ngrams, np.ones(ngrams.shape[1], np.int32))
            )
            yield pa.record_batch(
                list(ranges.deal(ngram_counts, partitions)), ["part", "piece"]
            )

    def build_branch(
        partition: int, shared_blocks: list[np.ndarray], blocks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        levels, divergences = _score_contexts(
            root, *_collect_ngrams(shared_blocks, blocks, ranges.depth), min_count
        )
        keep_masks = [divergence >= min_divergence for divergence in divergences]
        for length in range(ranges.depth - 1, 0, -1):
            keep_masks[length - 1][
                levels[length].edges[keep_masks[length]] // ranges.size
            ] = True
        shared_nodes = root.shared_nodes(partition, levels)
        retained_shared = [
            list(context)
            for context, node_id in shared_nodes.items()
            if keep_masks[len(context) - 1][node_id]
        ]
        for context, node_id in shared_nodes.items():
            keep_masks[len(context) - 1][node_id] = True
        yield pa.record_batch(
            {
                "part": pa.array([partition], pa.int32()),
                "piece": [root.pack(_prune_levels(levels, keep_masks, ranges.size))],
                "wanted": pa.array([retained_shared], pa.list_(pa.list_(pa.int32()))),
            }
        )

    shared_df = shared_counts.select(
        explode(sequence("first", "last")).alias("part"), "piece"
    )
    shared_df = _filter_to_partitions(shared_df, partitions)
    ngrams_df = map_arrow_batches(texts.select("symbols"), count_ngrams, PIECES_SCHEMA)
    return cogroup_by_partition(
        shared_df,
        ngrams_df,
        len(partitions),
        build_branch,
        f"{PIECES_SCHEMA}, wanted array<array<int>>",
    )


def _filter_to_partitions(df: DataFrame, partitions: range) -> DataFrame:
    return df.filter(col("part").between(partitions[0], partitions[-1]))


def _collect_ngrams(
    shared_blocks: list[np.ndarray], blocks: Iterator[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's n-grams, counts and shared context lengths (0 for local n-grams)."""
    ngrams = np.zeros((depth + 1, 0), np.int32)
    counts = np.zeros(0, np.int64)
    merged_size = 0
    for block in blocks:
        ngrams = np.hstack([ngrams, block[:-1]])
        counts = np.append(counts, block[-1])
        if len(counts) > 2 * max(merged_size, RANGE_TOKENS):
            ngrams, counts = arrays.sum_counts_by_column(ngrams, counts)
            merged_size = len(counts)
    tables = [(ngrams, counts, np.zeros(len(counts), np.int32))]
    for *context, next_symbols, shared_counts in shared_blocks:
        padded = np.full((depth + 1, len(shared_counts)), END, np.int32)
        padded[: len(context)], padded[depth] = context, next_symbols
        tables.append(
            (padded, shared_counts, np.full(len(shared_counts), len(context), np.int32))
        )
    return tuple(map(np.hstack, zip(*tables)))


def _score_contexts(
    root: _Root,
    ngrams: np.ndarray,
    ngram_counts: np.ndarray,
    shared_lengths: np.ndarray,
    min_count: int,
) -> tuple[list[_Level], list[np.ndarray]]:
    """Return, per length, the contexts seen at least `min_count` times and their divergences."""
    n_symbols = root.ranges.size
    discount = root.discount
    levels = []
    divergences = []
    indices = np.arange(len(ngram_counts))
    node_ids = np.zeros(len(ngram_counts), np.int64)
    leave_one_out_probs = (root.mass_of(ngrams[-1]) - 1) / (root.mass - 1)
    for length, earliest_symbols in enumerate(ngrams[:-1], 1):
        edges, node_ids = arrays.ranks(node_ids * n_symbols + earliest_symbols[indices])
        # For shared contexts, use the global counts instead of the partition's local counts.
        is_shared = shared_lengths[indices] == length
        weights = ngram_counts[indices] * (
            is_shared | (np.bincount(node_ids, is_shared) == 0)[node_ids]
        )
        is_frequent = np.bincount(node_ids, weights) >= min_count
        is_active = is_frequent[node_ids]
        indices = indices[is_active]
        weights = weights[is_active]
        node_ids = (np.cumsum(is_frequent) - 1)[node_ids[is_active]]
        transitions, transition_ids = arrays.ranks(
            node_ids * n_symbols + ngrams[-1][indices]
        )
        counts = np.bincount(transition_ids, weights).astype(np.int64)
        source_nodes = transitions // n_symbols
        levels.append(_Level(edges[is_frequent], transitions, counts))

        totals, n_distinct = levels[-1].sums(n_symbols)
        parent_probs = np.empty(len(transitions))
        parent_probs[transition_ids] = leave_one_out_probs[is_active]
        backoff_mass = (
            discount * (n_distinct[source_nodes] - (counts == 1)) * parent_probs
        )
        probs = (np.maximum(counts - 1 - discount, 0) + backoff_mass) / (
            totals[source_nodes] - 1
        )
        divergences.append(
            np.bincount(source_nodes, counts * np.log(probs / parent_probs)) / totals
        )
        is_active = (earliest_symbols[indices] != END) & (
            shared_lengths[indices] != length
        )
        indices = indices[is_active]
        node_ids = node_ids[is_active]
        leave_one_out_probs = probs[transition_ids[is_active]]
    return levels, divergences


def _prune_levels(
    levels: list[_Level], keep_masks: list[np.ndarray], n_symbols: int
) -> list[_Level]:
    """Keep and reindex the nodes selected by `keep_masks`, which must include their parents."""
    retained_levels = []
    new_ids = np.zeros(1, np.int64)
    for (edges, transitions, counts), node_mask in zip(levels, keep_masks):
        parent_ids, earliest_symbols = np.divmod(edges[node_mask], n_symbols)
        edges = new_ids[parent_ids] * n_symbols + earliest_symbols
        new_ids = np.cumsum(node_mask) - 1
        node_ids, next_symbols = np.divmod(transitions, n_symbols)
        transition_mask = node_mask[node_ids]
        retained_levels.append(
            _Level(
                edges,
                (new_ids[node_ids] * n_symbols + next_symbols)[transition_mask],
                counts[transition_mask],
            )
        )
    return retained_levels


def _read_nodes(branches: DataFrame, root: _Root, length: int) -> DataFrame:
    def decode_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch in (row for batch in batches for row in batch.to_pylist()):
            partition = branch["part"]
            contexts = np.zeros((1, 0), np.int64)
            levels = root.levels(partition, arrays.unpack(branch["piece"]))
            for level in levels[:length]:
                parent_ids, earliest_symbols = np.divmod(level.edges, root.ranges.size)
                contexts = np.column_stack([contexts[parent_ids], earliest_symbols])
            is_first_copy = np.ones(len(contexts), bool)
            for context, node_id in root.shared_nodes(partition, levels).items():
                if len(context) == length:
                    is_first_copy[node_id] = partition == root.ranges.shared[context][0]
            counts = (
                levels[length - 1]
                .sums(root.ranges.size)[0][is_first_copy]
                .astype(np.int64)
            )
            context_lists = arrays.to_lists(
                contexts[is_first_copy].ravel(), np.arange(len(counts) + 1) * length
            )
            yield pa.record_batch({"context": context_lists, "n": counts})

    return map_arrow_batches(branches, decode_contexts, "context array<long>, n long")


def _compute_log_prob_gains(
    texts: DataFrame, branches: DataFrame, root: _Root, partitions: range
) -> DataFrame:
    """Return (row, lift): each text's log10 probability gain over the root from `partitions`.

    Branches are replicated according to `ranges.shares`, and each batch of texts is routed to one
    replica of each branch.
    """
    ranges = root.ranges
    n_symbols = root.ranges.size
    discount = root.discount
    replica_offsets = arrays.offsets_of(ranges.shares).astype(np.int32)

    def replicate_branches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, partition in enumerate(batch["part"].to_pylist()):
                branch = batch["piece"][i : i + 1]
                for replica_id in range(
                    replica_offsets[partition], replica_offsets[partition + 1]
                ):
                    yield pa.record_batch(
                        {"part": pa.array([replica_id], pa.int32()), "piece": branch}
                    )

    def route_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = arrays.from_binaries(batch["symbols"], np.int32)
            positions = ranges.near(symbols, partitions)
            row_ids = batch["row"].to_numpy()
            row_id_halves = np.repeat(
                row_ids, np.diff(np.searchsorted(positions, offsets))
            ).view(np.int32)
            queries = np.vstack(
                [
                    extract_ngrams_at(symbols, positions, ranges.depth),
                    row_id_halves[::2],
                    row_id_halves[1::2],
                ]
            )
            _, order = arrays.sort_with_indices(
                arrays.sort_keys(queries[: ranges.depth])
            )
            partition_ids, packed_blocks = ranges.deal(
                queries.take(order, 1), partitions
            )
            salt = (
                np.random.default_rng(row_ids[0]).integers(1 << 31)
                % ranges.shares[partition_ids]
            )
            yield pa.record_batch(
                {
                    "part": replica_offsets[partition_ids] + salt.astype(np.int32),
                    "piece": packed_blocks,
                }
            )

    def score_ngrams(
        replica_id: int, branch_blocks: list[np.ndarray], blocks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        partition = int(np.searchsorted(replica_offsets, replica_id, "right")) - 1
        levels = root.levels(partition, branch_blocks.pop()) if branch_blocks else []
        level_stats = [level.sums(n_symbols) for level in levels]
        for block in blocks:
            next_symbols = block[ranges.depth]
            unigram_probs = root.mass_of(next_symbols) / root.mass
            probs = unigram_probs.copy()
            indices = np.arange(len(unigram_probs))
            node_ids = np.zeros(len(unigram_probs), np.int64)
            for level, (totals, n_distinct), earliest_symbols in zip(
                levels, level_stats, block
            ):
                node_ids = arrays.find(
                    level.edges, node_ids * n_symbols + earliest_symbols[indices]
                )
                indices = indices[node_ids >= 0]
                node_ids = node_ids[node_ids >= 0]
                transitions, inverse_indices = arrays.ranks(
                    node_ids * n_symbols + next_symbols[indices]
                )
                transition_ids = arrays.find(level.cells, transitions)
                discounted_counts = np.where(
                    transition_ids >= 0, level.counts[transition_ids] - discount, 0
                )[inverse_indices]
                probs[indices] = (
                    discounted_counts + discount * n_distinct[node_ids] * probs[indices]
                ) / totals[node_ids]
            yield partial_sums(
                block[-2:].ravel("F").view(np.int64), np.log10(probs / unigram_probs)
            )

    replicas_df = map_arrow_batches(
        _filter_to_partitions(branches, partitions), replicate_branches, PIECES_SCHEMA
    )
    n_replicas = int(
        replica_offsets[partitions.stop] - replica_offsets[partitions.start]
    )
    partial_gains = cogroup_by_partition(
        replicas_df,
        map_arrow_batches(texts, route_ngrams, PIECES_SCHEMA),
        n_replicas,
        score_ngrams,
        PARTIAL_SUMS_SCHEMA,
    )
    return sum_by_row(partial_gains).toDF("row", "lift")
