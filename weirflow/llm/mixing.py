"""Temperature-based source mixing, sampled by permuting blocks of documents.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. Documents are hashed into blocks, each epoch reads a source's blocks in a new
order, and the last epoch is truncated at the source's token budget. The read plan is built from
block totals and documents are only sorted within a block, so a source or a group of duplicates can
be arbitrarily large.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from weirflow.llm.frames import WORD, LookupTable, with_exclusive_prefix_sum
from weirflow.scratch import materialize

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Mixture weights: a source with t tokens gets t^exponent / normaliser of the budget."""

    exponent: float
    normaliser: float
    budget: float

    @classmethod
    def solve(
        cls,
        size_histogram: Mapping[int, int],
        budget: int | None,
        entropy: float | None,
        max_epochs: float,
    ) -> "Mixture":
        """Solve for the largest exponent whose weights reach the target `entropy`.

        If the smallest source would then exceed `max_epochs`, use the smallest exponent that
        respects that limit instead. `size_histogram` maps each positive token count to the number
        of sources of that size.
        """
        if not size_histogram:
            return cls(1.0, 1.0, 0.0)
        tokens, source_counts = np.array(sorted(size_histogram.items()), float).T
        total = tokens @ source_counts
        budget = total if budget is None else budget
        if not 0 <= budget <= max_epochs * total:
            raise ValueError(
                f"{max_epochs} epochs of {total:.0f} tokens cannot fill the budget"
            )

        def compute_weights(exponent: float) -> np.ndarray:
            return tokens**exponent / (tokens**exponent @ source_counts)

        def compute_entropy(exponent: float) -> float:
            return (
                -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
                @ source_counts
            )

        def exceeds_max_epochs(exponent: float) -> bool:
            return budget * compute_weights(exponent)[0] > max_epochs * tokens[0]

        target_entropy = (
            (compute_entropy(1) + 3 * compute_entropy(0)) / 4
            if entropy is None
            else entropy
        )
        entropy_exponent = _bisect_boundary(
            lambda exponent: compute_entropy(exponent) >= target_entropy - _TOLERANCE
        )
        exponent = max(entropy_exponent, _bisect_boundary(exceeds_max_epochs))
        return cls(exponent, float(tokens**exponent @ source_counts), float(budget))

    def weight(self, tokens: Column) -> Column:
        return F.pow(tokens, self.exponent) / self.normaliser


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Use bisection to find the point in [0, 1] where `predicate` changes from true to false."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column | None = None,
    budget: int | None = None,
    entropy: float | None = None,
    max_epochs: float = 4.0,
    block_docs: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, repeating or dropping rows so that each `source` gets its mixture weight.

    `tokens` is a row's token count and defaults to the word count of `text`. `budget` is the number
    of tokens to sample and defaults to the corpus total. `entropy` is the minimum entropy of the
    weights in bits and defaults to three quarters of the way from the natural distribution's
    entropy to the uniform distribution's.

    Adds the row's `n_tokens`, its source's `weight`, a zero-based `epoch`, and `progress` from 0 to
    1, replacing existing columns with these names. Sorting by `progress` gives a training order
    with the same mixture throughout.

    A row is sampled if its midpoint falls within the source's budget, so the budget is met to
    within half a document, regardless of document length. Rows with no tokens, such as null and
    empty texts, use no budget and are dropped. Null is treated as a regular source, and duplicate
    rows count as separate documents. The sample depends on `seed` and the data, not on row order.
    """
    n_tokens = regexp_count("text", lit(WORD)) if tokens is None else tokens
    n_tokens = greatest(n_tokens.cast("long"), lit(0))
    added_cols = ["n_tokens", "weight", "epoch", "progress"]
    alias_to_name = {f"column{i}": name for i, name in enumerate(docs.columns)}
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    rows = docs.select("*", source_key, n_tokens, xxhash64(lit(seed), "doc_id", "text"))
    rows = _salt_duplicate_rows(
        rows.toDF(*alias_to_name, "key", "n_tokens", "draw"), block_docs
    )

    block_counts_df = rows.groupBy("key").agg(
        ceil(count("*") / block_docs).alias("blocks")
    )
    rows = LookupTable(block_counts_df, "sources").join(rows, ["key"], "draw")
    rows = rows.withColumn("block", pmod("draw", "blocks"))
    blocks_df = rows.groupBy("key", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks_df = materialize(blocks_df.filter(col("block_tokens") > 0), "blocks")
    source_totals = LookupTable(
        blocks_df.groupBy("key").agg(F.sum("block_tokens").alias("total")), "sources"
    )
    # Safe to collect: n tokens yield under sqrt(2 n) distinct totals, for any number of sources.
    size_histogram = dict(source_totals.rows.groupBy("total").count().collect())
    mixture = Mixture.solve(size_histogram, budget, entropy, max_epochs)
    plan_df = _plan_block_reads(
        source_totals.join(blocks_df, ["key"], "block"),
        mixture,
        math.ceil(max_epochs),
        seed,
    )

    block_window = Window.partitionBy("key", "block", "epoch").orderBy(
        xxhash64("draw", "epoch")
    )
    end_offset = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_df = (
        LookupTable(plan_df, "block-plan")
        .join(rows, ["key", "block"], "draw")
        .withColumn(
            "progress", (col("start") + end_offset - col("n_tokens") / 2) / col("quota")
        )
        .filter((col("progress") < 1) & (col("n_tokens") > 0))
    )
    original_cols = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in added_cols
    )
    return sampled_df.select(*original_cols, *added_cols)


def _salt_duplicate_rows(rows: DataFrame, block_docs: int) -> DataFrame:
    """Salt the `draw` hash of rows that occur more than `block_docs` times, making each unique.

    Duplicates are numbered from 0 using chunks of their input partitions. The number assigned to
    each depends on row order, but the resulting set of `draw` values does not.
    """
    keys = ["key", "draw"]
    salt_by = spark_partition_id()
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > block_docs)
    hot_keys = LookupTable(hot_keys.select(*keys), "repeats")
    if not hot_keys.size:
        return rows
    counter_cols = {"serial": monotonically_increasing_id(), "one": lit(1)}
    duplicates_df = materialize(
        hot_keys.join(rows, keys, salt_by).withColumns(counter_cols), "copies"
    )
    duplicates_df = with_exclusive_prefix_sum(
        duplicates_df, "copy", "one", keys, shiftright("serial", 14), ["serial"]
    )
    duplicates_df = duplicates_df.withColumn("draw", xxhash64("draw", "copy")).select(
        *rows.columns
    )
    return hot_keys.join(rows, keys, salt_by, "anti").unionByName(duplicates_df)


def _plan_block_reads(
    blocks_df: DataFrame, mixture: Mixture, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per block read, with its `start` offset in the source's token stream."""
    weight = mixture.weight(col("total"))
    num_epochs = least(ceil(col("quota") / col("total")), lit(max_epochs)).cast("int")
    reads_df = (
        blocks_df.withColumns(
            {"weight": weight, "quota": F.round(weight * mixture.budget)}
        )
        .filter(col("quota") > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("turn", xxhash64(lit(seed), "key", "epoch", "block"))
    )
    chunk = shiftright("turn", 50)
    order = ["turn", "block"]
    offsets_df = with_exclusive_prefix_sum(
        reads_df, "before", "block_tokens", ["key", "epoch"], chunk, order
    )
    start = (col("epoch") * col("total") + col("before")).alias("start")
    return offsets_df.select("key", "block", "epoch", "weight", "quota", start).filter(
        "start < quota"
    )
