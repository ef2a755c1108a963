"""DataFrame transformations shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    transform,
)

from weirflow.functions.rows import flatten
from weirflow.operators.skew import HotKeys
from weirflow.scratch import ScratchTable

WORD = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 8 << 20


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark re-evaluates subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.drop(*field_names).select("*", flatten(struct_col))


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the key as a string, modulo `num_folds`."""
    key = col(key) if isinstance(key, str) else key
    return crc32(key.cast("string").cast("binary")) % num_folds


class LookupTable:
    """A materialized lookup table with a flat schema, whose size determines the join strategy."""

    def __init__(self, rows: DataFrame, label: str):
        row_bytes = lit(16 * len(rows.columns))
        for name, dtype in rows.dtypes:
            if dtype in ("string", "binary"):
                row_bytes += coalesce(octet_length(name), lit(0))
        table = ScratchTable(rows, label, size=F.sum(row_bytes))
        self.rows = table.rows
        self.size = table.measured["size"] or 0

    def join(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Broadcast join up to `BROADCAST_BYTES`; otherwise shuffle, salting hot keys by `salt_by`."""
        if self.size <= BROADCAST_BYTES:
            return fact_df.join(broadcast(self.rows), list(keys), how)
        return HotKeys.of(fact_df, *keys).join(fact_df, self.rows, keys, salt_by, how)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows that share the same key.

    `chunk` must be non-decreasing in `order`. Chunks are summed in parallel, so the per-key window
    processes only one row per chunk. Keys and chunks must not be null.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value)

    chunked_df = rows.withColumn("_chunk", chunk)
    chunk_keys = [*keys, "_chunk"]
    totals_df = chunked_df.groupBy(*chunk_keys).agg(F.sum(value).alias(value))
    offsets_df = totals_df.select(
        *chunk_keys, sum_preceding(keys, ["_chunk"]).alias("_carried")
    )
    prefix_sum = col("_carried") + sum_preceding(chunk_keys, order)
    return chunked_df.join(offsets_df, chunk_keys).select(
        *rows.columns, prefix_sum.alias(name)
    )
