"""Deduplication operators.

Each operator deduplicates within a task before shuffling, so even a row delivered a billion
times is shuffled only a few times per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from weirflow.functions.rows import flatten, pack_hash
from weirflow.operators.nearby import drop_duplicates_within_batch


def deduplicate_by_key(
    df: DataFrame, *columns: Column | str, key: Sequence[str] = ("hash",)
) -> DataFrame:
    """Select the given columns and return exactly one row per key.

    In batch mode, duplicates are merged by taking the maximum of each column. In streaming mode,
    the first row is emitted and its key stays in state indefinitely, so duplicates are dropped
    however late they arrive. Only the selected columns and the key are shuffled, so pass derived
    columns rather than raw call data.
    """
    output_columns = df.select(*columns).columns
    packed_keys = {
        name: pack_hash(name).alias(f"_{name}")
        for name in key
        if name not in output_columns
    }
    dedup_keys = [f"_{name}" if name in packed_keys else name for name in key]
    projected = df.select(*columns, *packed_keys.values())
    if df.isStreaming:
        return (
            drop_duplicates_within_batch(projected, dedup_keys)
            .dropDuplicates(dedup_keys)
            .select(*output_columns)
        )
    return coalesce_duplicates(projected, dedup_keys).select(*output_columns)


def deduplicate_for_reuse(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, for a result read by several branches of one query.

    Spark would otherwise prune different columns for each branch and repeat the scan and shuffle.
    It cannot prune columns below a generator, so the branches share one scan and one shuffle.
    """
    return deduplicate_by_key(df, *columns).select(flatten(struct("*")))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as determined by the `order` columns."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*").select(*df.columns)


def coalesce_duplicates(df: DataFrame, keys: Sequence[str] = ("hash",)) -> DataFrame:
    """Merge duplicates into one row per key, taking the maximum non-null value of each column.

    Use this for duplicates that differ only in missing fields and have no arrival order.
    """
    max_exprs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys).agg(*max_exprs).select(*df.columns)
        if max_exprs
        else df.distinct()
    )
