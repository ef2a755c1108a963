"""Running aggregates, trailing windows and row numbers for groups that may not fit in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from weirflow.scratch import materialize

CHUNK_BITS = 13


def integer_chunk(column: str) -> Column:
    """Return a chunk ID that splits distinct integers into ordered chunks of at most 8,192 rows."""
    return shiftright(column, CHUNK_BITS)


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str | list[str],
    chunks: Sequence[Column],
    pick: Callable[[str], Column] = F.max,
    **values: Column,
) -> DataFrame:
    """Add a column for each of `values` with its maximum or minimum over the key's preceding rows.

    `order` is either a single integer column, in which case tied rows are excluded from each
    other's frame, or a list of columns with no ties. Taking the maximum of a struct that starts
    with the ordering columns returns the previous row, like `lag`.

    A plain window would sort all rows of a key in one task. Instead, `chunks` split each key into
    chunks that are sorted in parallel. They must be listed from coarse to fine and be jointly
    non-decreasing along `order`. Only one summary row per chunk is propagated to later chunks. For
    a key that is known to be small, set all chunks to null to skip the propagation.
    """
    combine = {F.max: greatest, F.min: least}[pick]

    def prefix_scan(
        df: DataFrame, levels: list[str], order_by: Column | str | list[str]
    ) -> DataFrame:
        chunk_window = Window.partitionBy(*keys, *levels).orderBy(order_by)
        frame_between = (
            chunk_window.rowsBetween
            if isinstance(order_by, list)
            else chunk_window.rangeBetween
        )
        preceding_window = frame_between(Window.unboundedPreceding, -1)
        within_chunk = df.withColumns(
            {name: pick(name).over(preceding_window) for name in values}
        )
        if not levels:
            return within_chunk
        summaries = (
            df.filter(col(levels[0]).isNotNull())
            .groupBy(*keys, *levels)
            .agg(*(pick(name).alias(name) for name in values))
        )
        chunk_prefixes = prefix_scan(summaries, levels[:-1], levels[-1:])
        chunk_prefixes = chunk_prefixes.select(
            *keys, *levels, struct(*values).alias("_carried")
        )
        return (
            within_chunk.join(chunk_prefixes, [*keys, *levels], "left")
            .withColumns({name: combine(name, f"_carried.{name}") for name in values})
            .drop("_carried")
        )

    chunk_columns = {f"_chunk{depth}": chunk for depth, chunk in enumerate(chunks)}
    scanned = prefix_scan(
        rows.withColumns({**values, **chunk_columns}), list(chunk_columns), order
    )
    return scanned.select(*rows.columns, *values)


def with_trailing_values(
    df: DataFrame,
    output_column: str,
    value_column: str,
    position_column: str,
    span: int,
) -> DataFrame:
    """Add `output_column` with an array of the values at the `span` positions preceding each row.

    `position_column` must hold distinct integers. Positions are split into chunks, and the last
    `span` positions of each chunk are replicated to the next, so every window is complete without
    a global sort.
    """
    if not 0 < span <= 1 << CHUNK_BITS:
        raise ValueError(f"span must be between 1 and {1 << CHUNK_BITS}")
    chunk_id = integer_chunk(position_column)
    is_near_end = (
        pmod(position_column, lit(1 << CHUNK_BITS)) >= (1 << CHUNK_BITS) - span
    )
    window = (
        Window.partitionBy("_chunk").orderBy(position_column).rangeBetween(-span, -1)
    )
    return (
        df.withColumn(
            "_chunk", explode(sequence(chunk_id, chunk_id + is_near_end.cast("long")))
        )
        .withColumn(output_column, collect_list(value_column).over(window))
        .filter(col("_chunk") == chunk_id)
        .drop("_chunk")
    )


def with_row_number(
    df: DataFrame, output_column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `output_column` with a zero-based row number per key. `order` must have no ties.

    Keys must be non-null and may have any number of rows. Rows are range-partitioned, sorted in
    parallel and materialized, so only the per-partition row counts go through a window.
    """
    sorted_df = df.orderBy(*keys, *order).withColumn(
        "_serial", monotonically_increasing_id()
    )
    materialized = materialize(
        sorted_df.withColumn("_range", spark_partition_id()), "numbered"
    )
    partition_stats = materialized.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offset = (cumulative_count - col("_rows") - col("_first")).alias("_shift")
    offsets = materialize(partition_stats.select(*keys, "_range", offset), "ranges")
    row_number = (col("_serial") + col("_shift")).alias(output_column)
    return materialized.join(offsets, [*keys, "_range"]).select(*df.columns, row_number)
