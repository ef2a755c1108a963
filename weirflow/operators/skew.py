"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from weirflow.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if its share of rows exceeds 1 / shuffle partitions or this cap, whichever is lower.
_MAX_HOT_SHARE = 0.05

_SUMMARIES_PER_CORE = 4
_SALTS_PER_PARTITION = 4

# Spark's sketch reports up to 100,000 values, which covers the hot keys of this many partitions.
_WIDEST = 50_000


def find_frequent_values(df: DataFrame, column: Column, min_share: float) -> dict:
    """Return the frequent values of `column`, each mapped to its estimated share of rows.

    Includes every value with a share of at least `min_share`, and none with less than half of that.
    Uses a single pass with a fixed number of counters (Misra and Gries, 1982). Shares are never
    underestimated, and are overestimated by less than a third of `min_share`.
    """
    num_sketches = _SUMMARIES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    max_items = math.ceil(2 / min_share)
    num_counters = math.ceil(8 / min_share)
    top_items, row_count = (
        df.select(column.alias("value"))
        .coalesce(num_sketches)
        .agg(F.expr(f"approx_top_k(value, {max_items}, {num_counters})"), F.count("*"))
        .first()
    )
    return {
        item: count / row_count
        for item, count in top_items
        if count >= math.floor(min_share * row_count)
    }


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, used to salt joins. They affect performance but never the result.

    `salts` maps each hot key's hash to its number of salt buckets. That number is proportional to
    the key's share of rows, so there are only a few buckets per shuffle partition in total.
    """

    salts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, *keys: Column | str) -> "HotKeys":
        """Scan the key columns for hot keys. Pass the base table to avoid recomputing a shuffle."""
        num_partitions = min(get_shuffle_partitions(df.sparkSession), _WIDEST)
        shares = find_frequent_values(
            df, xxhash64(*keys), min(1 / num_partitions, _MAX_HOT_SHARE)
        )
        total_salts = _SALTS_PER_PARTITION * num_partitions
        return cls(
            {
                key_hash: math.ceil(share * total_salts)
                for key_hash, share in shares.items()
            }
        )

    def contain(self, *keys: Column | str) -> Column:
        return xxhash64(*keys).isin(list(self.salts))

    def spread(
        self, facts: DataFrame, keys: Sequence[str], by: Column | str
    ) -> DataFrame:
        """Salt the rows of hot keys. The salt is a hash, so it is deterministic across task retries."""
        return facts.withColumn(SALT_COLUMN, pmod(F.hash(by), self._salts_of(keys)))

    def replicate(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot key's rows once per salt value. Other rows are not replicated."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts_of(keys) - 1))
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left or anti join, salting the fact rows of hot keys by `salt_by`."""
        if not self.salts:
            return facts.join(lookup, list(keys), how)
        salted = self.spread(facts, keys, salt_by)
        return salted.join(
            self.replicate(lookup, keys), [*keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def _salts_of(self, keys: Sequence[str]) -> Column:
        if not self.salts:
            return lit(1)
        salt_counts = create_map(
            *(lit(number) for entry in self.salts.items() for number in entry)
        )
        # Keep this non-nullable, or the optimizer adds a null filter that evaluates it again.
        return coalesce(when(self.contain(*keys), salt_counts[xxhash64(*keys)]), lit(1))


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, however small either side appears.

    Broadcast data is first collected on the driver. Spark limits the size of each broadcast, but
    a loop would create a new one for every join in every iteration.
    """
    return df.hint("merge")


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join materialized `facts` to `lookup`, detecting hot keys and salting by `salt_by`."""
    return HotKeys.of(facts, key).join(facts, lookup, [key], salt_by)


def duplicate_salt() -> Column:
    """Return an expression to salt rows by before deduplication.

    It includes the partition ID because `hash` alone would give all duplicates the same salt.
    """
    return struct("hash", spark_partition_id())


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Join per-group aggregates onto materialized rows. A window would use one task per group."""
    aggregated = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(rows, aggregated, key, salt_by).select(
        *rows.columns, *aggregates
    )


def join_periods(
    facts: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a table with a few values per day or hour, without shuffling the facts.

    The table's size depends on the date range, not the data volume: 8,784 rows for a year of hours,
    and under 1.2 million for 1970 to 2100. It is therefore safe to broadcast, and a busy hour
    causes no skew.
    """
    return facts.join(broadcast(periods), list(keys))
