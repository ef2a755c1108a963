"""Remove orphaned blocks and their transactions from the stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, explode, lit, when

from weirflow.analytics.chain import resolve_main_chain
from weirflow.functions.amounts import total
from weirflow.functions.clock import utc_date
from weirflow.functions.transactions import fee
from weirflow.jobs.merge import filter_by_keys
from weirflow.operators.copies import coalesce_duplicates
from weirflow.scratch import ScratchTable
from weirflow.session import default_settings
from weirflow.sources import files
from weirflow.sources.tables import BROADCAST_KEYS, Table

# Tasks fall back to sorting at this many open files. Two `fate` partitions stay below the limit.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class PrunableTable(Table):
    """A table keyed by hash and initialised from `history`.

    Each delete is a single commit with two partitions: ``fate=removed`` holds the deleted rows and
    ``fate=kept`` holds the new snapshot. A crash therefore cannot lose or duplicate rows.
    """

    partitioned_by = ("fate",)

    def __init__(self, history: DataFrame, path: str):
        super().__init__(history.sparkSession, path, history.schema)
        if not self.has_commit():
            self._divide(coalesce_duplicates(history), lit("kept"))

    def kept(self) -> DataFrame:
        return self._with_fate("kept", next(self.commits()))

    def removed(self) -> DataFrame:
        return self._with_fate("removed")

    def remove(self, df: DataFrame, key: str = "hash") -> None:
        """Move the full rows that match `df` on `key` to the removed partition, in one pass."""
        snapshot = self.kept()
        keys = ScratchTable(df.select(key).distinct(), "removed", count=count("*"))
        # This check scans one column and, for a small key set, stops at the first match.
        if not filter_by_keys(snapshot.select(key), keys.rows).take(1):
            return
        can_broadcast = keys.measured["count"] <= BROADCAST_KEYS
        delete_keys = (broadcast(keys.rows) if can_broadcast else keys.rows).toDF(
            "_mark"
        )
        statuses = (
            when(col("_mark").isNull(), lit(["kept"]))
            # A row with a null hash has no primary key to delete by, so it is copied, not moved.
            .when(col("hash").isNull(), lit(["kept", "removed"])).otherwise(
                lit(["removed"])
            )
        )
        self._divide(
            snapshot.join(delete_keys, snapshot[key] == delete_keys["_mark"], "left"),
            explode(statuses),
        )

    def _divide(self, df: DataFrame, status: Column) -> None:
        with default_settings(self.spark, _UNSORTED_WRITES):
            self.write(df.select(*self.schema.names, status.alias("fate")))

    def _with_fate(self, status: str, commit: str = "*") -> DataFrame:
        paths = files.glob_descending(
            self.spark, f"{self.path}/commit={commit}/fate={status}"
        )
        names = [path.rpartition("/commit=")[2] for path in paths]
        return self.read_commits(names).select(*self.schema.names)


class StoredChain:
    """Block and transaction tables under `base_dir`, seeded with the deduplicated input if new."""

    def __init__(self, blocks: DataFrame, transactions: DataFrame, base_dir: str):
        self.blocks = PrunableTable(blocks, f"{base_dir}/blocks")
        self.transactions = PrunableTable(transactions, f"{base_dir}/transactions")

    def roll_back(self) -> None:
        """Remove blocks that are not on their tree's main chain, along with their transactions.

        Transactions whose block was never stored are kept. This operation is idempotent.
        """
        self.blocks.remove(resolve_main_chain(self.blocks.kept()).filter("NOT on_main"))
        removed_hashes = self.blocks.removed().select(col("hash").alias("block_hash"))
        self.transactions.remove(removed_hashes, "block_hash")

    def report(self) -> DataFrame:
        """Return daily block counts, transaction counts and fees for kept and removed rows."""

        def read_with_status(
            table: PrunableTable, time_column: str, value_column: Column
        ) -> DataFrame:
            columns = [utc_date(time_column).alias("block_date"), value_column]
            kept_df = table.kept().select(lit("kept").alias("fate"), *columns)
            return kept_df.union(table.removed().select(lit("removed"), *columns))

        def agg_by_status(
            name: str, agg_fn: Callable[[Column], Column]
        ) -> list[Column]:
            return [
                agg_fn(col("fate") == s).alias(f"{s}_{name}")
                for s in ("kept", "removed")
            ]

        blocks = read_with_status(self.blocks, "timestamp", col("number"))
        fees = read_with_status(
            self.transactions, "block_timestamp", fee().alias("fee")
        )
        return (
            blocks.unionByName(fees, allowMissingColumns=True)
            .groupBy("block_date")
            .agg(
                *agg_by_status(
                    "blocks", lambda cond: count_if(cond & col("number").isNotNull())
                ),
                *agg_by_status(
                    "tx", lambda cond: count_if(cond & col("number").isNull())
                ),
                *agg_by_status("fee_wei", lambda cond: total(when(cond, col("fee")))),
            )
        )
