"""A materialized daily cost table that is refreshed incrementally from the transaction topic."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    inline,
    lit,
    struct,
)

from weirflow.analytics.dashboards import (
    COST_DASHBOARD,
    COST_TOTAL_COLUMNS,
    cost_averages,
    cost_totals,
)
from weirflow.functions.rows import pack_hash
from weirflow.jobs.merge import get_latest_versions, filter_by_keys
from weirflow.operators.copies import coalesce_duplicates, get_latest_records
from weirflow.schemas import ARRIVAL_ORDER, TRANSACTIONS
from weirflow.scratch import ScratchTable
from weirflow.sources.tables import KeyedTable, Table
from weirflow.sources.topics import Broker
from weirflow.streaming import runner

_HISTORY = "history"
_VERSION_TYPE = (
    "struct<broker_time: timestamp, partition_id: long, record_offset: long>"
)


class DailyCostTable:
    """Daily sums and counts stored at `path`. A new table is seeded from `history`.

    An update has two atomic steps: additions and retractions are written to a journal, then each
    journal commit is applied to the daily totals exactly once. If a run fails between the steps,
    the next run completes it. Reruns are idempotent.
    """

    def __init__(self, history: DataFrame, path: str):
        spark, self._path = history.sparkSession, path
        entries_df = _to_journal_entries(
            coalesce_duplicates(history), version=lit(None)
        )
        daily_df = cost_totals(entries_df).withColumn("added", col("tx_count"))
        self._journal = Table(spark, f"{path}/journal", entries_df.schema)
        self._days = KeyedTable(
            spark, f"{path}/days", ["bucket_start"], daily_df.schema
        )
        if not self._journal.has_commit(_HISTORY):
            self._journal.write(entries_df, _HISTORY)
        self._add_up()

    def follow(
        self, broker: Broker, interval: str | None = runner.UNTIL_CAUGHT_UP
    ) -> None:
        """Refresh the table from records that arrived since the last checkpoint."""
        stream_df = broker.subscribe(TRANSACTIONS.topic)
        checkpoint = f"{self._path}/checkpoint"
        query = runner.start(
            stream_df, lambda batch_df, _: self.refresh(batch_df), checkpoint, interval
        )
        runner.supervise([query])

    def refresh(self, records: DataFrame) -> None:
        """Apply the latest version of each hash not in the history, retracting older versions."""
        latest_df = get_latest_versions(records, TRANSACTIONS, COST_DASHBOARD.inputs)
        entries_df = _to_journal_entries(latest_df, struct(*ARRIVAL_ORDER))
        staging = ScratchTable(entries_df, "versions")
        existing_df = filter_by_keys(self._journal.read(), staging.rows.select("key"))
        retractions_df = get_latest_records(
            existing_df, ["key"], ["version"]
        ).withColumn("sign", lit(-1))
        previous_df = retractions_df.select("key", struct("*").alias("old"))
        # Historical rows have a null version, so they are never superseded.
        is_new_version = col("old").isNull() | (col("version") > col("old.version"))
        entry_and_retraction = inline(
            array_compact(array(struct(*entries_df.columns), "old"))
        )
        self._journal.write(
            staging.rows.join(previous_df, "key", "left")
            .filter(is_new_version)
            .select(entry_and_retraction)
        )
        staging.discard()
        self._add_up()

    def read(self) -> DataFrame:
        """Return the cost dashboard, with `refreshed` marking days updated since seeding."""
        daily_df = self._days.read().filter(col("tx_count") > 0)
        refreshed = (col("added") > 0).alias("refreshed")
        return daily_df.select("bucket_start", *cost_averages(), refreshed)

    def _add_up(self) -> None:
        pending_commits = takewhile(
            lambda name: not self._days.has_commit(name), self._journal.commits()
        )
        for commit in reversed(list(pending_commits)):
            self._days.write(self._days_with(commit), label=commit)

    def _days_with(self, commit: str) -> DataFrame:
        """Return updated totals for only the days affected by a journal commit."""
        entries_df = self._journal.read_commits([commit])
        combined_df = self._days.read()
        added_count = col("tx_count") * int(not commit.endswith(_HISTORY))
        for sign in (1, -1):
            totals_df = cost_totals(entries_df.filter(col("sign") == sign))
            delta_df = totals_df.withColumns(
                {name: col(name) * sign for name in COST_TOTAL_COLUMNS}
            )
            delta_df = delta_df.withColumns(
                {"added": added_count, "changed": lit(True)}
            )
            combined_df = combined_df.unionByName(delta_df, allowMissingColumns=True)
        sums = (F.sum(name).alias(name) for name in (*COST_TOTAL_COLUMNS, "added"))
        daily_df = combined_df.groupBy("bucket_start").agg(
            *sums, bool_or("changed").alias("changed")
        )
        return daily_df.filter("changed").drop("changed")


def _to_journal_entries(transactions: DataFrame, version: Column) -> DataFrame:
    return transactions.select(
        pack_hash("hash").alias("key"),
        *COST_DASHBOARD.columns,
        version.cast(_VERSION_TYPE).alias("version"),
        lit(1).alias("sign"),
    )
