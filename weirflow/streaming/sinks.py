"""Streaming sinks that maintain append-only, aggregate and latest-version materialized views.

Each view has its own directory containing ``table`` and ``checkpoint``. Restarting with the same
directory resumes the view, and replaying a micro-batch after a crash is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.copies import get_latest_records
from weirflow.sources.tables import KeyedTable, Table
from weirflow.streaming import runner


@dataclass(frozen=True)
class LiveView:
    """Appends each row from `stream` exactly once. The `present` transform is applied on read."""

    stream: DataFrame
    present: Callable[[DataFrame], DataFrame] | None = field(default=None, kw_only=True)

    _output_mode = "append"

    def start(
        self, view_dir: str, interval: str | None = runner.DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start materializing the view in `view_dir`, resuming from its checkpoint if one exists."""
        table = self._table(f"{view_dir}/table")

        def write_batch(batch_df: DataFrame, label: str) -> None:
            table.write(self._changes(batch_df), label)

        return runner.start(
            self.stream,
            write_batch,
            f"{view_dir}/checkpoint",
            interval,
            self._output_mode,
        )

    def read(self, view_dir: str) -> DataFrame:
        """Read the view as of its last committed micro-batch, even from another application."""
        df = self._table(f"{view_dir}/table").read()
        return self.present(df) if self.present else df

    def catch_up(self, view_dir: str) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and read the view."""
        runner.supervise([self.start(view_dir, runner.UNTIL_CAUGHT_UP)])
        return self.read(view_dir)

    def _table(self, path: str) -> Table:
        return Table(self.stream.sparkSession, path, self.stream.schema)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class AggregateView(LiveView):
    """Maintains the current aggregate per group. Each micro-batch upserts only changed groups."""

    keys: Sequence[str]

    _output_mode = "update"

    def _table(self, path: str) -> Table:
        return KeyedTable(self.stream.sparkSession, path, self.keys, self.stream.schema)


@dataclass(frozen=True)
class LatestView(LiveView):
    """Maintains the row with the highest `version` per key, regardless of arrival order."""

    keys: Sequence[str]
    version: Sequence[str]

    def _table(self, path: str) -> Table:
        spark = self.stream.sparkSession
        schema = self.stream.schema
        return KeyedTable(spark, path, self.keys, schema, self.version)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_records(batch_df, self.keys, self.version)
