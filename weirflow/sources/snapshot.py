"""A point-in-time snapshot of every pipeline stage, stored as a directory of Parquet tables.

* ``chain_transactions``, ``chain_blocks``: the serving tables. They are append-only and may contain
  duplicates, but rows with the same hash are identical.
* ``topic_records``: the messages of all topics, with their positions and arrival times.
* ``transaction_export_lines``, ``block_export_lines``: the export directories, one row per line.
* ``dead_letter_repairs``: unvalidated corrections submitted for topic records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirflow.schemas import (
    BLOCKS,
    LINE_SCHEMA,
    RECORD_SCHEMA,
    REPAIR_SCHEMA,
    TRANSACTIONS,
    Dataset,
)
from weirflow.scratch import scratch_folder
from weirflow.sources import exports, files
from weirflow.sources.topics import MAX_BATCH_BYTES, FolderBroker

LINES_PER_FILE = 250_000

_LINE_TABLES = {
    TRANSACTIONS.name: "transaction_export_lines",
    BLOCKS.name: "block_export_lines",
}


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def table(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.schema(dataset.schema).parquet(
            self._path(f"chain_{dataset.name}")
        )

    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS)

    def blocks(self) -> DataFrame:
        return self.table(BLOCKS)

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read a serving table as a stream of appended rows."""
        path = files.to_stream_path(self.spark, self._path(f"chain_{dataset.name}"))
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.schema(dataset.schema).parquet(path)

    def records(self) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            self._path("topic_records")
        )

    def repairs(self) -> DataFrame:
        return self.spark.read.schema(REPAIR_SCHEMA).parquet(
            self._path("dead_letter_repairs")
        )

    def broker(self) -> FolderBroker:
        """Return a broker for reading or subscribing to the snapshot's topics."""
        return FolderBroker(self.spark, self._path("topic_records"))

    def export_lines(self, dataset: Dataset) -> DataFrame:
        """Return (file_name, line_no, line) for a dataset's *.csv files, ignoring *.tmp etc."""
        lines = self.spark.read.schema(LINE_SCHEMA).parquet(
            self._path(_LINE_TABLES[dataset.name])
        )
        return lines.filter(col("file_name").endswith(exports.SUFFIX))

    def unpack_export(
        self, dataset: Dataset, lines_per_file: int = LINES_PER_FILE
    ) -> str:
        """Write a dataset's export lines as CSV files on shared storage and return the directory."""
        export_dir = scratch_folder(self.spark, f"{dataset.name}-export")
        return exports.write_lines(
            self.export_lines(dataset), export_dir, lines_per_file
        )
