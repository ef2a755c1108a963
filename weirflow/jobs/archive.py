"""Rewrite the append-only transaction table as a deduplicated archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, xxhash64

from weirflow.functions.amounts import total
from weirflow.functions.clock import utc_date
from weirflow.operators.copies import coalesce_duplicates
from weirflow.operators.skew import HotKeys, join_periods
from weirflow.scratch import materialize
from weirflow.sources import files
from weirflow.sources.databases import sql_name
from weirflow.sources.tables import DatePartitionedTable

ROWS_PER_FILE = 500_000


def archive_transactions(transactions: DataFrame, path: str) -> DatePartitionedTable:
    """Write deduplicated transactions by UTC date, overwriting only the affected partitions.

    Rows with the same hash are merged to fill in nulls. Full rows are shuffled once, directly to
    the task that writes their file. The SQL view ``sql_name(path)`` exposes the current version
    of each date partition.
    """
    hot_keys = HotKeys.of(transactions, "hash")
    if hot_keys.salts:
        deduplicated_hot_df = coalesce_duplicates(
            transactions.filter(hot_keys.contain("hash"))
        )
        transactions = transactions.filter(~hot_keys.contain("hash")).union(
            deduplicated_hot_df
        )
    dated_df = _with_block_date(transactions)
    file_counts_df = dated_df.groupBy("block_date").agg(
        ceil(count("*") / ROWS_PER_FILE).alias("files")
    )
    repartitioned_df = (
        join_periods(dated_df, file_counts_df, ["block_date"])
        .select(*dated_df.columns, pmod(xxhash64("hash"), "files").alias("file"))
        .repartition("block_date", "file")
    )
    archive = DatePartitionedTable(transactions.sparkSession, path, dated_df.schema)
    archive.write(
        coalesce_duplicates(repartitioned_df, ["block_date", "file", "hash"]).drop(
            "file"
        )
    )
    _publish_view(archive)
    return archive


def _with_block_date(transactions: DataFrame) -> DataFrame:
    """Add `block_date`, using the latest date in the rare case that a hash has several."""
    row_date = utc_date("block_timestamp")
    date_ranges_df = transactions.groupBy("hash").agg(
        F.min(row_date).alias("first"), F.max(row_date).alias("last")
    )
    conflicts_df = materialize(
        date_ranges_df.filter("first < last").select("hash", "last"), "moved"
    )
    block_date = coalesce("last", row_date).alias("block_date")
    return transactions.join(conflicts_df, "hash", "left").select(
        *transactions.columns, block_date
    )


def _publish_view(archive: DatePartitionedTable) -> None:
    partitions = [
        folder.rpartition("/commit=")[2] for folder in archive.current_folders()
    ]
    if partitions:
        archive.spark.sql(
            f"CREATE OR REPLACE VIEW `{sql_name(archive.path)}` AS SELECT * EXCEPT (commit)"
            f" FROM parquet.`{files.ensure_exists(archive.spark, archive.path).replace('`', '``')}`"
            f" WHERE concat(commit, '/block_date=', block_date) IN ({', '.join(map(repr, partitions))})"
        )


def build_archive_report(
    transactions: DataFrame, archive: DatePartitionedTable
) -> DataFrame:
    """Report archive statistics and duplicates removed for each date in `transactions`."""
    input_counts_df = transactions.groupBy(
        utc_date("block_timestamp").alias("block_date")
    ).count()
    archive_stats_df = (
        archive.read()
        .groupBy("block_date")
        .agg(
            count("*").alias("tx_count"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            total("value").alias("value_wei"),
        )
    )
    removed_rows = (col("count") - col("tx_count")).alias("removed_rows")
    return archive_stats_df.join(input_counts_df, "block_date").select(
        "block_date", "tx_count", removed_rows, "first_block", "last_block", "value_wei"
    )
