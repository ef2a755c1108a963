"""Queries that read and validate the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics.feed_audits import file_manifest
from weirflow.jobs.quarantine import validate_exports
from weirflow.plans import sql_parts as sql
from weirflow.schemas import BLOCKS, DATASETS, TRANSACTIONS
from weirflow.scratch import scratch_folder
from weirflow.sources.exports import read_export
from weirflow.sources.snapshot import Snapshot


def csv_scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each transaction export line into an unvalidated, typed row with exact wei amounts."""
    return read_export(
        spark, Snapshot(spark, folder).unpack_export(TRANSACTIONS), TRANSACTIONS
    )


CSV_SCAN_TRANSACTIONS_SQL = f"""
SELECT {sql.TRANSACTION_COLUMNS} FROM {sql.parsed_lines(TRANSACTIONS)}"""


def csv_scan_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each block export line into an unvalidated, typed row with exact difficulty values."""
    return read_export(spark, Snapshot(spark, folder).unpack_export(BLOCKS), BLOCKS)


CSV_SCAN_BLOCKS_SQL = f"SELECT {sql.BLOCK_COLUMNS} FROM {sql.parsed_lines(BLOCKS)}"


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write both exports' valid rows and return quarantined lines with their missing columns."""
    lines = [
        (dataset, Snapshot(spark, folder).export_lines(dataset)) for dataset in DATASETS
    ]
    return validate_exports(lines, scratch_folder(spark, "screened")).read()


EXPORT_QUARANTINE_SQL = " UNION ALL ".join(
    f"""
SELECT '{dataset.name}' AS dataset, file_name, line,
    {sql.missing_columns(dataset)} AS missing_columns, hash IS NOT DISTINCT FROM 'hash' AS is_header
FROM {sql.parsed_lines(dataset)} WHERE NOT ({sql.is_valid(dataset)})"""
    for dataset in DATASETS
)


def export_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each export file's row counts, block range and overlap with other files."""
    snapshot = Snapshot(spark, folder)
    transactions, blocks = (
        file_manifest(snapshot.export_lines(d), d) for d in DATASETS
    )
    return transactions.unionByName(blocks)


EXPORT_FILE_MANIFEST_SQL = " UNION ALL ".join(f"""(
WITH parsed AS (SELECT *, {sql.is_valid(dataset)} AS ok FROM {sql.parsed_lines(dataset)}),
shared AS (SELECT hash FROM parsed WHERE ok GROUP BY hash HAVING count(DISTINCT file_name) > 1)
SELECT '{dataset.name}' AS dataset, file_name,
    count(*) FILTER (ok) AS valid_rows, count(*) FILTER (NOT ok) AS rejected_rows,
    min({dataset.height_column}) FILTER (ok) AS first_block,
    max({dataset.height_column}) FILTER (ok) AS last_block,
    count(DISTINCT hash) FILTER (ok) AS distinct_hashes,
    count(DISTINCT hash) FILTER (ok AND hash IN (FROM shared)) AS shared_hashes
FROM (SELECT DISTINCT file_name FROM {sql.export_lines(dataset)}) LEFT JOIN parsed USING (file_name)
GROUP BY file_name)""" for dataset in DATASETS)
