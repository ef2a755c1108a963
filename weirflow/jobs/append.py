"""Bulk-load an export directly into its serving table, bypassing the topic."""

from pyspark.sql import SparkSession

from weirflow.functions.rows import is_valid
from weirflow.schemas import Dataset
from weirflow.sources.databases import Database
from weirflow.sources.exports import read_export


def append_export(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    database: Database,
    header: bool = False,
) -> None:
    """Append an export's valid rows, including duplicates, without modifying existing rows."""
    database.append(
        read_export(spark, path, dataset, header).filter(is_valid(dataset)), dataset
    )
