"""Validate export lines and split them into typed rows and quarantined lines."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from weirflow.functions.rows import is_valid, missing_columns
from weirflow.schemas import Dataset
from weirflow.sources import exports
from weirflow.sources.tables import Table


def get_rejected_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw lines that lack a required column, with the missing column names."""
    parsed = exports.parse_lines(
        lines.filter(~exports.is_blank()), dataset, optional=[]
    )
    return parsed.filter(~is_valid(dataset)).select(
        lit(dataset.name).alias("dataset"),
        "file_name",
        "line",
        missing_columns(dataset).alias("missing_columns"),
        col("hash").eqNullSafe("hash").alias("is_header"),
    )


def validate_exports(
    loads: Sequence[tuple[Dataset, DataFrame]], output_dir: str
) -> Table:
    """Append valid rows to ``output_dir/<dataset>`` and rejects to ``output_dir/quarantine``.

    Each load pairs a dataset with its (file_name, line) rows. Returns the quarantine table.
    """
    for dataset, lines in loads:
        valid_rows = exports.parse_lines(lines, dataset).filter(is_valid(dataset))
        table = Table(lines.sparkSession, f"{output_dir}/{dataset.name}")
        table.write(valid_rows.select(*dataset.columns))
    rejected = reduce(
        DataFrame.unionByName, (get_rejected_lines(lines, d) for d, lines in loads)
    )
    quarantine = Table(
        rejected.sparkSession, f"{output_dir}/quarantine", rejected.schema
    )
    quarantine.write(rejected)
    return quarantine
