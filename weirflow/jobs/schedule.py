"""Stage an export as numbered increments so that a replay can pause mid-file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from weirflow.functions.rows import is_valid
from weirflow.jobs.quarantine import get_rejected_lines
from weirflow.operators.ordered import with_row_number
from weirflow.schemas import Dataset
from weirflow.sources.exports import parse_lines
from weirflow.sources.records import encode
from weirflow.sources.topics import Broker

ROWS_PER_INCREMENT, PAUSE_SECONDS = 50, 5


def stage_increments(
    lines: DataFrame,
    dataset: Dataset,
    staging_dir: str,
    rows_per_increment: int = ROWS_PER_INCREMENT,
    pause_seconds: int = PAUSE_SECONDS,
) -> DataFrame:
    """Write the valid (file_name, line_no, line) rows as records and return the written rows.

    Records are ordered by file and line, and each batch of `rows_per_increment` shares an
    `increment_no`. Increments are scheduled `pause_seconds` apart. Records are written to
    ``staging_dir/<dataset>/records``, which must not exist yet, and rejected lines to
    ``staging_dir/<dataset>/rejects``.
    """
    if rows_per_increment < 1:
        raise ValueError("an increment must have room for at least one row")
    order_by = ["file_name", "line_no"]
    height = col(dataset.height_column).alias("height")
    records = encode(
        parse_lines(lines, dataset).filter(is_valid(dataset)),
        dataset,
        *order_by,
        height,
    )
    staged = (
        with_row_number(records, "position", [], order_by)
        .withColumn("dataset", lit(dataset.name))
        .withColumn("increment_no", expr(f"position div {rows_per_increment}"))
        .withColumn("due_seconds", col("increment_no") * pause_seconds)
    )
    staged.write.parquet(path := f"{staging_dir}/{dataset.name}/records")
    get_rejected_lines(lines, dataset).write.parquet(
        f"{staging_dir}/{dataset.name}/rejects"
    )
    return lines.sparkSession.read.schema(staged.schema).parquet(path)


def build_schedule(staged: DataFrame) -> DataFrame:
    """Return each increment's due time, row count, source line range and block height range."""
    position = struct("file_name", "line_no")
    return staged.groupBy("dataset", "increment_no", "due_seconds").agg(
        count("*").alias("row_count"),
        F.min(position)["file_name"].alias("first_file"),
        F.min(position)["line_no"].alias("first_line"),
        F.max(position)["file_name"].alias("last_file"),
        F.max(position)["line_no"].alias("last_line"),
        F.min("height").alias("min_block"),
        F.max("height").alias("max_block"),
    )


def publish_increments(
    staged: DataFrame, broker: Broker, first: int, last: int
) -> None:
    """Publish increments `first` through `last`. Data is stored sorted, so others are not read."""
    broker.publish(staged.filter(col("increment_no").between(first, last)))
