"""Batch and streaming readers that parse headerless CSV exports into typed rows.

Fields map to columns by position. An empty, missing or unparsable field becomes null without
affecting the others. Extra fields are dropped and blank lines are skipped. Rows are not validated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    struct,
    trim,
    url_decode,
)
from pyspark.sql.types import StructField, StructType

from weirflow.functions.parsing import parse_as
from weirflow.functions.rows import flatten
from weirflow.operators.ordered import with_row_number
from weirflow.schemas import TEXT, Dataset
from weirflow.sources import files
from weirflow.sources.topics import MAX_BATCH_BYTES

SUFFIX = ".csv"

# Quotes inside quoted fields are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Copied exports often keep an old modification time, so streams must not skip files by age.
MAX_FILE_AGE = "36500d"


def _text_schema(dataset: Dataset) -> StructType:
    return StructType([StructField(name, TEXT) for name in dataset.columns])


def _cast_columns(dataset: Dataset, optional: list[str] | None = None) -> Column:
    fields = dataset.fields(optional)
    return flatten(
        struct(*(parse_as(col(f.name), f.dataType).alias(f.name) for f in fields))
    )


def _resolve_export_path(spark: SparkSession, path: str) -> str:
    """Expand a directory to a *.csv glob, unless its own name ends in .csv (Spark output)."""
    path = path.rstrip("/")
    if files.is_folder(spark, path) and not path.endswith(SUFFIX):
        return f"{path}/*{SUFFIX}"
    return path


def _rows(text_df: DataFrame, dataset: Dataset, header: bool) -> DataFrame:
    # Files are read as text because Spark's CSV source would also skip tab-only lines.
    parsed_df = parse_lines(
        text_df.select(col("value").alias("line")).filter(~is_blank()), dataset
    )
    if header:
        parsed_df = parsed_df.filter(~lower("hash").eqNullSafe("hash"))
    return parsed_df.drop("line")


def read_export(
    spark: SparkSession, path: str, dataset: Dataset, header: bool = False
) -> DataFrame:
    """Read a CSV file, directory or glob pattern. Set `header` to skip header rows."""
    return _rows(spark.read.text(_resolve_export_path(spark, path)), dataset, header)


def stream_export(
    spark: SparkSession, path: str, dataset: Dataset, header: bool = False
) -> DataFrame:
    """Stream rows from an export's existing and newly added files."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    )
    return _rows(
        reader.text(files.to_stream_path(spark, _resolve_export_path(spark, path))),
        dataset,
        header,
    )


def _file_name() -> Column:
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as (file_name, line), for jobs that need to report the raw text."""
    text_df = spark.read.text(_resolve_export_path(spark, path))
    return text_df.select(_file_name(), col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as (file_name, line_no, line). Large files are still read in parallel."""
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    text_df = spark.read.text(_resolve_export_path(spark, path)).select(
        _file_name(), sort_key, "value"
    )
    numbered_df = with_row_number(text_df, "before", ["file_name"], ["place"])
    return numbered_df.selectExpr("file_name", "before + 1 AS line_no", "value AS line")


def write_lines(lines: DataFrame, output_dir: str, lines_per_file: int) -> str:
    """Write archived lines to new files of at most `lines_per_file` and return the export path."""
    path = f"{output_dir}/lines{SUFFIX}"
    lines.select("line").write.option("maxRecordsPerFile", lines_per_file).text(path)
    return path


def is_blank() -> Column:
    return trim("line") == ""


def parse_lines(
    lines: DataFrame, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Parse `line` and add the required and selected optional columns (all by default)."""
    fields = from_csv("line", _text_schema(dataset).simpleString(), _CSV_OPTIONS)
    return lines.select("*", flatten(fields)).select(
        *lines.columns, _cast_columns(dataset, optional)
    )
