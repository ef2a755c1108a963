"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import weirflow
from weirflow.llm.arrays import merge_counts
from weirflow.scratch import scratch_folder
from weirflow.sources import files

BLOCK_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_BYTES = 4 << 20

_initialized_apps: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors once per application, and limit Arrow batch size if unset.

    A task's working memory is a small multiple of one batch, or of one text if that is larger.
    """
    if spark.conf.get(BLOCK_BYTES_SETTING, None) is None:
        spark.conf.set(BLOCK_BYTES_SETTING, BLOCK_BYTES)
    package_dir = Path(weirflow.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _initialized_apps or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    filesystem, hadoop_path = files.resolve_hadoop_path(
        spark, f"{scratch_folder(spark, 'code')}.zip"
    )
    stream = filesystem.create(hadoop_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(filesystem.makeQualified(hadoop_path).toString())
    _initialized_apps.add(app_id)


def arrow_batch_column(
    func: Callable[..., pa.Array], schema: str, *inputs: Column | str
) -> Column:
    """Apply `func` as a vectorized UDF that takes one Arrow array per input column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        pa.default_memory_pool().release_unused()
        return result

    prepare_executors(SparkSession.active())
    return arrow_udf(process_batch, schema)(*inputs)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It may output any number of rows."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def aggregate_batch_counts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum by key the (key, n) counts that `func` produces for each batch.

    Tasks pre-aggregate their batches in Arrow, so Spark can skip map-side aggregation before the
    shuffle.
    """
    partial_counts = map_arrow_batches(
        df, lambda batches: merge_counts(func(batches)), schema
    )
    key_col, count_col = partial_counts.columns
    return (
        partial_counts.repartition(key_col)
        .groupBy(key_col)
        .agg(F.sum(count_col).alias(count_col))
    )
