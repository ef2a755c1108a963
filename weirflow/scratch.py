"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and has a known size, which Spark
uses to decide whether to broadcast it. Each application creates its own directory under
``spark.checkpoint.dir`` and deletes only that directory on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from weirflow.session import default_settings, is_local_mode
from weirflow.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirflow-"))
    return sc.getCheckpointDir()


_scratch_folders: dict[tuple[str, str], str] = {}
_written_tables: ContextVar[list["ScratchTable"]] = ContextVar("written")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folders:
        app_dir = f"{checkpoint_dir}/weirflow-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_folders[cache_key] = app_dir
    return f"{_scratch_folders[cache_key]}/{purpose}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A DataFrame materialized as Parquet in a new scratch directory.

    `metrics` are aggregates observed during the write, so an iterative algorithm can check
    convergence without a second job. Their values are stored in `measured`.
    """

    def __init__(self, rows: DataFrame, purpose: str, **metrics: Column):
        spark = rows.sparkSession
        observation = Observation()
        self._path = scratch_folder(spark, purpose)
        if metrics:
            rows = rows.observe(
                observation, *(c.alias(name) for name, c in metrics.items())
            )
        rows.write.parquet(self._path)
        self.measured = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(self._path)
        _written_tables.get([]).append(self)

    def discard(self) -> None:
        """Delete the table's files early. Call only when `rows` will not be read again."""
        fs, hadoop_path = files.resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once."""
    return ScratchTable(rows, purpose).rows


@contextmanager
def keeping_last_table() -> Iterator[None]:
    """On exit, delete all scratch tables written in this context except the last (the result)."""
    tables: list[ScratchTable] = []
    token = _written_tables.set(tables)
    try:
        yield
    finally:
        _written_tables.reset(token)
        _written_tables.get([]).extend(tables[-1:])
        for table in tables[:-1]:
            table.discard()


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage: keep only the last table, use zstd and clean up shuffle files per write.

    Shuffle files would otherwise remain on disk until garbage collection.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with default_settings(spark, settings), keeping_last_table():
        yield
