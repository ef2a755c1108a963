"""Task-side file I/O on shared storage, for formats that have no Spark data source.

Tasks access files through Arrow file systems: a mounted folder, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from weirflow.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every task resolves it to the same location."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full path. Raise FileExistsError if not empty."""
    path = files.ensure_exists(spark, folder)
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    if len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} is not empty")
    return path


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the `path` of each matching file, partitioned by file size, without reading it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder).select("path")


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` on success.

    Readers never see partial files from a failed task, and a retry overwrites any files that the
    failed attempt completed.
    """
    filesystem, resolved_path = _resolve(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
