"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_exists(spark: SparkSession, path: str) -> str:
    """Create a directory if the path does not exist, and return the fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield fully qualified paths matching a glob in descending order, fetching each lazily."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising OSError if the target exists or the rename fails."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob, since file streams accept only directories and globs."""
    if not is_file(spark, path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
