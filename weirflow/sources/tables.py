"""Parquet tables whose writes can be retried after a crash without duplicating or losing rows.

Each write is a single Spark job that writes to a hidden staging directory, which is then renamed to
``commit=<number>-<label>``. Writes are atomic and idempotent by label, and data files are never
modified or deleted. Like streaming checkpoints, this requires atomic renames. Keyed and
date-partitioned tables support only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructField, StructType

from weirflow.operators.copies import get_latest_records
from weirflow.schemas import TEXT
from weirflow.sources import files

BROADCAST_KEYS = 500_000

_COMPACTED, _MERGED = "compacted", "merged"
_DIGITS = 10
_COUNTER_LOCK = Lock()


class Table:
    """An append-only table. If `schema` is omitted, it is inferred from the data files on read."""

    partitioned_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        **options,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.options = options

    def commits(self) -> Iterator[str]:
        """Return the names of completed commits, newest first."""
        commit_dirs = files.glob_descending(self.spark, f"{self.path}/commit=*")
        return (commit_dir.rpartition("/commit=")[2] for commit_dir in commit_dirs)

    def has_commit(self, label: str | None = None) -> bool:
        """Check whether any commit exists, or look one up by `label` without listing the others."""
        if label is None:
            return any(self.commits())
        markers = files.glob_descending(self.spark, f"{self.path}/_labels/{label}/*")
        commit_dirs = (
            f"{self.path}/commit={marker[-_DIGITS:]}-{label}" for marker in markers
        )
        return any(
            files.is_folder(self.spark, commit_dir) for commit_dir in commit_dirs
        )

    def take_numbers(self, count: int) -> int:
        """Reserve `count` sequence numbers and return the first.

        The counter is stored as the name of an empty directory.
        """
        with _COUNTER_LOCK:
            counter_path = next(
                files.glob_descending(self.spark, f"{self.path}/_next/*"), None
            )
            if counter_path is None:
                next_number = int(next(self.commits(), "-1")[:_DIGITS]) + 1
                counter_path = files.ensure_exists(
                    self.spark, f"{self.path}/_next/{next_number}"
                )
            first_number = int(counter_path.rpartition("/")[2])
            if count:
                files.rename(
                    self.spark,
                    counter_path,
                    f"{self.path}/_next/{first_number + count}",
                )
            return first_number

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Commit the rows, unless a commit with the same label already exists."""
        if label and self.has_commit(label):
            # A replayed micro-batch must still be computed, or its state would not be saved.
            df.write.format("noop").mode("append").save()
            return
        attempt_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_attempt-{attempt_id}"
        df.write.partitionBy(*self.partitioned_by).options(**self.options).parquet(
            staging_dir
        )
        commit_number = f"{self.take_numbers(1):0{_DIGITS}d}"
        if label:
            files.ensure_exists(
                self.spark, f"{self.path}/_labels/{label}/{commit_number}"
            )
        files.rename(
            self.spark,
            staging_dir,
            f"{self.path}/commit={commit_number}-{label or attempt_id}",
        )

    def write_if_any(self, df: DataFrame, label: str | None = None) -> None:
        """Write `df` only if it has rows, to avoid empty commits. It should be cheap to evaluate."""
        if not df.isEmpty():
            self.write(df, label)

    def read(self) -> DataFrame:
        return self._load([self.path] if self.has_commit() else []).drop("commit")

    def read_commits(self, commits: Sequence[str]) -> DataFrame:
        """Read the given commits, with each row's commit name in the `commit` column."""
        return self._load([f"{self.path}/commit={name}" for name in commits])

    def _load(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(
                StructType([*self.schema, StructField("commit", TEXT)])
            )
        elif not paths:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table that upserts by key. Keys must be unique within each write.

    A write stores only its own rows. Reads select the highest `version` per key, breaking ties by
    latest commit. The base (oldest) commit usually holds most of the data and is only joined to the
    keys of the later delta commits, so it is not shuffled while they are small. Every
    `compact_after` writes, the deltas are merged into one commit, or into the base once they reach
    a quarter of its size. Rows matching `is_new` are assumed to have keys that were never written
    before, so their keys are left out of the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        version: Sequence[str] = (),
        compact_after: int = 500,
        is_new: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.version = list(version)
        self.compact_after = compact_after
        self.is_new = is_new

    def write(self, df: DataFrame, label: str | None = None) -> None:
        if (
            next_number := self.take_numbers(0)
        ) and next_number % self.compact_after == 0:
            self._compact()
        super().write(df, label)

    def read(self) -> DataFrame:
        return self._current(self._commits_in_use())

    def _current(self, commits: list[str]) -> DataFrame:
        base_df = self.read_commits(commits[:1])
        if len(commits) <= 1:
            return base_df.drop("commit")
        changes_df = self.read_commits(commits[1:])
        changed_keys = self._replaced_keys(changes_df)
        if self.version:
            changes_df = changes_df.unionByName(
                base_df.join(changed_keys, self.keys, "left_semi")
            )
        if self.version or len(commits) > 2:
            changes_df = get_latest_records(
                changes_df, self.keys, [*self.version, "commit"]
            )
        return changes_df.unionByName(
            base_df.join(changed_keys, self.keys, "left_anti")
        ).drop("commit")

    def _replaced_keys(self, changes_df: DataFrame) -> DataFrame:
        if self.is_new is None:
            return changes_df.select(*self.keys)
        keys_df = changes_df.filter(~self.is_new.eqNullSafe(True)).select(*self.keys)
        return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df

    def _compact(self) -> None:
        commits = self._commits_in_use()
        sizes = [
            files.size(self.spark, f"{self.path}/commit={name}") for name in commits
        ]
        commit_type, start_index = (
            (_COMPACTED, 0) if 4 * sum(sizes[1:]) >= sum(sizes[:1]) else (_MERGED, 1)
        )
        if len(commits) > start_index + 1:
            super().write(
                self._current(commits[start_index:]),
                f"{commit_type}-{uuid.uuid4().hex}",
            )

    def _commits_in_use(self) -> list[str]:
        """Return the base commit, its latest merged delta and all later commits, oldest first."""
        commits: list[str] = []
        for name in reversed(list(self.commits())):
            commit_type = name.split("-")[1]
            del commits[{_COMPACTED: 0, _MERGED: 1}.get(commit_type, len(commits)) :]
            commits.append(name)
        return commits


class DatePartitionedTable(Table):
    """A table partitioned by `block_date`. A write overwrites only the partitions it contains."""

    partitioned_by = ("block_date",)

    def read(self, block_date: date | None = None) -> DataFrame:
        """Read the current rows for all dates, or for one date with other partitions pruned."""
        return self._load(self.current_folders(block_date)).drop("commit")

    def current_folders(self, block_date: date | None = None) -> list[str]:
        pattern = f"{self.path}/commit=*/block_date={block_date or '*'}"
        latest_by_date = {}
        for partition_dir in files.glob_descending(self.spark, pattern):
            latest_by_date.setdefault(partition_dir.rpartition("=")[2], partition_dir)
        return list(latest_by_date.values())
