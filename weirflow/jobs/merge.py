"""Idempotent upsert and insert-only merges into a table keyed by hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, unhex, when

from weirflow.functions.rows import is_valid, missing_columns
from weirflow.jobs.repair import content_digest
from weirflow.operators.copies import coalesce_duplicates, get_latest_records
from weirflow.schemas import ARRIVAL_ORDER, Dataset
from weirflow.scratch import ScratchTable, sparing_disk
from weirflow.sources.records import decode_valid
from weirflow.sources.tables import BROADCAST_KEYS, KeyedTable, Table


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` with a materialized key table, broadcasting it if small to avoid a shuffle."""
    can_broadcast = keys.count() <= BROADCAST_KEYS
    return df.join(broadcast(keys) if can_broadcast else keys, keys.columns, "semi")[
        df.columns
    ]


def seed_table(
    history: DataFrame, path: str, is_new: Column | None = None
) -> KeyedTable:
    """Open the table at `path`. If it is new, seed it with `history` deduplicated by hash."""
    table = KeyedTable(
        history.sparkSession, path, ["hash"], history.schema, is_new=is_new
    )
    if not table.has_commit():
        table.write(coalesce_duplicates(history))
    return table


def get_latest_versions(
    records: DataFrame, dataset: Dataset, optional_columns: list[str] | None = None
) -> DataFrame:
    """Return the latest valid record for each hash, decoded and with its arrival order columns."""
    columns = [field.name for field in dataset.fields(optional_columns)]
    versions_df = decode_valid(records, dataset, optional_columns).select(
        *columns, *ARRIVAL_ORDER
    )
    return get_latest_records(versions_df, ["hash"], ARRIVAL_ORDER)


def upsert_records(
    history: DataFrame, records: DataFrame, dataset: Dataset, path: str
) -> KeyedTable:
    """Upsert the latest valid record for each hash. Incoming nulls overwrite existing values.

    Only new or changed rows are written. `merge_action` records whether a row was last 'inserted'
    or 'updated', or is 'unchanged' from `history`. Existing rows are compared by SHA-256 digest
    to avoid shuffling their full contents.
    """
    row_digest = content_digest(dataset)
    is_new = col("merge_action") == "inserted"
    with sparing_disk(history.sparkSession):
        table = seed_table(
            history.withColumn("merge_action", lit("unchanged")), path, is_new
        )
        staging, existing_df = (
            ScratchTable(get_latest_versions(records, dataset), "versions"),
            table.read(),
        )
        if staging.rows.count() <= BROADCAST_KEYS:
            existing_df = filter_by_keys(existing_df, staging.rows.select("hash"))
        digests_df = existing_df.select("hash", unhex(row_digest).alias("stored"))
        joined_df = staging.rows.join(digests_df, "hash", "left")
        action = when(col("stored").isNull(), "inserted").otherwise("updated")
        changes_df = joined_df.filter(
            col("stored").isNull() | (unhex(row_digest) != col("stored"))
        )
        table.write(changes_df.select(*dataset.columns, action.alias("merge_action")))
    staging.discard()
    return table


def insert_missing(
    history: DataFrame, export_rows: DataFrame, dataset: Dataset, base_path: str
) -> KeyedTable:
    """Insert valid export rows whose hash is not in the table, leaving existing rows unchanged.

    Duplicates of a new hash are merged to fill in nulls. `origin` is 'stored' or 'export'. The
    table is stored at ``base_path/table``, and rows missing a required column are written to
    ``base_path/rejects``.
    """
    table = seed_table(
        history.withColumn("origin", lit("stored")), f"{base_path}/table"
    )
    invalid_df = export_rows.filter(~is_valid(dataset))
    Table(table.spark, f"{base_path}/rejects").write(
        invalid_df.withColumn("missing_columns", missing_columns(dataset))
    )
    valid_df = coalesce_duplicates(export_rows.filter(is_valid(dataset)))
    missing_df = valid_df.join(table.read(), "hash", "left_anti")
    table.write(missing_df.select(*dataset.columns, lit("export").alias("origin")))
    return table
