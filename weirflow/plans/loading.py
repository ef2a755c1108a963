"""Queries that load the SQL serving tables.

Most queries accept a `database`, such as ``open_database(spark, jdbc_url, credentials)``. If it is
omitted, they create an empty database in the shared scratch folder. The two JDBC queries first
check the Spark settings ``spark.weirflow.jdbc.url``, ``.user`` and ``.password``.
"""

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from weirflow.jobs.append import append_export
from weirflow.jobs.repair import content_digest, replay_repairs, read_dead_letters
from weirflow.plans import sql_parts as sql
from weirflow.schemas import (
    BLOCKS,
    DATASETS,
    POSITION_COLUMNS,
    TRANSACTIONS,
    WEI,
    Dataset,
)
from weirflow.scratch import materialize, scratch_folder
from weirflow.session import is_local_mode
from weirflow.sources import files
from weirflow.sources.databases import Database, JdbcDatabase, Warehouse
from weirflow.sources.snapshot import Snapshot
from weirflow.sources.tables import Table
from weirflow.sources.topics import (
    LATEST,
    FolderBroker,
    split_at_offsets,
    get_last_offsets,
)
from weirflow.streaming.ingest import ingest, start_load
from weirflow.streaming.replay import replay_in_equal_batches
from weirflow.streaming.runner import UNTIL_CAUGHT_UP

JDBC_SETTINGS = "spark.weirflow.jdbc"

_LOGIN = ("user", "password")
_DERBY_LOG = "derby.stream.error.file"


def _create_warehouse(spark: SparkSession) -> Database:
    return Warehouse(spark, scratch_folder(spark, "serving"))


def _jdbc_database(spark: SparkSession) -> JdbcDatabase:
    """Return the configured database, or an embedded Derby one visible only to this process."""
    if url := spark.conf.get(f"{JDBC_SETTINGS}.url", None):
        credentials = {
            key: spark.conf.get(f"{JDBC_SETTINGS}.{key}", None) for key in _LOGIN
        }
        return JdbcDatabase(
            spark, url, {key: value for key, value in credentials.items() if value}
        )
    location = urlparse(files.ensure_exists(spark, scratch_folder(spark, "derby")))
    if not is_local_mode(spark) or location.scheme != "file":
        raise ValueError(
            f"set {JDBC_SETTINGS}.url to a database that every executor can reach"
        )
    if not spark.sparkContext.getSystemProperty(_DERBY_LOG):
        spark.sparkContext.setSystemProperty(_DERBY_LOG, f"{location.path}/derby.log")
    return JdbcDatabase(
        spark, f"jdbc:derby:{location.path}/serving;create=true", connections=4
    )


def _union_common_columns(
    read_table: Callable[[Dataset], DataFrame], *extra_cols: str
) -> DataFrame:
    """Union both serving tables on their common columns."""
    transactions = read_table(TRANSACTIONS).select(
        *extra_cols,
        lit(TRANSACTIONS.name).alias("table_name"),
        "hash",
        "block_number",
        col("block_timestamp").alias("event_time"),
        col("receipt_gas_used").alias("gas_used"),
        "value",
    )
    block_cols = ["hash", "number", "timestamp", "gas_used", lit(None).cast(WEI)]
    return transactions.union(
        read_table(BLOCKS).select(*extra_cols, lit(BLOCKS.name), *block_cols)
    )


def jdbc_append(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Append the stored blocks to a table created through JDBC and read the table back."""
    database = database or _jdbc_database(spark)
    database.append(Snapshot(spark, folder).blocks(), BLOCKS)
    return database.read(BLOCKS)


JDBC_APPEND_SQL = f"SELECT {sql.BLOCK_COLUMNS} FROM {sql.STORED_BLOCKS}"


def sql_append_blocks(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Append the stored blocks, then the valid exported blocks, and return the table."""
    snapshot = Snapshot(spark, folder)
    database = database or _create_warehouse(spark)
    database.append(snapshot.blocks(), BLOCKS)
    append_export(spark, snapshot.unpack_export(BLOCKS), BLOCKS, database)
    return database.read(BLOCKS)


SQL_APPEND_BLOCKS_SQL = f"""
{JDBC_APPEND_SQL} UNION ALL SELECT {sql.BLOCK_COLUMNS} FROM {sql.valid_lines(BLOCKS)}"""


def foreach_batch_sink(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Write each micro-batch of the block topic through JDBC and return the loaded table."""
    database = database or _jdbc_database(spark)
    state_dir = scratch_folder(spark, "ingest")
    ingest(
        Snapshot(spark, folder).broker(),
        database,
        state_dir,
        [BLOCKS],
        interval=UNTIL_CAUGHT_UP,
    )
    return database.read(BLOCKS)


FOREACH_BATCH_SINK_SQL = f"SELECT {sql.BLOCK_COLUMNS} FROM {sql.valid_records(BLOCKS)}"


def micro_batch_trigger(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load transactions on a two-second trigger, stopping once a trigger finds no new records."""
    database = database or _create_warehouse(spark)
    state_dir = scratch_folder(spark, "ingest")
    query = start_load(
        Snapshot(spark, folder).broker(), database, TRANSACTIONS, state_dir
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return database.read(TRANSACTIONS)


MICRO_BATCH_TRIGGER_SQL = (
    f"SELECT {sql.TRANSACTION_COLUMNS} FROM {sql.valid_records(TRANSACTIONS)}"
)


def dual_stream_ingest(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load both topics concurrently into their serving tables and return the common columns."""
    database = database or _create_warehouse(spark)
    state_dir = scratch_folder(spark, "ingest")
    ingest(
        Snapshot(spark, folder).broker(), database, state_dir, interval=UNTIL_CAUGHT_UP
    )
    return _union_common_columns(database.read)


DUAL_STREAM_INGEST_SQL = f"""
SELECT 'transactions' AS table_name, hash, block_number, block_timestamp AS event_time,
    receipt_gas_used AS gas_used, value
FROM {sql.valid_records(TRANSACTIONS)}
UNION ALL
SELECT 'blocks', hash, number, "timestamp", gas_used, NULL FROM {sql.valid_records(BLOCKS)}"""


def ingest_restart_recovery(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Ingest the transaction topic across restarts and return the loaded table.

    Ingestion stops after the first half of the records, and the rest arrive during the outage.
    A final restart runs with no new records.
    """
    database, state_dir = database or _create_warehouse(spark), scratch_folder(
        spark, "ingest"
    )
    broker = FolderBroker(spark, scratch_folder(spark, "topics"))

    def ingest_available() -> None:
        ingest(broker, database, state_dir, [TRANSACTIONS], interval=UNTIL_CAUGHT_UP)

    for _ in replay_in_equal_batches(
        Snapshot(spark, folder).broker().read(TRANSACTIONS.topic), broker, 2
    ):
        ingest_available()
    ingest_available()
    return database.read(TRANSACTIONS)


INGEST_RESTART_RECOVERY_SQL = MICRO_BATCH_TRIGGER_SQL


def ingest_from_latest(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Ingest from the latest offsets and return the stored rows with their source positions.

    Ingestion first starts at the midpoint of the topics' time range and stops immediately. The
    remaining records arrive in two batches while it is stopped, and it restarts after each batch.
    """
    database, state_dir = database or _create_warehouse(spark), scratch_folder(
        spark, "ingest"
    )
    broker = FolderBroker(spark, scratch_folder(spark, "topics"))
    records = (
        Snapshot(spark, folder).broker().read(*(dataset.topic for dataset in DATASETS))
    )
    arrival_us = unix_micros("broker_time")
    twice_midpoint = records.agg(F.min(arrival_us) + F.max(arrival_us)).first()[0] or 0
    last_offsets = materialize(
        get_last_offsets(records.filter(2 * arrival_us <= twice_midpoint)), "ends"
    )
    backlog, new_records = split_at_offsets(records, last_offsets)

    def ingest_available() -> None:
        ingest(
            broker,
            database,
            state_dir,
            starting=LATEST,
            interval=UNTIL_CAUGHT_UP,
            positions=True,
        )

    broker.mirror(backlog)
    ingest_available()
    for _ in replay_in_equal_batches(new_records, broker, 2):
        ingest_available()
    stored_rows = _union_common_columns(
        lambda dataset: database.read(dataset.with_positions()), *POSITION_COLUMNS
    )
    return stored_rows.select(*POSITION_COLUMNS, "hash", "block_number", "event_time")


INGEST_FROM_LATEST_SQL = f"""
WITH captured AS (
    SELECT *, epoch_us(broker_time) AS arrival FROM {sql.RECORDS}
    WHERE topic IN ('{TRANSACTIONS.topic}', '{BLOCKS.topic}')),
ends AS (
    SELECT topic, partition_id, max(record_offset) AS last_offset FROM captured
    WHERE 2 * arrival <= (SELECT min(arrival) + max(arrival) FROM captured) GROUP BY ALL)
SELECT * EXCLUDE (last_offset) FROM (
    SELECT topic, partition_id, record_offset, hash, block_number, block_timestamp AS event_time
    FROM {sql.valid_records(TRANSACTIONS)}
    UNION ALL
    SELECT topic, partition_id, record_offset, hash, number, "timestamp"
    FROM {sql.valid_records(BLOCKS)}) LEFT JOIN ends USING (topic, partition_id)
WHERE last_offset IS NULL OR record_offset > last_offset"""


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both topics, replay repairs and return each dead letter with any row it added."""
    snapshot = Snapshot(spark, folder)
    run_dir = scratch_folder(spark, "repair")
    broker = FolderBroker(spark, f"{run_dir}/topics")
    database = Warehouse(spark, f"{run_dir}/serving")
    tables = {
        d.name: Table(spark, f"{database.path}/{d.name}", d.schema) for d in DATASETS
    }

    broker.mirror(snapshot.broker().read(*(dataset.topic for dataset in DATASETS)))
    ingest(broker, database, run_dir, interval=UNTIL_CAUGHT_UP)
    prior_commits = {commit for table in tables.values() for commit in table.commits()}
    dead_letters = replay_repairs(
        read_dead_letters(spark, run_dir), snapshot.repairs(), broker, run_dir
    )
    ingest(broker, database, run_dir, interval=UNTIL_CAUGHT_UP)

    def read_new_rows(dataset: Dataset) -> DataFrame:
        table = tables[dataset.name]
        df = table.read_commits(
            [commit for commit in table.commits() if commit not in prior_commits]
        )
        return df.select("*", content_digest(dataset))

    new_rows = _union_common_columns(read_new_rows, "content_digest").distinct()
    replayed = dead_letters.join(new_rows, "content_digest").select(
        *dead_letters.columns, *new_rows.columns[1:]
    )
    not_replayed = dead_letters.filter(col("content_digest").isNull())
    return replayed.unionByName(not_replayed, allowMissingColumns=True).drop(
        "content_digest"
    )


_OFFERS = "(SELECT repair_id, target_topic AS topic, payload FROM dead_letter_repairs)"

DEAD_LETTER_REPLAY_SQL = f"""
WITH letters AS (
    SELECT topic, partition_id, record_offset FROM {sql.decoded_records(TRANSACTIONS)}
    WHERE NOT ({sql.is_valid(TRANSACTIONS)})
    UNION ALL
    SELECT topic, partition_id, record_offset FROM {sql.decoded_records(BLOCKS)}
    WHERE NOT ({sql.is_valid(BLOCKS)})),
newest AS (
    SELECT topic, partition_id, record_offset,
        last(repair_id ORDER BY submitted_at, repair_id) AS repair_id
    FROM dead_letter_repairs GROUP BY ALL),
accepted AS (
    SELECT repair_id, 'transactions' AS table_name, hash, block_number,
        block_timestamp AS event_time, receipt_gas_used AS gas_used, value
    FROM {sql.valid_records(TRANSACTIONS, _OFFERS)}
    UNION ALL
    SELECT repair_id, 'blocks', hash, number, "timestamp", gas_used, NULL
    FROM {sql.valid_records(BLOCKS, _OFFERS)})
SELECT topic, partition_id, record_offset, repair_id,
    CASE WHEN repair_id IS NULL THEN 'unrepaired' WHEN hash IS NULL THEN 'rejected'
        ELSE 'replayed' END AS outcome,
    table_name, hash, block_number, event_time, gas_used, value
FROM letters LEFT JOIN newest USING (topic, partition_id, record_offset)
LEFT JOIN accepted USING (repair_id)"""
