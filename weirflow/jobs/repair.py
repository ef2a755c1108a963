"""Replay dead-letter records with corrected payloads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unix_micros, when

from weirflow.operators.copies import get_latest_records
from weirflow.schemas import DATASETS, POSITION_COLUMNS, RECORD_SCHEMA, Dataset
from weirflow.scratch import materialize
from weirflow.sources.records import decode_valid
from weirflow.sources.tables import Table
from weirflow.sources.topics import Broker
from weirflow.streaming import runner
from weirflow.streaming.outbox import start_outbox_publisher

_FILES_PER_INCREMENT = 1000


def content_digest(dataset: Dataset) -> Column:
    """Return a SHA-256 digest of all columns, used to look up the row in a serving table."""
    fields = struct(*dataset.columns, unix_micros(dataset.time_column).alias("micros"))
    return sha2(to_json(fields), 256).alias("content_digest")


def read_dead_letters(spark: SparkSession, ingest_state_dir: str) -> DataFrame:
    """Read the records rejected by the ingest jobs that use this state directory."""
    tables = (
        Table(spark, f"{ingest_state_dir}/{d.name}/rejects", RECORD_SCHEMA)
        for d in DATASETS
    )
    return reduce(DataFrame.union, (table.read() for table in tables))


def replay_repairs(
    dead_letters: DataFrame, repairs: DataFrame, broker: Broker, state_dir: str
) -> DataFrame:
    """Publish each dead letter's latest repair unchanged, if it is valid for its target topic.

    Returns the dead letters that were pending, with `repair_id`, `content_digest` and an `outcome`:
    'replayed', 'rejected' or 'unrepaired'. Replayed records are tracked in `state_dir` and never
    republished; the others remain pending for a later repair.
    """
    spark = repairs.sparkSession
    latest = get_latest_records(
        repairs, POSITION_COLUMNS, ["submitted_at", "repair_id"]
    )
    join_key = struct(*POSITION_COLUMNS).alias("letter")
    candidates = latest.select(
        join_key, "repair_id", col("target_topic").alias("topic"), "payload"
    )
    outbox = Table(spark, f"{state_dir}/outbox", candidates.select("letter").schema)
    pending = dead_letters.select(join_key).join(outbox.read(), "letter", "left_anti")
    pending_repairs = materialize(pending.join(candidates, "letter", "left"), "repairs")

    def get_valid_repairs(dataset: Dataset) -> DataFrame:
        columns = [
            "topic",
            col("hash").alias("record_key"),
            col("payload").cast("string"),
        ]
        return decode_valid(pending_repairs, dataset).select(
            "letter", *columns, content_digest(dataset)
        )

    valid_repairs = reduce(DataFrame.union, map(get_valid_repairs, DATASETS))
    outbox.write_if_any(valid_repairs)
    publisher = start_outbox_publisher(
        spark, state_dir, broker, _FILES_PER_INCREMENT, runner.UNTIL_CAUGHT_UP
    )
    runner.supervise([publisher])

    outcome = (
        when(col("repair_id").isNull(), "unrepaired")
        .when(col("content_digest").isNull(), "rejected")
        .otherwise("replayed")
    )
    results = pending_repairs.join(
        valid_repairs.select("letter", "content_digest"), "letter", "left"
    )
    return results.select(
        "letter.*", "repair_id", outcome.alias("outcome"), "content_digest"
    )
