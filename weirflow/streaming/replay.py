"""Replay captured records to a consumer in their original arrival order."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    percentile_approx,
    unix_millis,
)

from weirflow.functions.clock import utc_date
from weirflow.operators.ordered import with_row_number
from weirflow.schemas import ARRIVAL_ORDER
from weirflow.sources import files
from weirflow.sources.topics import FolderBroker


def replay_in_equal_batches(
    records: DataFrame, broker: FolderBroker, num_batches: int
) -> Iterator[int]:
    """Copy the records unchanged to `broker` in roughly equal batches, yielding after each.

    Every record in a batch has a strictly later arrival time than all records in earlier batches.
    """
    arrival_ms = unix_millis("broker_time")
    quantiles = [batch_id / num_batches for batch_id in range(1, num_batches + 1)]
    upper_bounds = (
        records.agg(percentile_approx(arrival_ms, quantiles)).first()[0] or []
    )
    batch_id_col = sum(
        ((arrival_ms > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    for batch_id in range(num_batches):
        broker.mirror(records.filter(batch_id_col == batch_id))
        yield batch_id


def replay_in_bounded_batches(
    records: DataFrame, broker: FolderBroker, max_records: int
) -> Iterator[None]:
    """Replay the records to `broker` in arrival order, yielding after each batch.

    Each batch contains at most `max_records` records, all from the same day. Records are sorted and
    written once to a hidden staging directory, so publishing a batch only requires a rename.
    """
    spark = records.sparkSession
    replay_id = uuid.uuid4().hex
    dated_df = records.withColumn("day", utc_date("broker_time"))
    batch_key = format_string(
        "%s-%012d", col("day").cast("string"), expr(f"n div {max_records}")
    )
    numbered_df = with_row_number(dated_df, "n", ["day"], [*ARRIVAL_ORDER, "topic"])
    staging_dir = f"{broker.path}/_replay-{replay_id}"
    numbered_df.select(*records.columns, batch_key.alias("step")).write.partitionBy(
        "step"
    ).parquet(staging_dir)
    for batch_dir in reversed(
        list(files.glob_descending(spark, f"{staging_dir}/step=*"))
    ):
        files.rename(
            spark,
            batch_dir,
            f"{broker.path}/replay-{replay_id}-{batch_dir.rpartition('=')[2]}",
        )
        yield
