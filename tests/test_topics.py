"""Tests for the folder and Kafka brokers. Kafka is mocked, so only connector I/O is checked."""

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from tests.compare import collect_dicts, collect_sorted_rows
from tests.rows import timestamp_at, block, make_df, make_record, make_transaction
from weirflow.jobs.publish import publish_rows
from weirflow.schemas import BLOCKS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources.records import decode
from weirflow.sources.topics import FolderBroker, open_broker
from weirflow.streaming.replay import replay_in_bounded_batches, replay_in_equal_batches
from weirflow.streaming.sinks import LiveView

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int"
)


@pytest.fixture
def folder(spark, tmp_path):
    return open_broker(spark, str(tmp_path / "topics"))


@pytest.fixture
def kafka(spark):
    return open_broker(
        spark, "kafka://one:9092,two:9092", {"maxOffsetsPerTrigger": "500"}
    )


def test_topics_are_isolated_and_partition_offsets_are_unique(spark, folder):
    transactions_df = make_df(spark, [make_transaction(f"t{n}") for n in range(20)])
    for _ in range(2):
        blocks_df = make_df(spark, [block("b")], BLOCKS.schema)
        publish_rows(folder, [(TRANSACTIONS, transactions_df), (BLOCKS, blocks_df)])

    assert (
        collect_sorted_rows(folder.read(BLOCKS.topic).select("record_key"))
        == [(b"b",)] * 2
    )
    partition_offsets = collect_sorted_rows(
        folder.read(TRANSACTIONS.topic).select("partition_id", "record_offset")
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 40


def test_records_with_same_key_share_partition_and_preserve_order(spark, folder):
    folder.mirror(
        make_df(spark, [make_record(0, block("b"), record_offset=2**40)], RECORD_SCHEMA)
    )
    for batch_id in range(2):
        rows = [
            make_transaction(f"t{n % 20}", nonce=100 * batch_id + n) for n in range(60)
        ]
        publish_rows(folder, [(TRANSACTIONS, make_df(spark, rows))])
    published_pdf = (
        decode(folder.read(TRANSACTIONS.topic), TRANSACTIONS).toArrow().to_pandas()
    )
    assert (
        published_pdf.partition_id.nunique() > 1
        and published_pdf.record_offset.min() > 2**40
    )
    for _, versions_pdf in published_pdf.sort_values("record_offset").groupby("hash"):
        assert (
            versions_pdf.partition_id.nunique() == 1
            and versions_pdf.nonce.is_monotonic_increasing
        )


def test_failed_publish_raises_and_writes_no_records(spark, folder):
    transactions_df = make_df(
        spark, [make_transaction(f"t{n}") for n in range(20)]
    ).repartition(4)
    failing_expr = when(col("hash") == "t7", raise_error("lost")).otherwise(
        col("input")
    )
    with pytest.raises(PySparkException, match="lost"):
        publish_rows(
            folder, [(TRANSACTIONS, transactions_df.withColumn("input", failing_expr))]
        )
    assert folder.read(TRANSACTIONS.topic).count() == 0


def test_subscription_can_start_from_timestamp(spark, tmp_path, folder):
    folder.mirror(
        make_df(spark, [make_record(n, "{}") for n in range(4)], RECORD_SCHEMA)
    )
    stream_df = folder.subscribe(
        TRANSACTIONS.topic, starting=timestamp_at(days=1, seconds=2).isoformat()
    )
    result_df = LiveView(stream_df).catch_up(str(tmp_path / "log"))
    assert collect_sorted_rows(result_df.select("record_offset")) == [(2,), (3,)]
    with pytest.raises(ValueError, match="latest"):
        folder.subscribe(TRANSACTIONS.topic, starting="latest")


def test_replay_delivers_every_record_once_in_order(spark, folder: FolderBroker):
    source_records = [
        make_record(n, "{}", broker_time=timestamp_at(seconds=n // 3))
        for n in range(30)
    ]
    cumulative_counts = []
    for _ in replay_in_equal_batches(
        make_df(spark, source_records[::-1], RECORD_SCHEMA), folder, 3
    ):
        delivered_records = collect_dicts(
            folder.read(TRANSACTIONS.topic).orderBy("record_offset")
        )
        assert delivered_records == source_records[: len(delivered_records)]
        cumulative_counts.append(len(delivered_records))
    assert 0 < cumulative_counts[0] < cumulative_counts[1] < cumulative_counts[2] == 30


def test_replay_batches_are_bounded_and_ordered(spark, folder: FolderBroker):
    source_records = [
        make_record(n, "{}", broker_time=timestamp_at(hours=n // 3 * 4))
        for n in range(30)
    ]
    cumulative_counts = []
    for _ in replay_in_bounded_batches(
        make_df(spark, source_records[::-1], RECORD_SCHEMA), folder, max_records=10
    ):
        delivered_records = collect_dicts(
            folder.read(TRANSACTIONS.topic).orderBy("record_offset")
        )
        assert delivered_records == source_records[: len(delivered_records)]
        cumulative_counts.append(len(delivered_records))
    assert cumulative_counts == [10, 18, 28, 30]


def test_kafka_micro_batches_are_bounded_by_default(spark):
    empty_df = spark.createDataFrame([], KAFKA_SOURCE_SCHEMA)
    with patch.object(DataStreamReader, "load", return_value=empty_df) as mock_load:
        open_broker(spark, "kafka://one:9092").subscribe("a")
    assert int(mock_load.call_args.kwargs["maxOffsetsPerTrigger"]) > 0


def test_kafka_writes_require_acks_all(spark, kafka):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_rows(kafka, [(TRANSACTIONS, make_df(spark, [make_transaction("t")]))])
    (writer,), options = mock_save.call_args
    assert options["format"] == "kafka" and options["kafka.acks"] == "all"
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert collect_sorted_rows(writer._df.select("topic", "key")) == [
        ("eth_transactions", "t")
    ]
    assert writer._df.columns == ["topic", "key", "value"]


def test_kafka_batch_reads_span_earliest_to_latest_offsets(spark, kafka):
    empty_df = spark.createDataFrame([], KAFKA_SOURCE_SCHEMA)
    with patch.object(DataFrameReader, "load", return_value=empty_df) as mock_load:
        assert kafka.read("a", "b").schema == RECORD_SCHEMA
    expected_options = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()


@pytest.mark.parametrize(
    "starting, option",
    [
        ("earliest", ("startingOffsets", "earliest")),
        ("latest", ("startingOffsets", "latest")),
        ("1970-01-01T00:01:00", ("startingTimestamp", "60000")),
    ],
)
def test_kafka_streams_use_requested_starting_position(spark, kafka, starting, option):
    empty_df = spark.createDataFrame([], KAFKA_SOURCE_SCHEMA)
    with patch.object(DataStreamReader, "load", return_value=empty_df) as mock_load:
        kafka.subscribe("a", starting=starting)
    assert {
        option,
        ("maxOffsetsPerTrigger", "500"),
    } <= mock_load.call_args.kwargs.items()
