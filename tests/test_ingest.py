"""Test publishing exports to topics and ingesting topics into tables, across restarts and failures."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.rows import block, csv_line, make_df, make_record, make_transaction
from weirflow.analytics.fees import fee_breakdown
from weirflow.schemas import BLOCKS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources.tables import Table
from weirflow.sources.topics import FolderBroker
from weirflow.streaming.feed import Feed, run_feeds
from weirflow.streaming.ingest import ingest
from weirflow.streaming.runner import UNTIL_CAUGHT_UP


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def state(tmp_path):
    return tmp_path / "state"


def publish_test_records(broker: FolderBroker, *payloads) -> None:
    records = [make_record(offset, payload) for offset, payload in enumerate(payloads)]
    broker.mirror(make_df(broker.spark, records, RECORD_SCHEMA).coalesce(1))


def hashes(database, dataset) -> list[str]:
    return [
        row_hash
        for (row_hash,) in collect_sorted_rows(database.read(dataset).select("hash"))
    ]


def test_ingest_failure_stops_all_queries_and_propagates(spark, broker, state):
    def fail_on_blocks(df, dataset, label):
        if dataset is BLOCKS:
            raise OSError("the block table is locked")

    publish_test_records(broker, make_transaction("t1"), block("b1"))
    with pytest.raises(StreamingQueryException, match="the block table is locked"):
        ingest(broker, Mock(append=fail_on_blocks), str(state))
    assert spark.streams.active == []


@pytest.fixture
def export(tmp_path) -> str:
    """Write five CSV files, each with a header and one transaction, plus an in-progress temp file."""
    (tmp_path / "5.csv.tmp").write_text(csv_line(make_transaction("t5")))
    for number in range(5):
        lines = [
            ",".join(TRANSACTIONS.columns),
            csv_line(make_transaction(f"t{number}")),
        ]
        (tmp_path / f"{number}.csv").write_text("\n".join(lines))
    return str(tmp_path)


@pytest.mark.parametrize("rows, sizes", [(7, [7]), (70, [10, 20, 20, 20])])
def test_feed_splits_large_file_into_bounded_batches(
    spark, tmp_path, state, rows, sizes
):
    export_path = tmp_path / "one.csv"
    batch_sizes = []
    export_path.write_text(
        "\n".join(csv_line(make_transaction(f"t{number}")) for number in range(rows))
    )
    mock_broker = Mock(
        publish=lambda records, label: batch_sizes.append(records.count())
    )
    run_feeds(
        spark,
        [Feed(TRANSACTIONS, str(export_path), 20)],
        mock_broker,
        str(state),
        UNTIL_CAUGHT_UP,
    )
    assert sorted(batch_sizes) == sizes


def test_feed_publishes_valid_rows_and_stores_rejects(spark, broker, state, export):
    run_feeds(
        spark, [Feed(TRANSACTIONS, export, 10**6)], broker, str(state), UNTIL_CAUGHT_UP
    )
    assert len(list(Table(spark, broker.path).commits())) == 1
    assert broker.read(TRANSACTIONS.topic).count() == 5
    assert Table(spark, str(state / "transactions/rejects")).read().count() == 5


def test_feed_resends_only_unacknowledged_batches(spark, broker, state, export):
    acknowledged_keys = []

    def fail_on_second_call(records, label):
        if flaky_broker.publish.call_count == 2:
            raise OSError("no acknowledgement")
        acknowledged_keys.extend(collect_sorted_rows(records.select("record_key")))

    flaky_broker = Mock(**{"publish.side_effect": fail_on_second_call})
    feeds = [Feed(TRANSACTIONS, export, max_rows=2)]
    with pytest.raises(StreamingQueryException, match="no acknowledgement"):
        run_feeds(spark, feeds, flaky_broker, str(state), UNTIL_CAUGHT_UP)
    run_feeds(spark, feeds, flaky_broker, str(state), UNTIL_CAUGHT_UP)
    assert sorted(acknowledged_keys) == [(f"t{number}",) for number in range(5)]
