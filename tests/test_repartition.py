"""Tests for repartitioning I/O and edge-case records. The malformed records are synthetic."""

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    append_parquet_file,
    block,
    make_df,
    make_record,
    make_transaction,
)
from tests.stages import stages_of
from weirflow.jobs.repartition import repartition_topics, with_version_numbers
from weirflow.schemas import RECORD_SCHEMA
from weirflow.sources.topics import FolderBroker


def make_source_broker(spark, base_dir, records: list[dict]) -> FolderBroker:
    append_parquet_file(base_dir / "source", records, RECORD_SCHEMA)
    return FolderBroker(spark, str(base_dir / "source"))


def test_repartition_scans_source_once_and_leaves_nothing_cached(spark, tmp_path):
    malformed_records = [make_record(n, "{") for n in range(1, 2_000)]
    source = make_source_broker(
        spark, tmp_path, [make_record(0, make_transaction("t")), *malformed_records]
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with stages_of(spark) as stages:
        repartitioned_df = repartition_topics(source, str(tmp_path))
    assert (
        repartitioned_df.count(),
        spark.read.parquet(str(tmp_path / "rejects")).count(),
    ) == (1, 1_999)
    assert 2_000 <= sum(stage.inputRecords() for stage in stages) < 3_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_version_numbering_materializes_only_duplicate_keys(spark):
    records = [make_record(n, make_transaction(f"t{n % 990}")) for n in range(1_000)]
    records_df = make_df(spark, records, RECORD_SCHEMA)
    with stages_of(spark) as stages:
        versions = collect_sorted_rows(
            with_version_numbers(records_df).select("record_offset", "version_no")
        )
    assert_same_rows(versions, [(n, 1 + n // 990) for n in range(1_000)])
    assert sum(stage.outputRecords() for stage in stages) < 100


def test_edge_case_keys_and_payloads_are_versioned_or_rejected(spark, tmp_path):
    records = [
        make_record(0, make_transaction("a"), record_key=None),
        make_record(1, make_transaction("a"), record_key=b"wrong"),
        make_record(2, make_transaction("A")),
        make_record(3, block("a")),
        make_record(4, make_transaction(None)),
        make_record(5, None),
        make_record(6, b"\xff"),
        make_record(7, make_transaction("a"), topic="unrelated"),
        *[make_record(8, make_transaction("a"))] * 2,
    ]
    repartitioned_df = repartition_topics(
        make_source_broker(spark, tmp_path, records), str(tmp_path)
    )
    versions_df = with_version_numbers(repartitioned_df).select(
        "old_offset", "version_no"
    )
    assert collect_sorted_rows(versions_df) == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (8, 3),
        (8, 4),
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "record_offset", "reason"
    )
    assert collect_sorted_rows(rejects_df) == [
        (4, "missing_required"),
        (5, "empty"),
        (6, "malformed"),
    ]


def test_repartition_of_empty_topics_returns_no_rows(spark, tmp_path):
    repartitioned_df = repartition_topics(
        make_source_broker(spark, tmp_path, []), str(tmp_path)
    )
    assert collect_sorted_rows(with_version_numbers(repartitioned_df)) == []
