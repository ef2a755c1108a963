"""Tests for reading CSV exports. All malformed lines are synthetic."""

import pytest

from tests.compare import assert_same_rows, collect_dicts
from tests.rows import timestamp_at, block, csv_line, make_transaction
from weirflow.jobs.quarantine import get_rejected_lines, validate_exports
from weirflow.schemas import BLOCKS, TRANSACTIONS
from weirflow.sources import exports
from weirflow.sources.tables import Table
from weirflow.streaming.sinks import LiveView

HEADER = ",".join(TRANSACTIONS.columns)


def read(spark, path, **options) -> list[dict]:
    return collect_dicts(exports.read_export(spark, str(path), TRANSACTIONS, **options))


def test_values_round_trip_unchanged(spark, tmp_path):
    row = make_transaction(
        " Padded ",
        value=10**38 - 1,
        gas_price=2**63 - 1,
        input='a,"b"\\ é' + "0" * 120_000,
        block_timestamp=timestamp_at(microseconds=123456),
    )
    (tmp_path / "one.csv").write_text(csv_line(row), encoding="utf-8")
    assert read(spark, tmp_path / "one.csv") == [row]


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        csv_line(make_transaction("a", gas="n/a")) + ",extra",
        "",
        "   ",
        'b,"7",,""',
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    partial_row = {**dict.fromkeys(TRANSACTIONS.columns), "hash": "b", "nonce": 7}
    assert read(spark, tmp_path) == [make_transaction("a", gas=None), partial_row]


def test_tab_only_lines_are_rows_in_batch_streaming_and_validation(spark, tmp_path):
    (tmp_path / "one.csv").write_text("\t\n  \n\n \t \n")
    expected = [
        {**dict.fromkeys(TRANSACTIONS.columns), "hash": text} for text in ("\t", " \t ")
    ]
    live_view = LiveView(exports.stream_export(spark, str(tmp_path), TRANSACTIONS))
    assert (
        read(spark, tmp_path)
        == collect_dicts(live_view.catch_up(str(tmp_path / "log")))
        == expected
    )
    assert (
        get_rejected_lines(
            exports.read_lines(spark, str(tmp_path)), TRANSACTIONS
        ).count()
        == 2
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_number}\n" for line_number in range(1, 901))
        )
    expected = [(name, n, str(n)) for name in ("a.csv", "b.csv") for n in range(1, 901)]
    assert_same_rows(exports.read_numbered_lines(session, str(tmp_path)), expected)


@pytest.mark.parametrize("header, hashes", [(False, ["hash", "a"]), (True, ["a"])])
def test_skips_header_only_when_option_is_set(spark, tmp_path, header, hashes):
    (tmp_path / "one.csv").write_text(
        f"{HEADER}\r\n{csv_line(make_transaction('a'))}\r\n"
    )
    assert [row["hash"] for row in read(spark, tmp_path, header=header)] == hashes


def test_reads_only_csv_files_from_directory(spark, tmp_path):
    for name in ("a.csv", "b.csv", "c.csv.tmp", "notes.txt"):
        (tmp_path / name).write_text(csv_line(make_transaction(name)))
    assert sorted(row["hash"] for row in read(spark, tmp_path)) == ["a.csv", "b.csv"]
    assert [row["hash"] for row in read(spark, tmp_path / "b*")] == ["b.csv"]


def test_validation_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid_block = block("a")
    invalid_line = csv_line(block("b", nonce=None, number="pending"))
    export_path = tmp_path / "blocks 1+2.csv"
    export_path.write_text(
        "\n".join([csv_line(valid_block), "", invalid_line, ",".join(BLOCKS.columns)])
    )

    lines = exports.read_lines(spark, str(export_path))
    quarantine = validate_exports([(BLOCKS, lines)], str(tmp_path / "out"))

    assert collect_dicts(Table(spark, str(tmp_path / "out/blocks")).read()) == [
        valid_block
    ]
    expected = [
        ("blocks", export_path.name, invalid_line, "number,nonce", False),
        (
            "blocks",
            export_path.name,
            ",".join(BLOCKS.columns),
            "timestamp,number",
            True,
        ),
    ]
    assert_same_rows(quarantine.read(), expected)
