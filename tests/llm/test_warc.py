"""Tests for WARC serialization and round trips. All pages and corrupt inputs are synthetic."""

import gzip
import io

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_df, add_conflicting_columns
from weirflow.llm import warc
from weirflow.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    parse,
    sha1_label,
)

TEXT_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def read_warc_records(directory) -> list[Record]:
    archives = (
        gzip.decompress(path.read_bytes()) for path in sorted(directory.glob("*.gz"))
    )
    return [record for content in archives for record in parse(io.BytesIO(content))]


@pytest.fixture
def crawl(spark, tmp_path) -> str:
    rows = [
        (7, "http://example.com/copy", TEXT_WITH_WARC_HEADER),
        (3, "http://example.com/é x\r\nWARC-Type: forged", TEXT_WITH_WARC_HEADER),
        (5, None, "ab"),
        (6, "http://example.com/small", "ab"),
    ]
    pages = add_conflicting_columns(
        make_df(spark, rows, "pages"), "payload", "path", "records"
    )
    assert warc.write_archives(pages, str(tmp_path / "my crawl"), file_bytes=1) == 4
    return str(tmp_path / "my crawl")


def test_revisit_has_new_headers_referencing_original_response(spark, tmp_path, crawl):
    assert warc.deduplicate(spark, crawl, str(tmp_path / "out")) == 4
    records = read_warc_records(tmp_path / "out")
    by_page_id = {record.headers().get("warc-page-id"): record for record in records}
    original = by_page_id["3"].headers()
    revisit = by_page_id["7"].headers()

    assert (
        by_page_id["3"].split()[1] == TEXT_WITH_WARC_HEADER.encode()
        and by_page_id["7"].split()[1] == b""
    )
    assert (
        original["warc-target-uri"]
        == "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    )
    assert (
        revisit["warc-type"] == "revisit"
        and revisit["warc-profile"] == IDENTICAL_PAYLOAD_PROFILE
    )
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-refers-to-target-uri"] == original["warc-target-uri"]
    assert revisit["warc-payload-digest"] == sha1_label(TEXT_WITH_WARC_HEADER.encode())
    assert len({record.headers()["warc-record-id"] for record in records}) == 8
    for warcinfo, record in zip(records[::2], records[1::2]):
        assert (
            record.headers()["warc-warcinfo-id"] == warcinfo.headers()["warc-record-id"]
        )
        assert record.headers()["warc-block-digest"] == sha1_label(record.block)


def test_deduplicate_skips_small_payloads_and_is_idempotent(spark, tmp_path, crawl):
    expected = [(3, TEXT_WITH_WARC_HEADER.encode()), (5, b"ab"), (6, b"ab"), (7, None)]
    for source, target in (
        (crawl, tmp_path / "once"),
        (tmp_path / "once", tmp_path / "twice"),
    ):
        warc.deduplicate(spark, str(source), str(target), min_bytes=3)
        captures = warc.read_captures(spark, str(target), payloads=True)
        assert_same_rows(captures.select("page_id", "payload"), expected)


def test_passes_through_other_record_types_and_leaves_orphan_revisit_unresolved(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: request\r\nNote: two\r\n lines\r\n"
        b"content-length: 3\r\n\r\nGET\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:X\r\n"
        b"Content-Length: 0\r\n\r\n"
    )
    warc.deduplicate(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    _, request, _ = read_warc_records(tmp_path / "out")
    assert (request.block, request.headers()["note"]) == (b"GET", "two lines")
    resolved_df = warc.join_original_captures(
        warc.read_captures(spark, str(tmp_path / "out"))
    )
    assert collect_sorted_rows(
        resolved_df.select("record_type", "original_record_id")
    ) == [("revisit", None)]


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_parse_rejects_corrupt_archives(content):
    with pytest.raises(ValueError):
        list(parse(io.BytesIO(content)))
