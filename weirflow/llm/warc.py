"""Write WARC archives, deduplicate payloads with revisit records, and resolve those revisits.

Only headers are shuffled. Payloads are streamed from file to file, one record at a time.
"""

import gzip
import io
import itertools
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import from_arrow_schema

from weirflow.llm import storage
from weirflow.llm.frames import LookupTable
from weirflow.llm.tasks import BLOCK_BYTES, map_arrow_batches
from weirflow.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    parse,
    record_id,
    sha1_label,
)
from weirflow.scratch import materialize
from weirflow.session import get_shuffle_partitions

ARCHIVE_GLOB = "*.{warc,warc.gz}"
DEFAULT_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 512
_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "ordinal": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 256 << 20) -> int:
    """Write (page_id, url, html) rows to a new folder as response records and return the count.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null page_id stays
    null. Characters not allowed in a header are percent-encoded. Duplicate rows each get a record,
    other columns are ignored, and empty input writes no files. Each file holds about `file_bytes`
    before compression, but a page is never split across files.
    """
    folder = storage.create_output_folder(pages.sparkSession, folder)
    date = _now()

    def build_response(page: dict, partition_id: int, ordinal: int) -> Record:
        payload = page["payload"] or b""
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id(folder, date, partition_id, ordinal),
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or DEFAULT_URL, safe=string.punctuation
            ),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": sha1_label(payload),
            "Content-Type": "application/http;msgtype=response",
        }
        return Record.of(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (page for batch in batches for page in batch.to_pylist())
        records = (
            build_response(page, partition_id, ordinal)
            for ordinal, page in enumerate(rows)
        )
        sized_records = ((record, len(record.block)) for record in records)
        for file_index, chunk in enumerate(_chunk_by_size(sized_records, file_bytes)):
            yield _write_archive(
                folder, f"part-{partition_id:07d}-{file_index:06d}.warc.gz", date, chunk
            )

    payload = col("html").cast("binary").alias("payload")
    projected = pages.select(
        col("page_id").cast("long"), col("url").cast("binary"), payload
    )
    return _total(map_arrow_batches(projected, write_partition, "records long"))


def read_captures(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record in a folder. A corrupt archive fails the job.

    For responses, `payload_digest` and `payload_bytes` are computed from the content. Revisits use
    their declared digest and have a null size. `payload` is null unless `payloads` is True.
    """

    def iter_captures(path: str) -> Iterator[tuple[dict, int]]:
        for ordinal, record in enumerate(_read_records(path)):
            headers = record.headers()
            if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
                continue
            row = {
                "path": path,
                "ordinal": ordinal,
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "payload_digest": headers.get("warc-payload-digest"),
            }
            if record_type == "response":
                _, payload = record.split()
                row |= {
                    "payload_digest": sha1_label(payload),
                    "payload_bytes": len(payload),
                }
                if payloads:
                    row["payload"] = payload
            yield row, len(row.get("payload", b""))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for chunk in _chunk_by_size(iter_captures(path), BLOCK_BYTES):
                    yield pa.RecordBatch.from_pylist(list(chunk), _CAPTURE_SCHEMA)

    archives = storage.list_files(spark, folder, ARCHIVE_GLOB)
    return map_arrow_batches(
        archives, read_partition, from_arrow_schema(_CAPTURE_SCHEMA).toDDL()
    )


def join_original_captures(captures: DataFrame) -> DataFrame:
    """Join each capture's headers to those of the first response with the same payload digest.

    Responses are ordered by page_id (nulls last), then date, path and ordinal. The first one's
    record_id, page_id, url, date, payload_bytes, path and ordinal are added as `original_*` columns,
    which are null for a revisit with no matching response. Any number of captures may share a payload.
    """
    headers = materialize(captures.drop("payload"), "warc-headers")
    sort_keys = [
        "page_id",
        "date",
        "path",
        "ordinal",
        "record_id",
        "url",
        "payload_bytes",
    ]
    first_response = F.min(
        struct(col("page_id").isNull().alias("unnumbered"), *sort_keys)
    ).alias("first")
    responses = headers.where(col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(first_response)
    original_columns = [
        col("first")[name].alias(f"original_{name}") for name in sort_keys
    ]
    lookup = LookupTable(
        originals.select("payload_digest", *original_columns), "warc-originals"
    )
    return lookup.join(headers, ["payload_digest"], struct("path", "ordinal"), "left")


def deduplicate(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> int:
    """Copy archives to a new folder, deduplicating payloads of at least `min_bytes`.

    Duplicate responses become revisit records with new ids that refer to the first response, and
    existing revisits are updated to refer to it too. Each file gets a new warcinfo record, and each
    record's digest and length are recomputed. Other records are carried over. Returns the number of
    records copied.
    """
    target, date = storage.create_output_folder(spark, target), _now()
    location = struct("path", "ordinal")
    original_location = struct(
        *(col(f"original_{name}").alias(name) for name in ("path", "ordinal"))
    )
    is_eligible = (col("original_payload_bytes") >= min_bytes) | (
        col("record_type") == "revisit"
    )
    reference_columns = [
        "ordinal",
        "payload_digest",
        "original_record_id",
        "original_url",
        "original_date",
    ]
    # Each group holds the duplicates in one archive, so its size is bounded by the file size.
    duplicates = (
        join_original_captures(read_captures(spark, source))
        .where(
            col("original_path").isNotNull()
            & (location != original_location)
            & is_eligible
        )
        .groupBy("path")
        .agg(collect_list(struct(*reference_columns)).alias("repeats"))
    )

    def rewrite_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            references = {
                reference["ordinal"]: reference
                for reference in archive["repeats"] or []
            }
            records = (
                (
                    _to_revisit_record(record, references[ordinal])
                    if ordinal in references
                    else record
                )
                for ordinal, record in enumerate(_read_records(archive["path"]))
                if record.headers().get("warc-type") != "warcinfo"
            )
            filename = archive["path"].rpartition("/")[2]
            filename = filename if filename.endswith(".gz") else f"{filename}.warc.gz"
            yield _write_archive(target, filename, date, records)

    archives = storage.list_files(spark, source, ARCHIVE_GLOB).join(
        duplicates, "path", "left"
    )
    return _total(
        map_arrow_batches(
            archives.repartition(get_shuffle_partitions(spark)),
            rewrite_archives,
            "records long",
        )
    )


def _to_revisit_record(record: Record, reference: dict) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": record_id(record.headers().get("warc-record-id"), "revisit"),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": reference["payload_digest"],
        "WARC-Refers-To": reference["original_record_id"],
        "WARC-Refers-To-Target-URI": reference["original_url"],
        "WARC-Refers-To-Date": reference["original_date"],
        "WARC-Truncated": "length",
    }
    return record.replace(fields, block=record.split()[0])


def _read_records(path: str) -> Iterator[Record]:
    with storage.open_file(path) as raw:
        stream = io.BufferedReader(raw)
        yield from parse(gzip.open(stream) if path.endswith(".gz") else stream)


def _write_archive(
    folder: str, filename: str, date: str, records: Iterable[Record]
) -> pa.RecordBatch:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(folder, date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record.of(
        fields, b"software: weirflow\r\nformat: WARC File Format 1.1\r\n"
    )
    count = 0
    with storage.create_file(f"{folder}/{filename}") as stream:
        stream.write(warcinfo.to_member(None))
        for record in records:
            stream.write(record.to_member(fields["WARC-Record-ID"]))
            count += 1
    return pa.record_batch({"records": [count]})


def _chunk_by_size[T](
    sized_records: Iterable[tuple[T, int]], chunk_bytes: int
) -> Iterator[Iterator[T]]:
    """Split a stream of (record, size in bytes) pairs into lazy chunks of about `chunk_bytes`."""
    offset = 0

    def assign_chunk(item: tuple[T, int]) -> int:
        nonlocal offset
        chunk_index, offset = offset // chunk_bytes, offset + item[1] + _HEADER_BYTES
        return chunk_index

    return (
        (record for record, _ in chunk)
        for _, chunk in itertools.groupby(sized_records, assign_chunk)
    )


def _total(record_counts: DataFrame) -> int:
    return record_counts.agg(F.sum("records")).first()[0] or 0


def _now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
