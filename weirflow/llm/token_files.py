"""Read and write Huffman-encoded token files, sorted by ascending `doc_id`.

A single Huffman code is built from corpus-wide token frequencies. Documents are encoded before
sorting, so the only large shuffle moves compressed data. An output folder contains `part-*.tokens`
files, whose names sort in document order, and the Parquet table `_index/files` with each file's
offset in the token stream.

Each file can be decoded independently. File layout (all integers are little-endian):

    header       magic bytes, vocabulary size, document count, block count
    lengths      one-byte code length per vocabulary id; these define the canonical Huffman code
    documents    doc_id, null flag, token count, encoded size in bytes, CRC-32 of the encoded bytes
    checkpoints  starting bit offset of each block of up to 256 tokens within a document
    codes        encoded token ids
"""

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from weirflow.llm import arrays, storage
from weirflow.llm.frames import with_exclusive_prefix_sum
from weirflow.llm.huffman import HuffmanCode, block_counts, code_lengths
from weirflow.llm.tasks import map_arrow_batches
from weirflow.scratch import ScratchTable, materialize
from weirflow.session import default_settings, get_shuffle_partitions

MAGIC = b"WFTOKEN1"
_HEADER = struct.Struct("<8sQQQ")
_DOCUMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("is_null", "?"),
        ("ids", "<i8"),
        ("bytes", "<i8"),
        ("crc", "<u4"),
    ]
)
_BLOCKS_PER_BATCH = 8192


def write_tokens(
    docs: DataFrame,
    folder: str,
    dtype: str = "<u4",
    max_bits: int = 20,
    file_bytes: int = 32 << 20,
) -> None:
    """Write (doc_id, ids) rows to a new folder, where `ids` is the raw bytes of a `dtype` array.

    All rows are written, including duplicates. Null `ids` are treated as empty, and other columns
    are ignored. Null `doc_id`s sort last, and ties are broken by the hash of `ids`. Documents are
    never split, so a file can exceed `file_bytes` by one document. Empty input writes no token files.
    """
    spark = docs.sparkSession
    folder = storage.create_output_folder(spark, folder)
    # The unique serial number lets heavily duplicated rows be spread across partitions.
    projected = docs.select(
        col("doc_id").cast("long"),
        coalesce("ids", lit(b"")).alias("ids"),
        monotonically_increasing_id().alias("serial"),
    )
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        ids_table = ScratchTable(projected, "token-ids")
    lengths = code_lengths(_count_ids(ids_table.rows, dtype), max_bits)

    sort_keys = [asc_nulls_last("doc_id"), "tie", "serial"]
    # Materialize the encoded rows: range partitioning reads them twice, first to sample boundaries.
    with_tiebreaker = ids_table.rows.withColumn("tie", xxhash64("ids"))
    encoded_table = ScratchTable(
        _encode(with_tiebreaker, dtype, lengths), "token-codes"
    )
    ids_table.discard()
    sorted_docs = encoded_table.rows.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = materialize(
        _write_files(sorted_docs, folder, lengths, file_bytes), "token-files"
    )
    encoded_table.discard()
    index = with_exclusive_prefix_sum(
        files, "start", "n_tokens", [], shiftright("task", 8), ["file"]
    )
    index.drop("task").write.parquet(f"{folder}/_index/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every stored document.

    `start` is the total token count of all preceding documents, and `ids` holds little-endian
    unsigned 32-bit integers. A truncated file or corrupt encoded data fails the job.
    """
    folder = storage.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(f"{folder}/{entry['file']}", entry["start"])

    index = spark.read.parquet(f"{folder}/_index/files").repartition(
        get_shuffle_partitions(spark)
    )
    return map_arrow_batches(
        index, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_file(path: str, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches with a bounded block count. Does not require Spark."""
    with storage.open_file(path) as stream:
        magic, vocab_size, num_docs, num_blocks = _HEADER.unpack(
            stream.read(_HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(np.frombuffer(stream.read(vocab_size), np.uint8, vocab_size))
        doc_table = np.frombuffer(
            stream.read(num_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE, num_docs
        )
        checkpoints = np.frombuffer(stream.read(8 * num_blocks), "<i8", num_blocks)
        token_offsets, byte_offsets, block_offsets = map(
            arrays.offsets_of,
            (doc_table["ids"], doc_table["bytes"], block_counts(doc_table["ids"])),
        )
        for batch_slice in arrays.iter_batch_slices(
            np.diff(block_offsets), _BLOCKS_PER_BATCH
        ):
            rows = doc_table[batch_slice]
            data = stream.read(int(rows["bytes"].sum()))
            if (
                _checksums(data, arrays.offsets_of(rows["bytes"]))
                != rows["crc"].tolist()
            ):
                raise ValueError(f"{path} is damaged")
            bit_offsets = checkpoints[
                block_offsets[batch_slice.start] : block_offsets[batch_slice.stop]
            ]
            ids = code.decode(
                data, bit_offsets - 8 * byte_offsets[batch_slice.start], rows["ids"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        rows["doc_id"].copy(), mask=rows["is_null"].copy()
                    ),
                    "start": start + token_offsets[batch_slice],
                    "n_tokens": rows["ids"].copy(),
                    "ids": arrays.to_binaries(
                        ids.astype("<u4"), arrays.offsets_of(rows["ids"])
                    ),
                }
            )


def _checksums(data: bytes | np.ndarray, offsets: np.ndarray) -> list[int]:
    return [
        zlib.crc32(data[start:stop])
        for start, stop in itertools.pairwise(offsets.tolist())
    ]


def _count_ids(docs: DataFrame, dtype: str) -> np.ndarray:
    """Count occurrences of each token id. The driver collects at most one row per vocabulary id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(arrays.from_binaries(batch["ids"], dtype)[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = map_arrow_batches(
        docs.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


def _encode(docs: DataFrame, dtype: str, lengths: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            ids, offsets = arrays.from_binaries(batch["ids"], dtype)
            data, byte_offsets, checkpoints = code.encode(ids, offsets)
            block_offsets = arrays.offsets_of(block_counts(np.diff(offsets)))
            yield (
                batch.select(["doc_id", "tie", "serial"])
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column(
                    "checkpoints", arrays.to_binaries(checkpoints, block_offsets)
                )
                .append_column("codes", arrays.to_binaries(data, byte_offsets))
            )

    schema = "doc_id long, tie long, serial long, n_tokens long, checkpoints binary, codes binary"
    return map_arrow_batches(docs, encode_partition, schema)


def _write_files(
    encoded_docs: DataFrame, folder: str, lengths: np.ndarray, file_bytes: int
) -> DataFrame:
    """Write token files. File boundaries depend only on row sizes, so task retries are idempotent."""

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["codes"]).to_numpy() + _DOCUMENT_DTYPE.itemsize
            )
            offsets = total_bytes + arrays.offsets_of(sizes)
            runs = np.unique(
                offsets[:-1] // file_bytes, return_index=True, return_counts=True
            )
            yield from (
                (file_index, batch.slice(start, count))
                for file_index, start, count in zip(*runs)
            )
            total_bytes = offsets[-1]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, chunks in itertools.groupby(
            split_by_file(batches), lambda item: item[0]
        ):
            rows = pa.concat_batches([chunk for _, chunk in chunks])
            filename = f"part-{partition_id:07d}-{file_index:06d}.tokens"
            _write_file(f"{folder}/{filename}", rows, lengths)
            num_tokens = pc.sum(rows["n_tokens"]).as_py()
            yield pa.record_batch(
                {"task": [partition_id], "file": [filename], "n_tokens": [num_tokens]}
            )

    return map_arrow_batches(
        encoded_docs, write_partition, "task long, file string, n_tokens long"
    )


def _write_file(path: str, batch: pa.RecordBatch, lengths: np.ndarray) -> None:
    data, byte_offsets = arrays.from_binaries(batch["codes"], np.uint8)
    relative_checkpoints, block_offsets = arrays.from_binaries(
        batch["checkpoints"], np.int64
    )
    checkpoints = (
        relative_checkpoints
        + 8 * byte_offsets[arrays.offsets_to_row_indices(block_offsets)]
    )
    doc_table = np.zeros(len(batch), _DOCUMENT_DTYPE)
    doc_table["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    doc_table["is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    doc_table["ids"] = batch["n_tokens"].to_numpy()
    doc_table["bytes"] = np.diff(byte_offsets)
    doc_table["crc"] = _checksums(data, byte_offsets)
    with storage.create_file(path) as stream:
        stream.write(
            _HEADER.pack(MAGIC, len(lengths), len(doc_table), len(checkpoints))
        )
        for section in (lengths, doc_table, checkpoints.astype("<i8"), data):
            stream.write(section.tobytes())
