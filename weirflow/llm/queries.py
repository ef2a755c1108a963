"""Corpus operators with their production settings, exposed as functions of (spark, folder).

The folder contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic) for a subset of them, `embeddings` (vec_id, embedding) and `pages` (page_id, url,
html). Intermediate files are written to a scratch folder on shared storage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    substring_index,
    when,
)

from weirflow.llm import token_files, warc
from weirflow.llm.byte_bpe import ByteBpe, read_ranks
from weirflow.llm.frames import LookupTable, with_struct_fields, assign_fold
from weirflow.llm.language import LanguageModel
from weirflow.llm.licences import scan_licences
from weirflow.llm.mixing import mix_sources
from weirflow.llm.near_duplicates import NearDuplicates
from weirflow.llm.neighbours import NeighbourIndex
from weirflow.llm.quality import QualityModel
from weirflow.llm.suffix_tree import SuffixTree
from weirflow.llm.tokenizing import PackedTokenizer
from weirflow.scratch import scratch_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _vocabulary_path(name: str, tokenizer_folder: str | None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score document quality, using those labelled good and not toxic as the trusted set."""
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    trusted_ids = LookupTable(
        trusted_labels.select("doc_id", lit(True).alias("trusted")).distinct(),
        "trusted",
    )
    flagged_docs = trusted_ids.join(
        docs.select("doc_id", "text"), ["doc_id"], "text", "left"
    )
    return QualityModel.fit(flagged_docs, col("trusted")).judge(docs)


def encode_and_decode(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Add byte-level BPE token `ids`, the `decoded` bytes, digests of both, and the token count."""
    bpe = ByteBpe(
        docs.sparkSession, read_ranks(_vocabulary_path(BYTE_RANKS, tokenizer_folder))
    )
    return with_struct_fields(docs, bpe.round_trip("text")).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest to each vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return NeighbourIndex(vectors).search(vectors.filter(col("vec_id") % 50 == 0), k=5)


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate them, and read back each page's metadata."""
    crawl_folder = scratch_folder(spark, "crawl")
    dedup_folder = scratch_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), crawl_folder)
    warc.deduplicate(spark, crawl_folder, dedup_folder)
    return warc.join_original_captures(warc.read_captures(spark, dedup_folder)).select(
        "page_id",
        col("original_payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original_page_id")).alias(
            "refers_to"
        ),
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and digests of both results."""
    round_tripped = encode_and_decode(
        table(spark, folder, "documents"), tokenizer_folder
    )
    return round_tripped.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def huffman_token_files(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read back offsets and checksums."""
    vocabulary_path = _vocabulary_path(WORD_VOCABULARY, tokenizer_folder)
    tokenizer = PackedTokenizer(spark, vocabulary_path, END_OF_DOCUMENT, by_word=True)
    tokenized = table(spark, folder, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    output_folder = scratch_folder(spark, "tokens")
    token_files.write_tokens(tokenized, output_folder, tokenizer.dtype)
    stored_tokens = token_files.read_tokens(spark, output_folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition and symbol counts, log-likelihood ratio and `kept` flag."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = judge_quality(docs, table(spark, folder, "labels"))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best matching licence, the matched passage, and all licences found."""
    return scan_licences(table(spark, folder, "documents")).select(
        "doc_id",
        "licence",
        "dice",
        get("matches", 0)["passage"].alias("passage"),
        array_join("licences", ",").alias("licences"),
    )


def temperature_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized training schedule that rebalances sources by temperature sampling."""
    schedule = mix_sources(table(spark, folder, "documents"))
    return schedule.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "progress"
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on nine of ten folds."""
    docs = table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    tree = SuffixTree.fit(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, keyed by its minimum doc_id."""
    return NearDuplicates(table(spark, folder, "documents")).classes()
