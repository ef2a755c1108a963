"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes (spark, docs, sf_dir) and fits any models or statistics it needs on `docs`, the
output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from weirflow.llm.language import LanguageModel
from weirflow.llm.mixing import mix_sources
from weirflow.llm.near_duplicates import NearDuplicates
from weirflow.llm.queries import encode_and_decode, judge_quality, table
from weirflow.scratch import ScratchTable


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the full row into a `row` struct to avoid name clashes."""
    return docs.select(*required_cols, struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or unlike the good examples in `labels`."""
    scored_df = judge_quality(
        _pack_rows(docs, "doc_id", "text"), table(spark, sf_dir, "labels")
    )
    return scored_df.filter("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified with confidence."""
    predictions_df = LanguageModel.fit(docs).identify(_pack_rows(docs, "text"))
    return predictions_df.filter("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of exact and near duplicates."""
    return NearDuplicates(docs).survivors()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count."""
    return mix_sources(_pack_rows(docs, "doc_id", "text", "source")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each sampled document as byte-level token ids, with digests to verify the round trip."""
    encoded_df = encode_and_decode(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to shared storage and reading it back."""
    docs = table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
