"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Texts that share a band get an edge if their probability Jaccard similarity meets the threshold,
and clusters are the connected components. No such connection is missed, even though buckets are
never expanded into all pairs:

1. Identical texts are deduplicated into one node.
2. Every member of a bucket is verified against the bucket's pivot, its most central member. This
   resolves a group of duplicates of any size in linear time.
3. Members of buckets that still span several clusters go through an exact prefix filter, and only
   the remaining candidate pairs are verified. Texts that merely share a long passage, and clear
   outliers of a large cluster, are pruned without generating pairs. Only texts right at the
   similarity threshold of a cluster are compared with a subset of it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from weirflow.llm.arrays import (
    splitmix64,
    offsets_to_row_indices,
    row_sums,
    iter_batch_slices,
    to_lists,
)
from weirflow.llm.frames import LookupTable
from weirflow.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from weirflow.llm.tasks import arrow_batch_column
from weirflow.operators.components import connected_components
from weirflow.scratch import keeping_last_table, materialize
from weirflow.session import get_shuffle_partitions

_ROUNDING_TOLERANCE = 1e-9
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings: count-weighted shingles of `width` words, and `bands` bands of `rows` hashes.

    By default a pair at the threshold shares no band with probability (1 - 0.8^6)^32 < 0.0001.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        shingles = Shingles.of(texts, self.width)
        num_hashes = self.bands * self.rows
        batches = iter_batch_slices(
            np.diff(shingles.offsets) + num_hashes, _SHINGLES_PER_BATCH
        )
        signatures = np.concatenate(
            [compute_signatures(shingles.texts(batch), num_hashes) for batch in batches]
        )
        band_keys = np.tile(np.arange(self.bands, dtype=np.uint64), len(texts))
        for row in signatures.reshape(-1, self.rows).T:
            band_keys = splitmix64(band_keys + row)
        return to_lists(
            band_keys.view(np.int64), self.bands * np.arange(len(texts) + 1)
        )

    def are_near(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        encoded = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
        shingles = Shingles.of(encoded.dictionary, self.width)
        text_shingles = [
            shingles.texts(slice(i, i + 1)) for i in encoded.indices.to_pylist()
        ]
        similarities = map(
            probability_jaccard, text_shingles[: len(left)], text_shingles[len(left) :]
        )
        return pa.array(
            [value >= self.threshold - _ROUNDING_TOLERANCE for value in similarities],
            pa.bool_(),
        )

    def weighted(self, texts: pa.Array) -> pa.ListArray:
        hashes, weights, offsets = Shingles.of(texts, self.width)
        fields = [
            hashes.view(np.int64),
            weights,
            row_sums(weights, offsets)[offsets_to_row_indices(offsets)],
        ]
        return to_lists(
            pa.StructArray.from_arrays(fields, ["shingle", "weight", "total"]), offsets
        )


class NearDuplicates:
    """Near-duplicate clusters of the rows of `docs`, based on their full, untruncated `text`.

    Case and whitespace differences are ignored. A text shorter than a shingle matches only the
    same words, so null, empty and blank texts form one cluster. The threshold is inclusive.
    Only `doc_id` and `text` are used, and empty input produces no clusters.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        buckets = arrow_batch_column(similarity.buckets, "array<long>", "text").alias(
            "buckets"
        )
        sketches = materialize(
            docs.select("doc_id", _text_digest(), buckets), "sketches"
        )
        with keeping_last_table():
            cluster_lookup = _build_cluster_lookup(
                _assign_components(_deduplicate_texts(sketches), docs, similarity)
            )
        self._docs = docs
        self._rows = cluster_lookup.join(
            sketches.drop("buckets"), ["digest"], "doc_id", "left"
        )

    def classes(self) -> DataFrame:
        """Return (doc_id, class_id, class_size) for every row, including duplicate rows.

        `class_id` is the cluster's minimum doc_id, and is null only if all its doc_ids are null.
        """
        return self._rows.select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate `docs` to exactly one full row per cluster, one with its minimum doc_id."""
        is_canonical = expr("doc_id <=> class_id AND digest = class_digest").alias(
            "leads"
        )
        key_counts = (
            self._rows.filter("class_size > 1")
            .groupBy(_document_key("digest"), is_canonical)
            .count()
        )
        duplicate_keys = LookupTable(
            key_counts.filter("NOT leads OR count > 1").drop("count"), "surplus"
        )
        repeated_canonical_keys = LookupTable(
            duplicate_keys.rows.filter("leads"), "surplus"
        )

        keyed_rows = self._docs.select(
            struct("*").alias("row"), _document_key(_text_digest())
        )
        unique_rows = duplicate_keys.join(
            keyed_rows, ["identity"], spark_partition_id(), "anti"
        )
        repeated_rows = repeated_canonical_keys.join(
            keyed_rows, ["identity"], spark_partition_id()
        )
        deduplicated_rows = repeated_rows.groupBy("identity").agg(
            min_by("row", to_json("row")).alias("row")
        )
        return unique_rows.unionByName(deduplicated_rows).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(coalesce(col("text"), lit("")), 256)).alias("digest")


def _document_key(digest: Column | str) -> Column:
    """Build a non-null join key from digest and doc_id, so copies with different ids differ."""
    doc_id_str = coalesce(col("doc_id").cast("string"), lit(""))
    return concat(digest, doc_id_str.cast("binary")).alias("identity")


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one row per digest, with a unique `node` id, its minimum doc_id and its row count."""
    nodes = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def _assign_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each node with its connected `component` in the graph of verified edges."""
    members = _find_shared_buckets(nodes)
    verifier = _SimilarityVerifier(_build_text_lookup(members, nodes, docs), similarity)
    pivot_edges = verifier.links(
        _with_pivots(members).filter("node != pivot").select("pivot", "node")
    )
    labels = LookupTable(connected_components(pivot_edges), "classes")
    cross_cluster_edges = verifier.links(
        verifier.doubtful_pairs(_find_unresolved_nodes(members, labels))
    )
    if not cross_cluster_edges.isEmpty():
        labels = LookupTable(
            connected_components(cross_cluster_edges.union(labels.rows)), "classes"
        )
    return _with_component_labels(nodes.drop("buckets"), labels)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node) for multi-node buckets; `company` sums their sizes for each node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = LookupTable(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = bucket_sizes.join(entries, ["bucket"], "node").select(
        "bucket", "node", total_bucket_size
    )
    return materialize(members, "bucket-members")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's `pivot`: the node with the highest `company`, a proxy for centrality."""
    pivot = max_by("node", struct("company", "node")).alias("pivot")
    return LookupTable(members.groupBy("bucket").agg(pivot), "pivots").join(
        members, ["bucket"], "node"
    )


def _build_text_lookup(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> LookupTable:
    """Build a (node, text) lookup for the members of shared buckets; no other text is stored."""
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = LookupTable(
        candidates.select("node", _document_key("digest")), "candidates"
    )
    texts = docs.select(_document_key(_text_digest()), "text")
    candidate_texts = candidates.join(texts, ["identity"], spark_partition_id())
    return LookupTable(
        candidate_texts.select("node", "text").distinct(), "candidate-texts"
    )


def _with_component_labels(df: DataFrame, labels: LookupTable) -> DataFrame:
    """Add each node's `component`. An isolated node is flagged `alone` and is its own component."""
    joined = labels.join(df, ["node"], "node", "left")
    is_isolated = col("component").isNull()
    return joined.withColumns(
        {"alone": is_isolated, "component": coalesce("component", "node")}
    )


def _build_cluster_lookup(nodes: DataFrame) -> LookupTable:
    """Map each digest in a multi-row cluster to the cluster's size and canonical row."""
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    clusters = nodes.groupBy("component").agg(
        canonical, F.sum("copies").alias("class_size")
    )
    duplicate_clusters = clusters.filter("class_size > 1").selectExpr(
        "component",
        "first.doc_id AS class_id",
        "first.digest AS class_digest",
        "class_size",
    )
    clustered_nodes = LookupTable(duplicate_clusters, "classes").join(
        nodes, ["component"], "node"
    )
    return LookupTable(
        clustered_nodes.select("digest", "class_id", "class_digest", "class_size"),
        "classes",
    )


def _find_cross_cluster_keys(df: DataFrame, key: str) -> LookupTable:
    """Find the values of `key` that span multiple clusters, with their row count as `holders`."""
    spans_clusters = (F.min("component") != F.max("component")).alias("shared")
    key_stats = df.groupBy(key).agg(spans_clusters, count("*").alias("holders"))
    return LookupTable(key_stats.filter("shared").drop("shared"), f"shared-{key}s")


def _find_unresolved_nodes(members: DataFrame, labels: LookupTable) -> DataFrame:
    """Return (node, component, alone) for nodes that share a bucket with another cluster."""
    members = _with_component_labels(members, labels)
    unresolved = _find_cross_cluster_keys(members, "bucket").join(
        members, ["bucket"], "node"
    )
    return unresolved.select("node", "component", "alone").distinct()


@dataclass(frozen=True)
class _SimilarityVerifier:
    texts: LookupTable
    similarity: SimilarityConfig

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs that meet the similarity threshold as (source, target) edges."""
        pairs = materialize(pairs.toDF("source", "target").distinct(), "pairs")
        for side, other_side in (("source", "target"), ("target", "source")):
            pairs = self.texts.join(
                pairs.withColumn("node", col(side)), ["node"], other_side
            )
            pairs = pairs.withColumnRenamed("text", f"{side}_text")
        is_similar = arrow_batch_column(
            self.similarity.are_near, "boolean", "source_text", "target_text"
        )
        return materialize(pairs.filter(is_similar).select("source", "target"), "links")

    def doubtful_pairs(self, nodes: DataFrame) -> DataFrame:
        """Return all cross-cluster candidate pairs of `nodes` that could meet the threshold.

        Define a text's odds as the ratio of its unshared to its shared weight with another text.
        Two texts with odds a and b have a similarity of at most 1 / (1 + a + b). At their rarest
        shared shingle, three counts per text give a lower bound on both odds. Texts with the same
        counts at a shingle form a cohort, and the bound is checked per pair of cohorts, not texts.
        """
        prefixes = self._prefixes(nodes)
        cohorts = prefixes.drop("node").distinct()
        other_cohorts = cohorts.toDF(
            *(c if c == "shingle" else f"other_{c}" for c in cohorts.columns)
        )

        def min_odds(side: str) -> Column:
            unmatched = col(f"{side}kinds") - least("kinds", "other_kinds")
            return col(f"{side}total") / (col(f"{side}rest") - unmatched) - 1

        cohort_pairs = (
            LookupTable(other_cohorts, "cohorts")
            .join(cohorts, ["shingle"], "cohort")
            .filter("cohort <= other_cohort AND (family = other_family) IS NOT TRUE")
            .filter(
                1 / (1 + min_odds("") + min_odds("other_"))
                >= self.similarity.threshold - _ROUNDING_TOLERANCE
            )
            .select("cohort", "other_cohort")
        )
        probe_nodes = LookupTable(cohort_pairs, "cohorts").join(
            prefixes, ["cohort"], "node"
        )
        probe_nodes = LookupTable(
            probe_nodes.select("other_cohort", "node").toDF("cohort", "seeker"),
            "seekers",
        )
        candidate_pairs = probe_nodes.join(prefixes, ["cohort"], "node").filter(
            "seeker != node"
        )
        return candidate_pairs.select(
            least("seeker", "node"), greatest("seeker", "node")
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each node's shingles that could be the rarest it shares with a near-duplicate.

        `rest` is the total weight, and `kinds` the count, of this shingle and all the node's more
        frequent ones.
        """
        texts = self.texts.rows.repartition(
            get_shuffle_partitions(nodes.sparkSession), "node"
        )
        schema = "array<struct<shingle: long, weight: long, total: long>>"
        weighted_shingles = inline(
            arrow_batch_column(self.similarity.weighted, schema, "text")
        )
        shingles = texts.join(nodes, "node").select(*nodes.columns, weighted_shingles)
        shingles = materialize(shingles, "shingles")

        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), "shingle"
        )
        cohort_columns = ["shingle", "total", "rest", "kinds", "family"]
        return materialize(
            _find_cross_cluster_keys(shingles, "shingle")
            .join(shingles, ["shingle"], "node")
            .withColumn("rest", F.sum("weight").over(frequency_window))
            .withColumn("kinds", row_number().over(frequency_window))
            .filter(
                col("rest") / col("total")
                >= self.similarity.threshold - _ROUNDING_TOLERANCE
            )
            .withColumn("family", when(~col("alone"), col("component")))
            .select("node", *cohort_columns, xxhash64(*cohort_columns).alias("cohort")),
            "prefixes",
        )
