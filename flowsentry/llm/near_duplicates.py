"""Near-duplicate detection with MinHash LSH.

1. Sketch each text once, and deduplicate identical shingle sets to one representative.
2. Assign representatives with a matching signature band to the same bucket.
3. Generate candidate pairs as a star graph per bucket, with an edge from the most central member
   to every other. This yields fewer candidates than bucket entries, regardless of bucket size.
4. Verify candidates against their full shingle sets, and compute connected components.
5. A star misses a match between two members that are both dissimilar to its centre, so run an
   exact prefix-filter join on the members of buckets that still span multiple components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm import frames
from flowsentry.llm.components import connected_components, relabel
from flowsentry.llm.frames import Materialiser, document_id, document_text, join_summary
from flowsentry.llm.minhash import PARITY_WORDS, ShingleSets
from flowsentry.sources.parquet import materialize, scratch_tables

MAX_BAND_ROWS = 16
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    The number of rows per band is the largest for which a pair exactly at the threshold shares no
    bucket with probability at most ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not self.band_rows:
            raise ValueError("this threshold and miss rate need more bands")

    @property
    def band_rows(self) -> int:
        row_counts = range(1, MAX_BAND_ROWS + 1)
        return sum(
            (1 - self.threshold**rows) ** self.bands <= self.miss_rate
            for rows in row_counts
        )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check if ``overlap`` shared shingles meet the Jaccard threshold, in integer arithmetic."""
        min_jaccard = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * min_jaccard.denominator
            >= (size + other_size - overlap) * min_jaccard.numerator
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts with no words never match. Neither do rows with a null id, which are kept with a null
    component. Rows that share an id form a single node with the edges of all their texts.
    """
    with scratch_tables(documents.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(_compute_sketches(documents, similarity))
        is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
        sketch_aggs = (
            F.first(name).alias(name) for name in ("size", "parity", "buckets")
        )
        digest_groups = sketches.where(is_eligible).groupBy("digest")
        representatives = checkpoint(
            digest_groups.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )
        components = _find_components(
            documents, representatives, similarity, checkpoint
        )

        clusters = representatives.select("digest", F.col("doc_id").alias("component"))
        clusters = relabel(clusters, "component", components)
        component = F.when(is_eligible, F.col("component")).otherwise(F.col("doc_id"))
        return materialize(
            sketches.join(clusters, "digest", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the input rows that ``cluster_near_duplicates`` marks as ``kept``, unchanged."""
    duplicate_ids = _select_filter_ids(
        cluster_near_duplicates(documents, similarity).where("NOT kept")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each member of a ``bucket`` with its centre, whose columns are prefixed with ``other_``.

    The centre is the member with the largest total size across its buckets (``company``), a proxy
    for being closest to the text that the others were copied from.
    """
    sort_key = F.struct(-F.col("company"), "doc_id")
    centres = members.groupBy("bucket").agg(
        F.min_by(F.struct("*"), sort_key).alias("centre")
    )
    centres = _with_other_prefix(centres.select("centre.*"))
    return members.join(centres, F.expr("bucket = other_bucket AND doc_id != other_id"))


def _select_filter_ids(materialized_df: DataFrame) -> DataFrame:
    """Select ids for a filtering join, broadcasting small sets to avoid shuffling the corpus."""
    ids = materialized_df.select("doc_id")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _compute_sketches(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def sketch_texts(texts: pa.Array, ids: pa.Array) -> tuple:
        shingle_sets = ShingleSets(texts, similarity.shingle_words)
        buckets = shingle_sets.buckets(similarity.bands, similarity.band_rows)
        return (
            ids,
            shingle_sets.sizes,
            shingle_sets.digests(),
            shingle_sets.parities(),
            buckets,
        )

    output_ddl = (
        "doc_id long, size long, digest binary, parity array<long>, buckets array<long>"
    )
    return frames.flat_map_kernel(
        documents, sketch_texts, [document_text(), document_id()], output_ddl
    )


def _compute_shingle_sets(
    documents: DataFrame, wanted: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def shingle_texts(texts: pa.Array, ids: pa.Array) -> tuple:
        shingle_sets = ShingleSets(texts, similarity.shingle_words)
        return ids, shingle_sets.sizes, shingle_sets.parities(), shingle_sets.as_lists()

    texts = documents.select(document_id(), "text").join(
        _select_filter_ids(wanted), "doc_id", "left_semi"
    )
    output_ddl = "doc_id long, size long, parity array<long>, shingles array<long>"
    return frames.flat_map_kernel(
        texts, shingle_texts, [document_text(), document_id()], output_ddl
    )


def _find_components(
    documents: DataFrame,
    representatives: DataFrame,
    similarity: SimilaritySettings,
    checkpoint: Materialiser,
) -> DataFrame:
    members = checkpoint(_get_shared_bucket_members(representatives))
    shingle_sets = checkpoint(
        _compute_shingle_sets(
            documents, members.where("bucket = first_bucket"), similarity
        )
    )
    candidates = build_star_edges(members).where(_passes_parity_filter(similarity))
    edges = checkpoint(_verify_candidates(candidates, shingle_sets, similarity))
    components = connected_components(edges, checkpoint)

    unresolved_sets = checkpoint(
        _find_unresolved_sets(shingle_sets, members, components)
    )
    prefix_candidates = _generate_prefix_filter_candidates(
        unresolved_sets, similarity, checkpoint
    )
    missed_edges = checkpoint(
        _verify_candidates(prefix_candidates, unresolved_sets, similarity)
    )
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(edges.union(missed_edges), checkpoint)
    )


def _get_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per document and bucket, excluding singleton buckets."""
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("population"))
    doc_window = Window.partitionBy("doc_id")
    return (
        join_summary(entries, bucket_sizes.where("population > 1"), "bucket")
        .withColumn("company", F.sum("population").over(doc_window))
        .withColumn("first_bucket", F.min("bucket").over(doc_window))
        .join(representatives.select("doc_id", "size", "parity"), "doc_id")
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    """Prefix columns with ``other_`` for a self-join; ``doc_id`` becomes ``other_id``."""
    return rows.toDF(*(f"other_{name.removeprefix('doc_')}" for name in rows.columns))


def _passes_parity_filter(similarity: SimilaritySettings) -> Column:
    """Reject only pairs whose bitmaps rule out a match, to avoid shuffling their shingle sets."""
    hamming_sql = " + ".join(
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS)
    )
    max_overlap = F.expr(f"(size + other_size - ({hamming_sql})) div 2")
    return similarity.reached(max_overlap, F.col("size"), F.col("other_size"))


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Deduplicate candidate pairs and return those that meet the Jaccard threshold."""
    shingle_sets = shingle_sets.select("doc_id", "size", "shingles")
    pairs = candidates.select("doc_id", "other_id").repartition("doc_id").distinct()
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
    is_match = similarity.reached(overlap, F.col("size"), F.col("other_size"))
    pairs_with_sets = pairs.join(shingle_sets, "doc_id").join(
        _with_other_prefix(shingle_sets), "other_id"
    )
    return pairs_with_sets.where(is_match).select("doc_id", "other_id")


def _find_unresolved_sets(
    shingle_sets: DataFrame, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the shingle sets and ``component`` of documents that may have missed matches.

    These are the members of buckets that span multiple components and contain untested pairs.
    """

    def with_component(rows: DataFrame) -> DataFrame:
        return relabel(
            rows.withColumn("component", F.col("doc_id")), "component", components
        )

    large_bucket_members = members.where("population > 2").select("bucket", "doc_id")
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    mixed_buckets = (
        with_component(large_bucket_members)
        .groupBy("bucket")
        .agg(is_mixed)
        .where("mixed")
    )
    return with_component(
        shingle_sets.join(
            join_summary(large_bucket_members, mixed_buckets, "bucket"),
            "doc_id",
            "left_semi",
        )
    )


def _generate_prefix_filter_candidates(
    shingle_sets: DataFrame, similarity: SimilaritySettings, checkpoint: Materialiser
) -> DataFrame:
    """Generate candidate pairs that cover every cross-component match in ``shingle_sets``.

    With shingles ordered by ascending document frequency, the overlap of two sets is bounded by the
    number remaining in each (``left``) from their first shared shingle onwards. Matching sets must
    therefore share a rare shingle, and common boilerplate generates no candidates (Xiao et al.,
    2008, "Efficient similarity joins for near duplicate detection"). A shingle's ``typical``
    component, that of the document with the fewest rarer shingles, appears only on the right side
    of the join. This avoids self-joining a large cluster of duplicates.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    entries = shingle_sets.select(
        "doc_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = entries.groupBy("shingle").count().where("count > 1")
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    entries = join_summary(entries, doc_frequencies, "shingle").withColumn(
        "left", suffix_length.cast("bigint")
    )
    prefix_entries = entries.where(
        similarity.reached(F.col("left"), size, F.col("left"))
    )
    prefix_entries = checkpoint(
        prefix_entries.join(shingle_sets.select("doc_id", "parity"), "doc_id")
    )

    shingle_stats = prefix_entries.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("contested"),
        F.min_by("component", size - F.col("left")).alias("typical"),
        F.min("size").alias("least_size"),
    )
    candidate_entries = join_summary(
        prefix_entries, shingle_stats.where("contested"), "shingle"
    )
    candidate_entries = checkpoint(
        candidate_entries.where(
            similarity.reached(F.col("left"), size, F.col("least_size"))
        )
    )
    join_conditions = [
        F.expr("shingle = other_shingle"),
        F.expr("other_component = typical OR other_component < component"),
        similarity.reached(F.least("left", "other_left"), size, other_size),
        _passes_parity_filter(similarity),
    ]
    return candidate_entries.where("component != typical").join(
        _with_other_prefix(candidate_entries), join_conditions
    )
