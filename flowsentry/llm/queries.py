"""Predefined corpus queries over the tables in a data directory. Each returns one row per input row
unless noted otherwise. Long outputs are returned as SHA-256 digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import (
    hamming_search,
    mixing,
    near_duplicates,
    pieces,
    quality_classifier,
    quality_rules,
    substrings,
    token_counts,
    url_filter,
)
from flowsentry.llm.piece_model import read_piece_model
from flowsentry.llm.words import normalise_whitespace
from flowsentry.sources.parquet import read_parquet

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
QUALITY_CUTOFF = 0.3
FOLDS = 5
QUERY_STRIDE = 20
NEAR_DUPLICATE_SIMILARITY = near_duplicates.SimilaritySettings(
    shingle_words=3, threshold=0.85
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, failed metrics and whether it passes the prose rules."""
    results_df = quality_rules.apply_quality_rules(
        _read_table(spark, data_dir, "documents")
    )
    base_metrics = F.lit([rule.measure for rule in quality_rules.BASE_THRESHOLDS])
    leading_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    remaining_cols = (name for name in quality_rules.COUNTS if name not in leading_cols)
    base_failed = F.arrays_overlap("failed", base_metrics).alias("base_failed")
    failed = F.array_join("failed", ",").alias("failed")
    return results_df.select(
        "doc_id", *leading_cols, base_failed, "kept", failed, *remaining_cols
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mixture the same size as the corpus.

    Source weights cycle through 5, 2, 1.
    """
    documents = _read_table(spark, data_dir, "documents")
    mixture = mixing.plan_mixture(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHT_CYCLE)
    )
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    return mixture.allocation().select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier, holding out a fifth of the labels."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = _read_table(spark, data_dir, "labels").where(~held_out)
    model = quality_classifier.fit(
        documents, labels.withColumn("label", F.col("quality"))
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    scored_df = quality_classifier.score(documents, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows or blocks each page, directly or through an alias."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(_read_table(spark, data_dir, "pages"), rules)


def piece_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning token counts and digests."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded_df = pieces.round_trip(_read_table(spark, data_dir, "documents"), model)
    return encoded_df.select("doc_id", *piece_digests())


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document, assigning them to sentences by majority overlap."""
    tokenizer = token_counts.ByteTokenizer(
        get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    documents = _read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(
        documents, token_counts.split_into_sections("text"), tokenizer
    )
    n_sections = F.size("sections").cast("bigint").alias("n_sections")
    return counts_df.select(
        "doc_id", "source", "n_tokens", "n_crossing", n_sections, "sections"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and summarise the remaining text."""
    deduplicated_df = substrings.remove_repeats(
        _read_table(spark, data_dir, "documents")
    )
    text_digest = F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_digest)


def nearest_sign_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of every twentieth embedding, one row per neighbour.

    All embeddings are searched, ranked by the Hamming distance between sign codes.
    """
    code = hamming_search.sign_code(F.col("embedding")).alias("code")
    items_df = _read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code
    )
    neighbours_df = hamming_search.find_nearest_neighbours(
        items_df.where(F.col("id") % QUERY_STRIDE == 0), items_df, k
    )
    return neighbours_df.withColumnRenamed("item_id", "vec_id")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicates.cluster_near_duplicates(
        _read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
