import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import near_duplicates, queries
from flowsentry.llm.minhash import ShingleSets
from flowsentry.llm.near_duplicates import SimilaritySettings
from flowsentry.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    random_words,
    read_stored_texts,
    split_on_whitespace,
)
from tests.llm.test_components import reference_components
from tests.support import make_df, collect_sorted


def brute_force_clusters(texts, similarity):
    shingle_size = similarity.shingle_words
    threshold_pct = round(100 * similarity.threshold)
    shingles = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_on_whitespace(text)]
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_groups = set(map(tuple, inverted_index.values()))
    component_ids = reference_components(
        (a, b)
        for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    rows = (
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in texts
    )
    return sorted(rows, key=repr)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), queries.NEAR_DUPLICATE_SIMILARITY]
)
def test_clusters_match_brute_force_near_similarity_threshold(spark, similarity):
    rng, word_lists = random.Random(1), []
    for length in (12, 40, 150):
        variants = [random_words(rng, length)]
        for _ in range(120):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[:30]), rng.randint(0, 2 + length // 40)
                )
            )
        word_lists += variants
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["TWO\tWords", "größe été"]
    )
    rng.shuffle(texts)
    clusters = near_duplicates.cluster_near_duplicates(
        make_corpus_df(spark, texts), similarity
    )
    assert collect_sorted(clusters) == brute_force_clusters(
        dict(enumerate(texts)), similarity
    )


def test_finds_duplicate_pairs_missed_by_star_edges(spark):
    """With one single-row LSH band, a shared template puts many unrelated near-duplicate pairs in one bucket."""
    rng = random.Random(2)
    similarity = SimilaritySettings(1, 0.9, bands=1, miss_rate=0.15)
    template, texts = random_words(rng, 150), []
    for _ in range(40):
        words = template + random_words(rng, 20)
        texts += [" ".join(words), " ".join(words[:-1])]
    buckets = (
        ShingleSets(pa.array(texts), 1)
        .buckets(1, similarity.band_rows)
        .flatten()
        .to_pylist()
    )
    assert max(map(buckets.count, buckets)) > 40 and buckets[::2] == buckets[1::2]
    rows_by_id = index_by_id(
        near_duplicates.cluster_near_duplicates(
            make_corpus_df(spark, texts), similarity
        )
    )
    assert all(
        row["component_id"] == doc_id // 2 * 2 for doc_id, row in rows_by_id.items()
    )


@pytest.mark.parametrize("shared", [2, 40, 2_000])
def test_minhash_signatures_estimate_jaccard_similarity(shared):
    rng, texts = random.Random(shared), []
    for _ in range(60):
        shared_words = random_words(rng, shared, 10**12)
        texts += [
            " ".join(shared_words + random_words(rng, shared // 2, 10**12))
            for _ in range(2)
        ]
    signatures = ShingleSets(pa.array(texts), 1).signatures(256)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)
    assert np.array_equal(
        ShingleSets(pa.array(texts[:1]), 1).signatures(256), signatures[:1]
    )


def test_star_edges_link_each_bucket_member_to_one_hub(spark):
    rows = [(7, 500, n) for n in range(499)] + [
        (7, 502, 499),
        (8, 502, 499),
        (8, 2, 500),
    ]
    members = make_df(spark, rows, "bucket long, company long, doc_id long")
    edges = (
        near_duplicates.build_star_edges(members).select("doc_id", "other_id").collect()
    )
    assert sorted(edges) == [(n, 499) for n in range(501) if n != 499]


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_handles_duplicate_rows_null_ids_and_column_conflicts(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", broadcast_ids)
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, None), (None, "a b")]
    documents = make_df(spark, rows, "doc_id int, text string").withColumn(
        "kept", F.lit("mine")
    )
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduplicated = collect_sorted(near_duplicates.drop_near_duplicates(documents))
    assert deduplicated == [(*row, "mine") for row in rows if row[0] != 2]


def test_empty_corpus_has_no_clusters(spark):
    assert (
        near_duplicates.cluster_near_duplicates(make_corpus_df(spark, [])).count() == 0
    )


def test_stored_corpus_clusters_match_brute_force(spark, medium_tables):
    expected = brute_force_clusters(
        read_stored_texts(medium_tables), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert (
        collect_sorted(queries.near_duplicate_clusters(spark, medium_tables))
        == expected
    )
