import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import quality_classifier, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    random_prose,
    read_stored_rows,
    split_on_whitespace,
)
from tests.support import brute_force_auc, make_df, get_physical_plan


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, medium_tables):
    return index_by_id(queries.quality_scores(spark, medium_tables))


def test_held_out_auc_and_accuracy_exceed_thresholds(scores, medium_tables):
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())
    held_out = [
        row
        for row in read_stored_rows(medium_tables, "labels")
        if is_held_out(row["doc_id"])
    ]
    labels = [row["quality"] for row in held_out]
    predictions = [scores[row["doc_id"]] for row in held_out]
    assert brute_force_auc(labels, [row["score"] for row in predictions]) > 0.95
    assert (
        np.mean([row["predicted"] == label for row, label in zip(predictions, labels)])
        > 0.93
    )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, scores, medium_tables, tmp_path
):
    labels, documents = (
        read_stored_rows(medium_tables, name) for name in ("labels", "documents")
    )
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    tables = {
        "labels": flipped_labels,
        "documents": [
            row | {"lang": "xx", "source": "other"} for row in reversed(documents)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert index_by_id(queries.quality_scores(spark, str(tmp_path))) == scores


def test_scores_match_brute_force_weighted_knn(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(2, 9)) for _ in range(150)] + EDGE_CASE_TEXTS
    documents = make_corpus_df(spark, texts).withColumn("score", F.lit("replaced"))
    labels = make_labels_df(spark, [(n, rng.randint(0, 1)) for n in range(120)])
    model = quality_classifier.fit(documents, labels, max_examples=80, dimensions=12)
    assert model.vectors.shape == (80, 12)
    scored = quality_classifier.score(documents, model, neighbours=5)
    assert "Exchange" not in get_physical_plan(scored)
    vectors = (
        np.sqrt(quality_classifier.count_terms(pa.array(texts))) @ model.projection
    )
    for doc_id, row in index_by_id(scored).items():
        similarities = model.vectors @ vectors[doc_id]
        nearest = np.argsort(similarities)[-5:]
        if split_on_whitespace(row["text"]):
            expected = np.average(
                model.labels[nearest], weights=np.maximum(similarities[nearest], 0)
            )
            assert row["score"] == pytest.approx(expected, abs=1e-4)
        else:
            assert row["score"] == 0


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    documents = make_corpus_df(spark, ["the same text"] * 7 + [None])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (7, 0),
    ]
    labels = make_labels_df(spark, [*label_rows, (None, 0), (99, 0)])
    model = quality_classifier.fit(documents.union(documents), labels)
    scored = index_by_id(quality_classifier.score(documents, model, neighbours=1))
    assert scored[0]["score"] == pytest.approx(0.75)


def test_returns_default_scores_without_training_examples(spark):
    documents = make_corpus_df(spark, ["some text", ""])
    model = quality_classifier.fit(documents.limit(0), make_labels_df(spark, []))
    scored = index_by_id(quality_classifier.score(documents, model))
    assert [scored[0]["score"], scored[1]["score"]] == [0.5, 0.0]
    assert quality_classifier.score(documents.limit(0), model).count() == 0
