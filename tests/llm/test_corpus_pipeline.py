import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from flowsentry.llm import queries
from flowsentry.sources.parquet import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential used only for testing.
PASSWORD = "q8Zr2LmX0vTk"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, 12) for _ in range(60)]
    texts[7] += f"The password = {PASSWORD} opens it."
    texts += [texts[0], texts[1] + "One more.", texts[2].upper(), *EDGE_CASE_TEXTS]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    return make_df(
        spark, [*rows, rows[5], (None, random_prose(rng, 12), "en", "a", 0)], SCHEMA
    )


def test_each_stage_transforms_data_and_preserves_columns(spark, documents):
    conflicting_columns = (
        "kept",
        "size",
        "draw",
        "secrets",
        "component_id",
        "n_words",
        "ids",
        "decoded",
    )
    docs = documents.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in outputs
    )
    assert filtered == Counter([*range(62), 5, None])
    assert deduplicated == redacted == Counter([*range(60), 5, None])
    assert all(
        PASSWORD not in row.text and row.n_chars == len(row.text) for row in outputs[2]
    )
    word_counts = Counter()
    for row in outputs[3]:
        word_counts[row.source] += len(row.text.split())
    proportions = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert proportions == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)
    assert encoded == mixed
    tokenizer = sentencepiece.SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    texts = {row.doc_id: row.text for row in outputs[3]}
    assert all(
        row.lossless and row.ids == tokenizer.encode(texts[row.doc_id])
        for row in outputs[4]
    )


def test_pipeline_handles_empty_corpus(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and {"doc_id", "ids", "n_tokens"} <= set(result.columns)


def test_build_reruns_only_incomplete_or_stale_stages(
    spark, documents, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def keep_even_ids(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise InterruptedError
            return docs.where("doc_id % 2 = 0")

        return name, keep_even_ids

    def build():
        return corpus_pipeline.build(spark, str(tmp_path), str(tmp_path / "output"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    source_path = str(tmp_path / "documents.parquet")
    documents.where("doc_id < 10").write.parquet(source_path)
    with pytest.raises(InterruptedError):
        build()
    manifests = build()
    assert build() == manifests and started_stages == ["first", "second", "second"]

    documents.where("doc_id = 10").write.mode("append").parquet(source_path)
    assert build()["second"]["rows"] == 6 and started_stages[3:] == ["first", "second"]
    assert spark.read.parquet(manifests["second"]["table"]).count() == 5
