"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents``.

    spark-submit corpus_pipeline.py --data /data/tables --output /data/corpus
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import (
    mixing,
    near_duplicates,
    pieces,
    quality_rules,
    queries,
    secret_scan,
)
from flowsentry.llm.piece_model import read_piece_model
from flowsentry.session import build_session
from flowsentry.sources import files
from flowsentry.sources.parquet import materialize, read_parquet, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a prose quality threshold, including null and empty texts."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% or more of their 5-word shingles; keep the lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute ``n_chars``. No rows are dropped."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that word counts per source follow the source weights."""
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mixture(docs, weights).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids``; ``lossless`` flags whether they decode to the same text."""
    model = read_piece_model(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))
    lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    encoded = pieces.round_trip(docs, model)
    return encoded.select("doc_id", *queries.piece_digests(), "source", "ids", lossless)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_parquet(spark, f"{sf_dir}/documents.parquet")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus") as write_scratch:
        for _, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, dict]:
    """Like ``run``, but persist each stage's table in ``output`` so an interrupted run can resume.

    A completed stage writes a manifest, ``<output>/<stage>.json``, with its ``table``, its ``rows``
    and a fingerprint of its ``input`` files. It reruns only if the input has changed or the table
    is missing, and writes to a new path because readers may still be using the old table. Use a
    different ``output`` when changing settings or vocabulary. Returns the manifests by stage name.
    """
    input_path = f"{sf_dir}/documents.parquet"
    manifests = {}
    for name, stage in STAGES:
        fingerprint = files.fingerprint(files.walk(spark, input_path))
        manifest = files.read_json(spark, f"{output}/{name}.json")
        is_current = manifest is not None and manifest["input"] == fingerprint
        if not (is_current and files.exists(spark, manifest["table"])):
            table = f"{output}/{name}-{uuid.uuid4().hex}"
            stage(spark, read_parquet(spark, input_path), sf_dir).write.parquet(table)
            manifest = dict(
                table=table, rows=read_parquet(spark, table).count(), input=fingerprint
            )
            files.write_json(spark, f"{output}/{name}.json", manifest)
        input_path, manifests[name] = manifest["table"], manifest
    return manifests


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where the stages' tables and receipts go"
    )
    args = parser.parse_args()
    print(json.dumps(build(build_session(), args.data, args.output), indent=2))


if __name__ == "__main__":
    main()
