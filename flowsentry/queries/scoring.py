"""Queries that use stored models for scoring, alerting and cross-dataset evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.learning.bundle import (
    Bundle,
    apply_all_bundles,
    apply_bundles_by_dataset,
)
from flowsentry.operators import detection, scoring
from flowsentry.plans import evaluation
from flowsentry.queries.tables import (
    FLOW_KEYS,
    load_bundles,
    get_dataset_name,
    models,
    resolve_output_folder,
    write_and_read_back,
    table,
    table_path,
)
from flowsentry.sources.snapshots import SnapshotTable

# Each evaluation is a (revision, model keys, table name) tuple.
EVALUATIONS = (
    (1, ("office", "plant"), "val_flows"),
    (2, ("plant", "gadgets"), "test_flows"),
)


def check_bundle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored model's compatibility with the flow tables and list missing features."""
    tables = {
        name: table(spark, data_dir, name) for name in ("raw_flows", "test_flows")
    }
    return scoring.check_compatibility(models(spark, data_dir), tables)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both class probabilities for each test row with every compatible stored model."""

    def score_batch(flows: DataFrame, bundles: list[Bundle]) -> DataFrame:
        return scoring.score(
            flows, scoring.split_by_compatibility(bundles, flows.columns)[0], FLOW_KEYS
        )

    scored_df = apply_all_bundles(
        table(spark, data_dir, "test_flows"), models(spark, data_dir), score_batch
    )
    return scored_df.select("model_key", *FLOW_KEYS, "p_normal", "p_attack")


def bundle_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's loss and accuracy on its dataset's current validation split."""
    flows = table(spark, data_dir, "val_flows")
    return apply_bundles_by_dataset(
        flows, models(spark, data_dir), scoring.validation_loss
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_key: str = "office",
) -> DataFrame:
    """Save and reload a model, then score the validation split with both versions."""
    [original], folder = load_bundles(
        spark, data_dir, [model_key]
    ), resolve_output_folder(spark, output_dir)
    original.save(spark, folder)
    bundles_by_column = {
        "p_attack_before": original,
        "p_attack_after": Bundle.load(spark, folder),
    }
    return scoring.score_wide(
        table(spark, data_dir, "val_flows"), bundles_by_column, FLOW_KEYS
    )


def cross_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "office",
    target: str = "gadgets",
) -> DataFrame:
    """Evaluate the ``source`` model on the ``target`` test split and write the pair's reports."""
    result = evaluation.evaluate_target(
        load_bundles(spark, data_dir, [source]),
        table(spark, data_dir, "test_flows").where(F.col("dataset") == target),
        target,
        get_dataset_name(spark, data_dir, target),
        table_path(data_dir, "test_flows"),
    )
    folder = resolve_output_folder(spark, output_dir)
    return evaluation.write_pair_reports(result, folder, [(source, target)])


def cross_evaluate_all_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every stored model on every dataset's test split and write each pair's reports."""
    flows = table(spark, data_dir, "test_flows")
    folder = resolve_output_folder(spark, output_dir)
    return evaluation.cross_evaluate_all(models(spark, data_dir), flows, folder)


def cross_evaluate_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every model's detection and false-alarm rates on every dataset from a sample."""
    return evaluation.estimate_rates(
        models(spark, data_dir), table(spark, data_dir, "test_flows")
    )


def feature_reliance(
    spark: SparkSession, data_dir: str, model_key: str = "office"
) -> DataFrame:
    """Compute one model's feature importance on each dataset's test split."""
    [model] = load_bundles(spark, data_dir, [model_key])
    return evaluation.compute_feature_importance(
        model, table(spark, data_dir, "test_flows")
    )


def cross_results_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    evaluations: Sequence[tuple[int, Sequence[str], str]] = EVALUATIONS,
) -> DataFrame:
    """Run each evaluation, upsert its results and return the latest result for each pair."""
    results_table = SnapshotTable(spark, resolve_output_folder(spark, output_dir))
    for revision, model_keys, table_name in evaluations:
        bundles = load_bundles(spark, data_dir, model_keys)
        evaluation.upsert_results(
            results_table, bundles, table(spark, data_dir, table_name), revision
        )
    return results_table.read().withColumnRenamed("revision", "result_round")


def score_raw_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the raw flows with their dataset's model and write them partitioned by dataset."""
    scored_df = _score_raw_flows(spark, data_dir)
    stored_df = write_and_read_back(
        scored_df, output_dir, "scored_flows", partition_by=["dataset"]
    )
    # Spark reads an empty partition value back as null.
    return stored_df.fillna("", "dataset").select(*scored_df.columns)


def alerts_by_source_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by source address to identify the hosts that trigger them."""
    return detection.alerts_by_source_address(_score_raw_flows(spark, data_dir))


def detection_by_attack(
    spark: SparkSession, data_dir: str, model_key: str = "office"
) -> DataFrame:
    """Compute one model's recall by dataset and attack category."""
    [model] = load_bundles(spark, data_dir, [model_key])
    return detection.detection_by_attack(table(spark, data_dir, "raw_flows"), model)


def _score_raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_flows = table(spark, data_dir, "raw_flows")
    return apply_bundles_by_dataset(
        raw_flows, models(spark, data_dir), detection.scored_flows
    )
