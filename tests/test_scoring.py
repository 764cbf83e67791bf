"""Tests for model bundle persistence, scoring and evaluation reports."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsentry.learning.bundle import (
    BUNDLE_FILE,
    Bundle,
    IncompleteBundleError,
    read_bundles,
)
from flowsentry.learning.network import Network, sigmoid
from flowsentry.operators import scoring
from flowsentry.plans import evaluation
from flowsentry.queries import scoring as queries
from flowsentry.schema import MissingColumnsError
from tests import made_up_flows
from tests.made_up_flows import FEATURE_SUBSET, make_untrained_bundle
from tests.support import (
    read_csv_records,
    get_file_mtimes,
    to_pandas_df,
    collect_sorted,
)

BUNDLE = make_untrained_bundle()
OUTDATED_BUNDLE = make_untrained_bundle(
    "outdated", ("in_bytes", "OUT_BYTES", "in_pkts", "l4_src_port")
)


@pytest.fixture(scope="module")
def flows(spark):
    return made_up_flows.flows(spark, 500)


def make_model_table(bundles):
    return pa.Table.from_pylist([bundle.to_row() for bundle in bundles])


def test_saved_bundle_round_trips_and_is_readable_as_table(spark, tmp_path):
    BUNDLE.save(spark, str(tmp_path))
    assert Bundle.load(spark, str(tmp_path)).to_row() == BUNDLE.to_row()
    [loaded_bundle] = read_bundles(spark.read.json(str(tmp_path)))
    assert loaded_bundle.to_row() == BUNDLE.to_row()


@pytest.mark.parametrize(
    "piece", ["features", "scaler_scale", "pca_axes", "layers", "gamma"]
)
def test_incomplete_bundle_is_rejected(spark, tmp_path, piece):
    with pytest.raises(IncompleteBundleError, match=BUNDLE_FILE):
        Bundle.load(spark, str(tmp_path))
    bundle_dict = BUNDLE.to_row()
    del (bundle_dict if piece in bundle_dict else bundle_dict["layers"][1])[piece]
    (tmp_path / BUNDLE_FILE).write_text(json.dumps(bundle_dict))
    with pytest.raises(IncompleteBundleError, match=piece):
        Bundle.load(spark, str(tmp_path))


@pytest.mark.parametrize("piece", ["features", "pca_axes", "layers"])
def test_bundle_with_mismatched_shapes_is_rejected(piece):
    bundle_dict = BUNDLE.to_row()
    with pytest.raises(ValueError, match="fit|shape"):
        Bundle.from_row(bundle_dict | {piece: bundle_dict[piece][:-1]})


def test_scores_are_independent_of_column_order_and_other_rows(flows):
    scores = collect_sorted(scoring.score(flows, [BUNDLE], ["flow_id"]))
    reordered_df = flows.select(F.lit("extra"), *reversed(flows.columns)).where(
        "flow_id % 7 = 0"
    )
    subset_scores = collect_sorted(
        scoring.score(reordered_df.repartition(3), [BUNDLE], ["flow_id"])
    )
    assert subset_scores and set(subset_scores) < set(scores)


def test_extreme_inputs_yield_valid_probabilities_and_overflow_raises(flows):
    extreme_df = flows.withColumn("out_bytes", F.expr("signum(out_bytes) * 3e38"))
    scores = np.array(scoring.score(extreme_df, [BUNDLE]).drop("model_key").collect())
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (scores.sum(axis=1) == 1).all()
    with pytest.raises(Exception, match="not finite as a 32-bit float: out_bytes"):
        scoring.score(flows.withColumn("out_bytes", F.lit(1e39)), [BUNDLE]).collect()


def test_target_with_missing_columns_fails_before_scoring(flows):
    with pytest.raises(MissingColumnsError) as exc_info:
        evaluation.evaluate_target([OUTDATED_BUNDLE], flows.drop("label"), "lab")
    assert exc_info.value.missing == ["OUT_BYTES", "l4_src_port", "label"]


def test_incompatible_models_are_reported_and_skipped(spark, flows, tmp_path):
    models_df = spark.createDataFrame(make_model_table([OUTDATED_BUNDLE, BUNDLE]))
    results_df = evaluation.cross_evaluate_all(models_df, flows, str(tmp_path))
    assert collect_sorted(results_df.select("source", "target", "test_rows")) == [
        ("lab", "lab", 500)
    ]
    rejected = [
        tuple(record.values()) for record in read_csv_records(tmp_path / "refused")
    ]
    assert rejected == [("outdated", "OUT_BYTES"), ("outdated", "l4_src_port")]
    outdated_df = models_df.where("model_key = 'outdated'")
    assert evaluation.cross_evaluate_all(outdated_df, flows, str(tmp_path)).isEmpty()


def test_scoring_supports_many_stored_models(spark, tmp_path):
    keys = [f"site {i}" for i in range(1100)]
    networks = (Network.untrained(3, (8, 4), seed) for seed in range(len(keys)))
    bundles = [
        replace(BUNDLE, key=key, network=network)
        for key, network in zip(keys, networks)
    ]
    pq.write_table(make_model_table(bundles), tmp_path / "model_bundles.parquet")
    flows_pdf = made_up_flows.generate_flows(4).assign(
        dataset=[keys[3], keys[700], keys[999], "unknown"]
    )
    for name in ("test_flows", "val_flows"):
        flows_pdf.to_parquet(tmp_path / f"{name}.parquet")

    scores_pdf = to_pandas_df(queries.predict_proba(spark, str(tmp_path)))
    feature_matrix = flows_pdf[list(FEATURE_SUBSET)].to_numpy(np.float32)
    actual = scores_pdf.pivot(
        index="model_key", columns="flow_id", values="p_attack"
    ).loc[keys]
    np.testing.assert_allclose(
        actual, [sigmoid(bundle.log_odds(feature_matrix)) for bundle in bundles]
    )
    losses_df = queries.bundle_validation_loss(spark, str(tmp_path)).select(
        "model_key", "val_rows"
    )
    assert collect_sorted(losses_df) == [(key, 1) for key in flows_pdf.dataset[:3]]


def test_rerun_overwrites_only_its_own_report_partitions(flows, tmp_path):
    def write_reports(target, df):
        results_df = evaluation.evaluate_target([BUNDLE], df, target)
        evaluation.write_pair_reports(results_df, str(tmp_path), [(BUNDLE.key, target)])
        return tmp_path / "metrics" / "model=lab" / f"dataset={target}"

    north_dir = write_reports("north", flows)
    original_mtimes = get_file_mtimes(north_dir)
    write_reports("south", flows)
    south_dir = write_reports("south", flows.where("flow_id < 30"))
    assert get_file_mtimes(north_dir) == original_mtimes
    assert [record["test_rows"] for record in read_csv_records(south_dir)] == ["10"]
    assert len(read_csv_records(tmp_path / "confusion_matrix")) == 4


def test_rerun_on_empty_target_removes_stale_reports(spark, small_tables, tmp_path):
    queries.cross_evaluate(
        spark, small_tables, reports_dir := str(tmp_path / "reports")
    )
    assert len(read_csv_records(reports_dir)) == 1 + 2 + 5
    for name in ("model_bundles", "dataset_registry", "test_flows"):
        arrow_table = pq.read_table(f"{small_tables}/{name}.parquet")
        pq.write_table(
            arrow_table[:0] if name == "test_flows" else arrow_table,
            tmp_path / f"{name}.parquet",
        )
    assert queries.cross_evaluate(spark, str(tmp_path), reports_dir).isEmpty()
    assert read_csv_records(reports_dir) == []


def test_feature_importance_is_f1_drop_from_mean_ablation(flows):
    importance = {
        row.feature: row
        for row in evaluation.compute_feature_importance(BUNDLE, flows).collect()
    }
    variants_df = flows
    for feature, mean in zip(FEATURE_SUBSET, BUNDLE.projection.scaler_mean):
        ablated_df = flows.withColumns(
            {feature: F.lit(mean), "dataset": F.lit(feature)}
        )
        variants_df = variants_df.union(ablated_df)
    results = evaluation.evaluate([BUNDLE], variants_df.coalesce(2)).collect()
    f1 = {row.target: row.f1_attack for row in results}
    assert {
        name: (row.f1_attack, row.f1_without) for name, row in importance.items()
    } == {name: (f1["lab"], f1[name]) for name in FEATURE_SUBSET}
    assert importance["protocol"].f1_loss == 0 != importance["in_bytes"].f1_loss


def test_sampled_rates_are_within_tolerance_and_exact_when_fully_sampled(
    spark, large_tables
):
    full_results = queries.cross_evaluate_all_pairs(spark, large_tables).collect()
    sampled_results = queries.cross_evaluate_sampled(spark, large_tables).collect()
    estimates = {(row.source, row.target): row for row in sampled_results}
    assert len(estimates) == len(full_results)
    for exact in full_results:
        estimate = estimates[exact.source, exact.target]
        for sample_size, rate, alert_count, row_count in (
            (
                estimate.sampled_normal,
                estimate.false_alarm_rate,
                exact.fp,
                exact.tn + exact.fp,
            ),
            (
                estimate.sampled_attack,
                estimate.recall_attack,
                exact.tp,
                exact.fn + exact.tp,
            ),
        ):
            tolerance = 0 if row_count <= 2000 else 0.05
            assert sample_size == min(row_count, 2000)
            assert rate == (
                pytest.approx(alert_count / row_count, abs=tolerance)
                if row_count
                else None
            )
