"""Check every built-in query that has a SQL equivalent against DuckDB on the same tables."""

import pytest

from flowsentry.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    metrics,
    metrics_sql,
    scoring,
    scoring_sql,
    splitting,
    splitting_sql,
    storage,
    storage_sql,
)
from tests.support import assert_same_rows, run_duckdb_query

REFERENCE_SQL_BY_QUERY = {
    storage.parquet_scan: storage_sql.STORED_RAW_FLOWS,
    storage.parquet_sink: storage_sql.STORED_RAW_FLOWS,
    storage.csv_sink: storage_sql.STORED_RAW_FLOWS,
    storage.csv_rejected_lines: storage_sql.REJECTED_LINES,
    cleaning.select_features: cleaning_sql.SELECTED_FEATURES,
    cleaning.safe_cast: cleaning_sql.TYPED_FLOWS,
    cleaning.filter_label_domain: cleaning_sql.LABELLED_FLOWS,
    cleaning.drop_incomplete: cleaning_sql.COMPLETE_FLOWS,
    cleaning.drop_non_finite: cleaning_sql.FINITE_FLOWS,
    cleaning.clean_table: cleaning_sql.CLEAN_FLOWS,
    cleaning.clean_chosen_features: cleaning_sql.CLEAN_FLOWS_COLUMN_SUBSET,
    cleaning.rejected_flows: cleaning_sql.REJECTED_FLOWS,
    cleaning.row_count: cleaning_sql.TABLE_SHAPES,
    cleaning.label_distribution: cleaning_sql.LABEL_DISTRIBUTION,
    cleaning.cleaning_impact: cleaning_sql.IMPACT_BY_DATASET,
    cleaning.cleaning_impact_by_attack: cleaning_sql.IMPACT_BY_ATTACK,
    cleaning.cleaning_loss_by_feature: cleaning_sql.LOSS_BY_FEATURE,
    cleaning.clean_datasets: cleaning_sql.REGISTERED_DATASET_AUDIT,
    cleaning.refresh_one_dataset: cleaning_sql.STORE_AFTER_REFRESH,
    splitting.row_id: splitting_sql.ROW_NUMBERS,
    splitting.class_cutoffs: splitting_sql.CLASS_CUTOFFS,
    splitting.split_datasets: splitting_sql.SPLIT_SIZES,
    splitting.split_distribution: splitting_sql.SPLIT_DISTRIBUTION,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    features.align_features: features_sql.ALIGNED_VECTORS,
    features.scaler_fit: features_sql.SCALERS,
    features.scaler_apply: features_sql.STANDARDISED_FLOWS,
    features.cross_feature_shift: features_sql.FEATURE_SHIFT,
    scoring.check_bundle_features: scoring_sql.BUNDLE_COMPATIBILITY,
    scoring.predict_proba: scoring_sql.TEST_PROBABILITIES,
    scoring.bundle_validation_loss: scoring_sql.VALIDATION_LOSSES,
    scoring.model_roundtrip: scoring_sql.SCORES_BEFORE_AND_AFTER_SAVING,
    scoring.cross_evaluate_all_pairs: scoring_sql.ALL_PAIR_RESULTS,
    scoring.cross_results_upsert: scoring_sql.LATEST_RESULTS,
    scoring.score_raw_flows: scoring_sql.SCORED_RAW_FLOWS,
    scoring.alerts_by_source_address: scoring_sql.ALERTS_BY_SOURCE_ADDRESS,
    scoring.detection_by_attack: scoring_sql.DETECTION_BY_ATTACK,
    metrics.predict_class: metrics_sql.PREDICTIONS,
    metrics.accuracy: metrics_sql.PAIR_ACCURACY,
    metrics.precision_recall_f1: metrics_sql.TARGET_CLASS_METRICS,
    metrics.confusion_matrix: metrics_sql.CONFUSION_MATRICES,
    metrics.classification_report: metrics_sql.CLASSIFICATION_REPORTS,
    metrics.generalisation_gap: metrics_sql.GENERALISATION_GAPS,
    metrics.threshold_sweep: metrics_sql.THRESHOLD_SWEEPS,
    metrics.roc_auc: metrics_sql.PAIR_ROC_AUC,
    metrics.roc_curve: metrics_sql.ROC_CURVES,
    metrics.alert_thresholds: metrics_sql.ALERT_THRESHOLDS,
    metrics.score_calibration: metrics_sql.CALIBRATION_BANDS,
    metrics.epoch_validation_metrics: metrics_sql.EPOCH_METRICS,
    metrics.early_stopping: metrics_sql.EARLY_STOPPING_EPOCHS,
    metrics.select_best_run: metrics_sql.BEST_RUNS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_same_rows(
        query(spark, any_tables),
        run_duckdb_query(REFERENCE_SQL_BY_QUERY[query], any_tables),
    )


def test_single_pair_evaluation_matches_all_pairs_result(spark, any_tables):
    reference_sql = f"""SELECT * FROM ({scoring_sql.ALL_PAIR_RESULTS})
                    WHERE source = 'office' AND target = 'gadgets'"""
    result_df = scoring.cross_evaluate(spark, any_tables)
    assert result_df.first().target_dataset_name == "flows-home-gadgets"
    metrics_df = result_df.drop("target_dataset_name", "target_test_file")
    assert_same_rows(metrics_df, run_duckdb_query(reference_sql, any_tables))


def test_approximate_roc_auc_is_within_error_bound(spark, any_tables):
    exact_auc = run_duckdb_query(metrics_sql.PAIR_ROC_AUC, any_tables)
    assert_same_rows(
        metrics.roc_auc_approx(spark, any_tables), exact_auc, tolerance=0.002
    )
