"""Check evaluation metrics against known values and ROC AUC against a brute-force reference."""

import math

import numpy as np
import pytest

from flowsentry.operators import metrics, roc, run_logs
from tests.support import brute_force_auc, make_df, collect_sorted

LABELS = [0, 0, 0, 0, 0, 1, 1, 1]
SCORES = [0.1, 0.2, 0.5, 0.6, 0.7, 0.5, 0.8, 0.9]
INVALID_SCORE_ROWS = [
    (None, 0.1, 0.9),
    (2, 0.1, 0.9),
    (1, None, 0.9),
    (0, 0.1, math.nan),
    (1, 0.0, 1.1),
]


def make_scores_df(spark, labels, scores):
    rows = [(int(label), 1 - score, score) for label, score in zip(labels, scores)]
    return make_df(
        spark,
        rows + INVALID_SCORE_ROWS,
        "label tinyint, p_normal double, p_attack double",
    )


def test_tied_probabilities_are_classified_as_normal(spark):
    assert collect_sorted(
        metrics.confusion_counts(make_scores_df(spark, LABELS, SCORES))
    ) == [(3, 2, 1, 2)]


def test_classification_report_includes_both_classes_accuracy_and_averages(spark):
    report_df = metrics.classification_report(
        metrics.confusion_counts(make_scores_df(spark, LABELS, SCORES))
    )
    assert {
        name: [round(value, 6) for value in values]
        for name, *values in report_df.collect()
    } == {
        "0": [0.75, 0.6, 0.666667, 5],
        "1": [0.5, 0.666667, 0.571429, 3],
        "accuracy": [0.625, 0.625, 0.625, 8],
        "macro avg": [0.625, 0.633333, 0.619048, 8],
        "weighted avg": [0.65625, 0.625, 0.630952, 8],
    }


def test_missing_class_yields_zero_metrics_and_null_auc(spark):
    normal_only_df = make_scores_df(spark, [0, 0], [0.1, 0.2])
    counts_df = metrics.confusion_counts(normal_only_df)
    matrix = collect_sorted(metrics.confusion_matrix(counts_df))
    assert matrix == [("real_attack_1", 0, 0), ("real_normal_0", 2, 0)]
    assert collect_sorted(metrics.target_class_metrics(counts_df)) == [
        (1, 2, 1.0, 0.0, 0.0, 0.0)
    ]
    for auc_fn in (roc.roc_auc, roc.roc_auc_approx):
        assert collect_sorted(auc_fn(normal_only_df)) == [(2, 0, None)]
        assert collect_sorted(auc_fn(make_scores_df(spark, [], []))) == [(0, 0, None)]


@pytest.mark.parametrize("shape", ["spread", "crowded", "tied", "inverted"])
def test_roc_auc_matches_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 6000)
    signal = rng.normal(labels, 1)
    scores = {
        "spread": 1 / (1 + np.exp(-signal)),
        "crowded": 1 / (1 + np.exp(-60 * signal)),
        "tied": np.clip(np.round(signal, 1), 0, 1),
        "inverted": 1 / (1 + np.exp(signal)),
    }[shape]
    scores_df = make_scores_df(spark, labels, scores)
    exact_auc = brute_force_auc(labels, scores)
    assert roc.roc_auc(scores_df).first().roc_auc == pytest.approx(exact_auc, abs=1e-12)
    assert roc.roc_auc_approx(scores_df).first().roc_auc == pytest.approx(
        exact_auc, abs=0.002
    )
    float32_auc = brute_force_auc(labels, scores.astype(np.float32).astype(float))
    assert roc.confusion_counts_and_auc(scores_df).first().roc_auc == pytest.approx(
        float32_auc, abs=1e-12
    )


def test_selects_lowest_threshold_within_each_false_positive_budget(spark):
    scores_df = make_scores_df(spark, [0, *LABELS[1:]], [0.95, *SCORES[1:]])
    assert collect_sorted(roc.alert_thresholds(scores_df, budgets=[0.1, 0.2, 0.8])) == [
        (0.1, None, None, None, None, None),
        (0.2, 0.8, 2, 1, 2 / 3, 0.2),
        (0.8, 0.5, 3, 4, 1.0, 0.8),
    ]


def test_early_stopping_triggers_after_seven_epochs_without_strict_f1_improvement(
    spark,
):
    f1_by_run = {
        1: [0.5, *[0.7] * 8, 0.9],
        2: [0.5, *[0.4] * 6, 0.6, 0.6],
        3: [0.0],
    }
    rows = [
        (run_id, i + 1, f1)
        for run_id, f1_scores in f1_by_run.items()
        for i, f1 in enumerate(f1_scores)
    ]
    result_df = run_logs.early_stopping(
        make_df(spark, rows, "run_id int, epoch int, val_f1 double")
    )
    assert collect_sorted(result_df) == [
        (1, 2, 0.7, 2, 9, 9, True),
        (2, 8, 0.6, 2, 9, 9, False),
        (3, 1, 0.0, 1, 1, 1, False),
    ]
