"""Queries that evaluate models and training runs from their logged scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import metrics, roc, run_logs
from flowsentry.queries.tables import table
from flowsentry.schema import ATTACK, LABEL, NORMAL

PAIR_COLUMNS = ("source_key", "target_key")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged class probabilities into a predicted class and an attack score."""
    predictions_df = metrics.with_prediction(table(spark, data_dir, "flow_scores"))
    return predictions_df.select("flow_id", *PAIR_COLUMNS, LABEL, "prediction", "score")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and dataset."""
    metrics_df = metrics.with_attack_metrics(_compute_pair_counts(spark, data_dir))
    return metrics_df.select(*PAIR_COLUMNS, "scored_rows", "accuracy")


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model, dataset and target class."""
    return metrics.target_class_metrics(
        _compute_pair_counts(spark, data_dir), PAIR_COLUMNS, [ATTACK, NORMAL]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and dataset."""
    return metrics.confusion_matrix(_compute_pair_counts(spark, data_dir), PAIR_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages per model and dataset."""
    return metrics.classification_report(
        _compute_pair_counts(spark, data_dir), PAIR_COLUMNS
    )


def generalisation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's in-domain F1 with its cross-dataset F1."""
    return metrics.generalisation_gap(
        _compute_pair_counts(spark, data_dir), *PAIR_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and attack metrics per model and dataset at each alert threshold."""
    return metrics.threshold_sweep(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and dataset."""
    return roc.roc_auc(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.002 in a single pass, using bounded-size summaries."""
    return roc.roc_auc_approx(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model and dataset."""
    return roc.roc_curve(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)


def alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[float] = roc.DEFAULT_FPR_BUDGETS,
) -> DataFrame:
    """Find the threshold that maximises recall within each FPR budget, per model and dataset."""
    return roc.alert_thresholds(
        table(spark, data_dir, "flow_scores"), PAIR_COLUMNS, budgets
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted attack probabilities with observed attack rates per model and dataset."""
    return metrics.calibration(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)


def epoch_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack-class validation metrics per logged run and epoch."""
    return run_logs.epoch_metrics(table(spark, data_dir, "epoch_scores"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each logged run to find its stopping epoch and best epoch."""
    return run_logs.early_stopping(epoch_validation_metrics(spark, data_dir))


def select_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's best run and epoch by validation F1, with the run's hyperparameters."""
    runs_df = table(spark, data_dir, "training_runs")
    return run_logs.select_best_runs(early_stopping(spark, data_dir), runs_df)


def _compute_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(table(spark, data_dir, "flow_scores"), PAIR_COLUMNS)
