"""Evaluate past training runs from their logged validation scores.

Scores are first aggregated to one row per run and epoch, which keeps the windows here small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions import ratios
from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.metrics import confusion_counts
from flowsentry.schema import ATTACK

_HYPERPARAMETERS = ("learning_rate", "l2_factor", "dropout_rate")


def epoch_metrics(
    scores: DataFrame, target_label: int = ATTACK, prefix: str = "val"
) -> DataFrame:
    """Compute row count, accuracy and target-class precision, recall and F1 per run and epoch."""
    return confusion_counts(scores, ["run_id", "epoch"]).selectExpr(
        "run_id",
        "epoch",
        f"{ratios.TOTAL_ROWS} AS {prefix}_rows",
        f"{ratios.accuracy()} AS {prefix}_accuracy",
        *ratios.class_metrics(prefix + "_{}", target_label),
    )


def early_stopping(
    epochs: DataFrame, patience: int = TrainingSettings.patience
) -> DataFrame:
    """Simulate early stopping on per-epoch ``val_f1`` to find each run's last and best epochs.

    An epoch improves if its F1 exceeds all earlier ones. A run stops after ``patience`` consecutive
    epochs without improvement; any epochs logged after that are ignored.
    """
    run_window = Window.partitionBy("run_id").orderBy("epoch")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    is_improvement = F.coalesce(
        F.col("val_f1") > F.max("val_f1").over(preceding_window), F.lit(True)
    )
    epochs_since_improvement = F.col("step") - F.max(
        F.expr("if(improves, step, NULL)")
    ).over(run_window)
    trained_epochs = (
        epochs.withColumns(
            {"step": F.row_number().over(run_window), "improves": is_improvement}
        )
        .withColumn("stops", epochs_since_improvement >= patience)
        .withColumn("has_stopped", F.max("stops").over(preceding_window))
        .where("has_stopped IS NOT TRUE")
    )
    return trained_epochs.groupBy("run_id").agg(
        F.expr("max(if(improves, epoch, NULL)) AS best_epoch"),
        F.expr("max(val_f1) AS best_val_f1"),
        F.expr("int(count_if(improves)) AS checkpoints"),
        F.expr("max(epoch) AS last_epoch"),
        F.expr("max(step) AS epochs_trained"),
        F.expr("max(stops) AS stopped_early"),
    )


def select_best_runs(run_results: DataFrame, runs: DataFrame) -> DataFrame:
    """Select each dataset's highest-F1 run after ``early_stopping``, breaking ties by lowest id."""
    run_details = F.struct("run_id", "best_epoch", "best_val_f1", *_HYPERPARAMETERS)
    sort_key = F.struct(-F.col("best_val_f1"), "run_id")
    return (
        run_results.join(runs, "run_id")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("runs_compared"),
            F.min_by(run_details, sort_key).alias("best"),
        )
        .select("dataset", "runs_compared", "best.*")
    )
