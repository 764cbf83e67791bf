"""Training job: fit on the training set, select on the validation set and evaluate on the test set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions import ratios
from flowsentry.functions.draws import FLOW_ID, RowKey
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.state import TrainingRun
from flowsentry.learning.training import train
from flowsentry.operators import metrics, roc, scoring
from flowsentry.schema import ATTACK, LABEL, SPLITS, require_columns
from flowsentry.session import run_in_parallel
from flowsentry.sources.csv_export import read_exported_csv, write_csv
from flowsentry.sources.small import create_local_df

_SUMMARY_SCHEMA = """
    dataset string, dataset_name string, train_file string, val_file string, test_file string,
    target_label int, train_rows bigint, val_rows bigint, test_rows bigint,
    pca_components int, pca_explained_variance double,
    accuracy double, precision_target double, recall_target double, f1_target double,
    roc_auc double, class_weight_0 double, class_weight_1 double,
    nn_batch_size int, epochs_configured int, epochs_trained int,
    learning_rate double, l2_factor double, dropout_rate double, early_stop_patience int"""


@dataclass(frozen=True)
class Splits:
    """Train, validation and test splits of the cleaned flows.

    ``paths`` holds each split's source path for reporting. ``edition`` is a version identifier
    that changes when the splits are rewritten.
    """

    train: DataFrame
    val: DataFrame
    test: DataFrame
    key: RowKey = FLOW_ID
    paths: Mapping[str, str] = field(default_factory=dict)
    edition: str = ""

    @classmethod
    def by_column(cls, flows_df: DataFrame, key: RowKey = FLOW_ID) -> Splits:
        """Build the splits by filtering a DataFrame on its ``split`` column."""
        return cls(
            *(flows_df.where(F.col("split") == name).drop("split") for name in SPLITS),
            key,
        )

    def where(self, condition: Column) -> Splits:
        return replace(
            self, **{name: getattr(self, name).where(condition) for name in SPLITS}
        )

    def of(self, dataset: str) -> Splits:
        return self.where(F.col("dataset") == dataset)

    def together(self) -> DataFrame:
        """Union all splits into one DataFrame with a ``split`` column."""
        train_df, val_df, test_df = (
            getattr(self, name).withColumn("split", F.lit(name)) for name in SPLITS
        )
        return train_df.unionByName(val_df, True).unionByName(test_df, True)

    def fit(
        self,
        folder: str,
        model_key: str,
        settings: TrainingSettings = TrainingSettings(),
        **options,
    ) -> TrainingRun:
        """Train a model with the test set held out and write its training history to ``folder``."""
        options |= {"key": self.key, "edition": self.edition}
        run = train(self.train, self.val, folder, model_key, settings, **options)
        history_df = run.history_table(self.train.sparkSession)
        write_csv(history_df.coalesce(1), f"{folder}/training_history")
        return run


def train_and_evaluate(
    splits: Splits,
    folder: str,
    dataset: str,
    dataset_name: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    **options,
) -> DataFrame:
    """Train and evaluate a model on one dataset's ``splits`` and return a single-row run summary.

    Writes the model bundle and training state to ``folder``, along with CSVs of the training
    history, run summary, and test-set confusion matrix and classification report. ``options`` are
    forwarded to ``train``.
    """
    spark = splits.train.sparkSession
    require_columns(splits.test, [*settings.features, LABEL], "evaluation")
    run = splits.fit(folder, dataset, settings, **options)
    counts_df = _compute_test_counts(run, splits.test)
    metrics_df = counts_df.selectExpr(
        f"{ratios.TOTAL_ROWS} AS test_rows",
        f"{ratios.accuracy()} AS accuracy",
        *ratios.class_metrics("{}_target", settings.target_label),
        "roc_auc",
    )
    summary = {
        "dataset": dataset,
        "dataset_name": dataset_name,
        **{f"{name}_file": splits.paths.get(name) for name in SPLITS},
        **metrics_df.first().asDict(),
        **_summarize_run(run),
    }
    reports = {
        "run_summary": create_local_df(spark, [summary], _SUMMARY_SCHEMA),
        "confusion_matrix": metrics.confusion_matrix(counts_df),
        "classification_report": metrics.classification_report(counts_df),
    }
    run_in_parallel(
        spark, lambda name: write_csv(reports[name], f"{folder}/{name}"), reports
    )
    return reports["run_summary"]


def compute_target_class_metrics(run: TrainingRun, test_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics, treating the run's target class as positive.

    Returns one 'val' row per epoch and one 'test' row for the best epoch's model.
    """
    target_label = run.settings.target_label
    rows = [
        {
            "split": "val",
            "epoch": epoch["epoch"],
            **{n: epoch[f"val_{n}"] for n in ratios.CONFUSION_CONDITIONS},
        }
        for epoch in run.history
    ]
    counts = metrics.confusion_counts(
        scoring.score(test_df, [run.bundle], [LABEL])
    ).first()
    test_counts = dict(
        zip(
            ratios.CONFUSION_CONDITIONS,
            counts if target_label == ATTACK else reversed(counts),
        )
    )
    rows.append({"split": "test", "epoch": run.best_epoch, **test_counts})
    schema = "split string, epoch int, tn bigint, fp bigint, fn bigint, tp bigint"
    return create_local_df(test_df.sparkSession, rows, schema).selectExpr(
        "split",
        "epoch",
        f"{target_label} AS target_label",
        "tp + fn AS target_rows",
        "tn + fp AS other_rows",
        *ratios.CONFUSION_CONDITIONS,
        *ratios.class_metrics("{}_target"),
    )


def read_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run summary that ``train_and_evaluate`` wrote to ``folder``."""
    return read_exported_csv(spark, f"{folder}/run_summary", _SUMMARY_SCHEMA)


def _compute_test_counts(run: TrainingRun, test_df: DataFrame) -> DataFrame:
    """Return one materialised row of confusion counts and ``roc_auc``, even for an empty test set."""
    scored_df = scoring.score(test_df, [run.bundle], [LABEL])
    row = roc.confusion_counts_and_auc(scored_df, ["model_key"]).first()
    counts = row.asDict() if row else dict.fromkeys(ratios.CONFUSION_CONDITIONS, 0)
    schema = "tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double"
    return create_local_df(test_df.sparkSession, [counts], schema)


def _summarize_run(run: TrainingRun) -> dict:
    settings = run.settings
    return {
        "target_label": settings.target_label,
        "train_rows": run.rows.train,
        "val_rows": run.rows.val,
        "pca_components": settings.components,
        "pca_explained_variance": run.explained_variance,
        "class_weight_0": run.class_weights[0],
        "class_weight_1": run.class_weights[1],
        "nn_batch_size": settings.batch_size,
        "epochs_configured": settings.max_epochs,
        "epochs_trained": run.epochs_trained,
        "learning_rate": settings.learning_rate,
        "l2_factor": settings.l2_factor,
        "dropout_rate": settings.dropout_rate,
        "early_stop_patience": settings.patience,
    }
