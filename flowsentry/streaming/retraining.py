"""Incremental model retraining on a stream of labelled flows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsentry.learning.bundle import BUNDLE_FILE, Bundle
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.training import train
from flowsentry.operators.features import count_rows_by_class
from flowsentry.sources import files
from flowsentry.sources.small import create_local_df
from flowsentry.streaming.job import StreamingJob

_LOG_SCHEMA = """model_key string, delivery bigint, train_rows bigint, epochs_trained int,
                  val_f1_before double, val_f1_after double, published boolean"""


class RetrainingJob(StreamingJob):
    """Fine-tunes the published model on each micro-batch and publishes it if it improves.

    The validation set is fixed, so the published model's validation F1 never decreases. Each
    micro-batch has its own run directory: a replayed batch resumes that run instead of training on
    the same rows twice, and every previously published model can be loaded from there.
    """

    def start(
        self,
        train_flows: DataFrame,
        val_flows: DataFrame,
        initial_model: Bundle,
        settings: TrainingSettings = TrainingSettings(),
    ) -> list[StreamingQuery]:
        if not files.exists(self.spark, f"{self.published_folder}/{BUNDLE_FILE}"):
            initial_model.save(self.spark, self.published_folder)
        log_table = self._snapshots("log")
        if log_table.current() is None:
            log_table.replace(create_local_df(self.spark, [], _LOG_SCHEMA))

        def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if entry := self._learn(batch_df, batch_id, val_flows, settings):
                log_table.upsert(
                    create_local_df(self.spark, [entry], _LOG_SCHEMA), ["delivery"]
                )

        return [self._for_each_delivery("log", train_flows, train_on_batch)]

    @property
    def published_folder(self) -> str:
        return f"{self.folder}/published"

    def published(self) -> Bundle:
        return Bundle.load(self.spark, self.published_folder)

    def log(self) -> DataFrame:
        """Return one row per non-empty micro-batch, with F1 before and after and publish status."""
        return self._snapshots("log").read()

    def _learn(
        self,
        batch_df: DataFrame,
        batch_id: int,
        val_flows: DataFrame,
        settings: TrainingSettings,
    ) -> dict | None:
        class_counts = count_rows_by_class(batch_df).first()
        if not any(class_counts):
            return None
        # Disable class weighting if a class is missing, e.g. in a batch with no attacks.
        settings = replace(
            settings, balance_classes=settings.balance_classes and all(class_counts)
        )
        model = self.published()
        run_dir = f"{self.folder}/runs/delivery={batch_id}"
        run = train(
            batch_df,
            val_flows,
            run_dir,
            model.key,
            settings,
            start_from=model,
            resume=True,
        )
        if improved := run.best_epoch > 0:
            run.bundle.save(self.spark, self.published_folder)
        return {
            "model_key": model.key,
            "delivery": batch_id,
            "train_rows": run.rows.train,
            "epochs_trained": run.epochs_trained,
            "val_f1_before": run.starting_val_f1,
            "val_f1_after": run.best_val_f1,
            "published": improved,
        }
