"""Training run state, used for reporting and for resuming from a checkpoint."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowsentry.learning.bundle import Bundle
from flowsentry.learning.descent import TrainState
from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.features import balanced_class_weight
from flowsentry.sources import files
from flowsentry.sources.small import create_local_df

STATE_FILE = "training_state.json"

_HISTORY_COLUMNS = """epoch int, attempt int, loss double, accuracy double, val_loss double,
    val_accuracy double, val_f1 double, val_precision double, val_recall double"""


@dataclass(frozen=True)
class RowCounts:
    train_normal: int
    train_attack: int
    val: int

    @property
    def train(self) -> int:
        return self.train_normal + self.train_attack


@dataclass(frozen=True, eq=False)
class TrainingRun:
    """Snapshot of a run. ``bundle`` is the best model so far and ``learner`` the latest state.

    ``starting_val_f1`` is set on a warm start, where the pretrained network counts as epoch 0.
    ``attempt`` counts how often the run was started, and ``edition`` is its input data version.
    """

    settings: TrainingSettings
    rows: RowCounts
    bundle: Bundle
    learner: TrainState
    explained_variance: float | None = None
    starting_val_f1: float | None = None
    history: tuple[dict, ...] = ()
    best_epoch: int = 0
    attempt: int = 1
    edition: str = ""

    @property
    def epochs_trained(self) -> int:
        return len(self.history)

    @property
    def best_val_f1(self) -> float | None:
        if self.best_epoch == 0:
            return self.starting_val_f1
        return self.history[self.best_epoch - 1]["val_f1"]

    @property
    def last_epoch(self) -> int:
        """The epoch after which training stops, unless validation F1 improves by then."""
        return min(self.settings.max_epochs, self.best_epoch + self.settings.patience)

    @property
    def class_weights(self) -> tuple[float, float]:
        if not self.settings.balance_classes:
            return 1.0, 1.0
        class_counts = (self.rows.train_normal, self.rows.train_attack)
        return tuple(
            balanced_class_weight(self.rows.train, count) for count in class_counts
        )

    def after_epoch(self, state: TrainState, metrics: dict[str, float]) -> TrainingRun:
        """Record an epoch and update the best model if F1 improved. Ties keep the earliest."""
        epoch = self.epochs_trained + 1
        record = {"epoch": epoch, "attempt": self.attempt, **metrics}
        run = replace(self, learner=state, history=(*self.history, record))
        if self.best_val_f1 is not None and metrics["val_f1"] <= self.best_val_f1:
            return run
        return replace(
            run, best_epoch=epoch, bundle=replace(self.bundle, network=state.network)
        )

    def history_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.history, _HISTORY_COLUMNS)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a checkpoint, saving the bundle first if the latest epoch is the best."""
        if self.best_epoch == self.epochs_trained:
            self.bundle.save(spark, folder)
        checkpoint = {
            field.name: getattr(self, field.name) for field in fields(self)
        } | {
            "settings": asdict(self.settings),
            "rows": asdict(self.rows),
            "bundle": self.bundle.to_row(),
            "learner": self.learner.to_vector().tolist(),
        }
        files.write_json(spark, f"{folder}/{STATE_FILE}", checkpoint)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainingRun | None:
        """Load the checkpoint in ``folder``, or return None if no epoch has completed."""
        checkpoint = files.read_json(spark, f"{folder}/{STATE_FILE}")
        if checkpoint is None:
            return None
        bundle = Bundle.from_row(checkpoint["bundle"])
        parsed_fields = {
            "settings": TrainingSettings(**checkpoint["settings"]),
            "rows": RowCounts(**checkpoint["rows"]),
            "bundle": bundle,
            "learner": TrainState.from_vector(
                bundle.network, np.array(checkpoint["learner"])
            ),
            "history": tuple(checkpoint["history"]),
        }
        return cls(**checkpoint | parsed_fields)
