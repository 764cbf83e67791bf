"""Configuration and hyperparameters for a training run."""

from __future__ import annotations

import math
from dataclasses import dataclass

from flowsentry.functions.draws import DEFAULT_SEED
from flowsentry.operators.pca import DEFAULT_COMPONENTS
from flowsentry.schema import ATTACK, FEATURES, NORMAL


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The same settings and data give the same model at any cluster size.

    Rows are randomly partitioned into shards of about ``rows_per_shard``. In each epoch every
    shard takes one Adam step per ``batch_size`` rows, and then the shards' networks are averaged.
    Smaller shards increase parallelism; larger ones make more progress per epoch. Training stops
    early after ``patience`` epochs without improvement in the validation F1 of ``target_label``.
    """

    features: tuple[str, ...] = FEATURES
    components: int = DEFAULT_COMPONENTS
    hidden_units: tuple[int, ...] = (64, 32, 16)
    dropout_rate: float = 0.15
    l2_factor: float = 0.0001
    learning_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 60
    patience: int = 7
    balance_classes: bool = True
    target_label: int = ATTACK
    seed: int = DEFAULT_SEED
    rows_per_shard: int = 10_000

    def __post_init__(self):
        for name in ("features", "hidden_units"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        checks = {
            "components": 0 < self.components <= len(self.features),
            "hidden_units": min(self.hidden_units, default=0) > 0,
            "dropout_rate": 0 <= self.dropout_rate < 1,
            "l2_factor": self.l2_factor >= 0,
            "learning_rate": self.learning_rate > 0,
            "batch_size": self.batch_size > 0,
            "max_epochs": self.max_epochs > 0,
            "patience": self.patience > 0,
            "target_label": self.target_label in (NORMAL, ATTACK),
            "seed": self.seed >= 0,
            "rows_per_shard": self.rows_per_shard > 0,
        }
        if invalid := {
            name: getattr(self, name) for name, passed in checks.items() if not passed
        }:
            raise ValueError(f"training settings out of range: {invalid}")

    def shards_for(self, num_rows: int) -> int:
        return math.ceil(num_rows / self.rows_per_shard)
