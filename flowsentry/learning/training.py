"""Data-parallel training with early stopping.

A Spark job per batch of 32 rows would be all overhead. Instead every shard takes one Adam step per
batch of its own rows, and the shards' states are averaged after each epoch: local SGD (Zinkevich
et al., 2010; Stich, 2019). The driver holds only a few networks and never collects flow records.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from flowsentry.functions.draws import FLOW_ID, RowKey
from flowsentry.learning.blocks import Block, Blocks
from flowsentry.learning.bundle import Bundle
from flowsentry.learning.descent import TrainState, Shard, train_shards
from flowsentry.learning.inputs import RowSummary, StagedRows, staged_rows, summarise
from flowsentry.learning.network import Network
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.state import TrainingRun
from flowsentry.learning.validation import validate
from flowsentry.session import JobPool

log = logging.getLogger(__name__)

# Row budget per vectorised step. Divided by the batch size, it gives the number of shards
# that a task trains at once.
_ROWS_PER_VECTORISED_STEP = 1_024


class MissingClassError(ValueError):
    """Training from scratch and class weighting each require both normal and attack flows."""


def train(
    train_flows: DataFrame,
    val_flows: DataFrame,
    folder: str,
    model_key: str,
    settings: TrainingSettings = TrainingSettings(),
    *,
    key: RowKey = FLOW_ID,
    start_from: Bundle | None = None,
    resume: bool = False,
    edition: str = "",
    pause_after: int | None = None,
    on_epoch: Callable[[TrainingRun], None] | None = None,
    summary: RowSummary | None = None,
    staged: StagedRows | None = None,
) -> TrainingRun:
    """Fit scaler, PCA and network on clean flows, keeping the epoch with the best validation F1.

    A checkpoint is written to ``folder`` after every epoch, and the bundle whenever F1 improves.

    :param start_from: a model to warm-start from. Its features, scaler and PCA axes are reused,
        and its network is kept unless an epoch improves on it.
    :param resume: resume from the checkpoint in ``folder``, if any, as if uninterrupted.
    :param edition: the input data version. A checkpoint from another version is not resumed.
    :param pause_after: return after this epoch at the latest, so the run can be resumed later.
    :param on_epoch: callback invoked with the run's state after each epoch is checkpointed.
    :param summary: a precomputed summary of the input rows, if available.
    :param staged: the input rows, if the caller has already staged them for several runs.
    """
    if start_from is not None:
        components, *hidden_units, _ = start_from.network.widths
        settings = replace(
            settings,
            features=start_from.features,
            components=components,
            hidden_units=hidden_units,
        )
    summary = summary or summarise(train_flows, val_flows, settings.features)
    spark = train_flows.sparkSession
    counts = summary.rows
    allow_single_class = start_from is not None and not settings.balance_classes
    if not (
        counts.train
        if allow_single_class
        else counts.train_normal and counts.train_attack
    ):
        raise MissingClassError(f"the training rows lack a class: {counts}")
    if not counts.val:
        log.warning(
            "there are no validation rows, so no later epoch can beat the first"
        )

    checkpoint = TrainingRun.load(spark, folder) if resume else None
    if checkpoint and checkpoint.edition == edition:
        if (checkpoint.settings, checkpoint.rows) != (settings, counts):
            raise ValueError(
                f"the run saved in {folder} had other settings or other rows"
            )
        run = replace(checkpoint, attempt=checkpoint.attempt + 1)
    else:
        run = replace(
            _create_run(summary, model_key, settings, start_from), edition=edition
        )
    final_epoch = settings.max_epochs if pause_after is None else pause_after
    if run.epochs_trained >= min(run.last_epoch, final_epoch):
        return run

    # With a scaler fitted on other data, squaring the inputs can overflow float32.
    dtype = np.float32 if start_from is None else np.float64
    staging = staged_rows(
        train_flows, val_flows, counts, run.bundle.projection, settings, key, dtype
    )
    with nullcontext(staged) if staged else staging as staged, JobPool(
        spark, threads=1
    ) as pool:
        if start_from is not None and run.starting_val_f1 is None:
            metrics = validate(run.bundle.network, staged.validation, settings)
            run = replace(run, starting_val_f1=metrics["val_f1"])
            run.bundle.save(spark, folder)

        epochs = _train_epochs(run, staged.blocks)
        futures = deque()
        while (remaining := min(run.last_epoch, final_epoch) - run.epochs_trained) > 0:
            # These epochs run regardless of the validation results, so submit them in advance.
            futures.extend(
                pool.submit(next, epochs) for _ in range(remaining - len(futures))
            )
            state, metrics = futures.popleft().result()
            metrics |= validate(state.network, staged.validation, settings)
            run = run.after_epoch(state, metrics)
            run.save(spark, folder)
            log.info("model %r: %s", model_key, run.history[-1])
            if on_epoch:
                on_epoch(run)
    return run


def _create_run(
    summary: RowSummary,
    model_key: str,
    settings: TrainingSettings,
    start_from: Bundle | None,
) -> TrainingRun:
    if start_from is not None:
        bundle = replace(start_from, key=model_key)
        explained_variance = None
    else:
        projection, explained_variance = summary.fit(settings)
        network = Network.untrained(
            settings.components, settings.hidden_units, settings.seed
        )
        bundle = Bundle(model_key, projection, network)
    state = TrainState.starting_from(bundle.network)
    return TrainingRun(settings, summary.rows, bundle, state, explained_variance)


def _train_epochs(
    run: TrainingRun, blocks: Blocks
) -> Iterator[tuple[TrainState, dict[str, float]]]:
    """Continue training ``run``, yielding the state and training metrics after each epoch."""
    state = run.learner
    for epoch in count(run.epochs_trained + 1):
        state, metrics = _train_epoch(state, blocks, run, epoch)
        yield state, metrics


def _train_epoch(
    state: TrainState, blocks: Blocks, run: TrainingRun, epoch: int
) -> tuple[TrainState, dict[str, float]]:
    """Train every shard starting from ``state`` and average the results, weighted by row count."""
    settings = run.settings
    class_weights = run.class_weights
    components = state.network.widths[0]

    def to_shard(shard_id: int, inputs: np.ndarray, labels: np.ndarray) -> Shard:
        rng = np.random.default_rng([settings.seed, epoch, shard_id + 1])
        return Shard(np.ascontiguousarray(inputs[:, :components]), labels, rng)

    def train_group(group: list[Block]) -> Iterator[np.ndarray]:
        shards = [to_shard(*block) for block in group]
        results = train_shards(state, shards, class_weights, settings)
        for (_, labels, _), (trained, loss, num_correct) in zip(shards, results):
            yield np.concatenate(
                [[len(labels), loss, num_correct], trained.to_vector() * len(labels)]
            )

    shards_per_group = _ROWS_PER_VECTORISED_STEP // settings.batch_size
    totals = blocks.joint_total(
        train_group, 3 + len(state.to_vector()), shards_per_group
    )
    if not np.isfinite(totals).all():
        raise FloatingPointError("training diverged; lower the learning rate")
    num_rows, loss, num_correct = totals[:3].tolist()
    if num_rows != run.rows.train:
        raise RuntimeError(
            f"the training rows changed from {run.rows.train} to {num_rows:.0f}"
        )
    averaged_state = TrainState.from_vector(state.network, totals[3:] / num_rows)
    return averaged_state, {"loss": loss / num_rows, "accuracy": num_correct / num_rows}
