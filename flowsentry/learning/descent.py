"""Task-local training: one epoch of mini-batch Adam over each of a task's shards."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

from flowsentry.learning.network import (
    BATCH_NORM_EPSILON,
    Layer,
    Network,
    cross_entropy,
    sigmoid,
)
from flowsentry.learning.settings import TrainingSettings

BATCH_NORM_MOMENTUM = 0.99
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7

# Rows are gathered and dropout masks are sampled for this many steps at a time.
_STEPS_PER_CHUNK = 16

# Index that broadcasts a per-unit vector over the rows of a batch.
_BROADCAST_OVER_ROWS = np.s_[..., None, :]


@dataclass(frozen=True, eq=False)
class TrainState:
    """A network and its Adam state: first and second moment estimates, and the step count."""

    network: Network
    moments: np.ndarray
    steps: float

    @classmethod
    def starting_from(cls, network: Network) -> TrainState:
        return cls(network, np.zeros((2, len(network.trainable))), 0.0)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.network.values, self.moments.ravel(), [self.steps]])

    @classmethod
    def from_vector(cls, template: Network, vector: np.ndarray) -> TrainState:
        values, moments, steps = np.split(vector, [len(template.values), -1])
        return cls(
            Network(template.widths, values), moments.reshape(2, -1), float(steps[0])
        )


class Shard(NamedTuple):
    """Training rows and the random generator used for their shuffling and dropout."""

    inputs: np.ndarray
    labels: np.ndarray
    random: np.random.Generator


def train_shard(
    state: TrainState,
    inputs: np.ndarray,
    labels: np.ndarray,
    class_weights: tuple[float, float],
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[TrainState, float, int]:
    """Train for one epoch over the shuffled rows, using the dtype of ``inputs``.

    Returns the new state, the summed loss including the L2 penalty, and the number of correct
    predictions.
    """
    return train_shards(state, [Shard(inputs, labels, rng)], class_weights, settings)[0]


def train_shards(
    state: TrainState,
    shards: Sequence[Shard],
    class_weights: tuple[float, float],
    settings: TrainingSettings,
) -> list[tuple[TrainState, float, int]]:
    """Return the ``train_shard`` result for each shard, vectorised across shards.

    A step on a small batch is dominated by numpy call overhead rather than arithmetic, so
    adjacent shards with equal batch sizes share those calls, each with its own replica of the
    network. This is most effective when the shards are sorted by length.
    """
    dtype = shards[0].inputs.dtype
    widths = state.network.widths
    values = np.tile(state.network.values.astype(dtype), (len(shards), 1))
    moments = np.tile(state.moments.astype(dtype)[:, None], (len(shards), 1))
    steps, losses, num_correct = np.full(len(shards), state.steps), *np.zeros(
        (2, len(shards))
    )
    weight_by_label = np.array(class_weights, dtype)
    step = state.steps

    @cache
    def get_replica_group(low: int, high: int) -> tuple[int | slice, _AdamOptimiser]:
        group = slice(low, high) if high - low > 1 else low
        return group, _AdamOptimiser(
            Network(widths, values[group]), moments[:, group], settings
        )

    chunk_size = settings.batch_size * _STEPS_PER_CHUNK
    permutations = [shard.random.permutation(len(shard.labels)) for shard in shards]
    max_rows = max(map(len, permutations))
    shape = len(shards), min(chunk_size, max_rows)
    x = np.zeros((*shape, widths[0]), dtype)
    y = np.zeros(shape, np.int8)
    keep_masks = [np.zeros((*shape, units), bool) for units in widths[1:-1]]
    log_odds = np.zeros(shape, dtype)
    dropout_scale = dtype.type(1 / (1 - settings.dropout_rate))
    for offset in range(0, max_rows, chunk_size):
        chunk_indices = [
            permutation[offset : offset + chunk_size] for permutation in permutations
        ]
        for i, (shard, indices) in enumerate(zip(shards, chunk_indices)):
            x[i, : len(indices)] = shard.inputs.take(indices, axis=0)
            y[i, : len(indices)] = shard.labels[indices]
            for mask in keep_masks:
                _fill_dropout_mask(
                    mask[i, : len(indices)], settings.dropout_rate, shard.random
                )
        row_weights = weight_by_label[y]
        lengths = list(map(len, chunk_indices))
        for start in range(0, max(lengths), settings.batch_size):
            step += 1
            for batch, low, high in _group_batches_by_size(
                lengths, start, settings.batch_size
            ):
                group, optimiser = get_replica_group(low, high)
                masks = [
                    mask[group, batch].astype(dtype) * dropout_scale
                    for mask in keep_masks
                ]
                losses[group] += optimiser.penalty() * (batch.stop - start)
                log_odds[group, batch] = optimiser.take_step(
                    step,
                    x[group, batch],
                    y[group, batch],
                    row_weights[group, batch],
                    masks,
                )
                steps[group] = step
        row_losses = cross_entropy(log_odds, y)
        for i, length in enumerate(lengths):
            losses[i] += row_losses[i, :length] @ row_weights[i, :length]
            num_correct[i] += np.count_nonzero(
                (log_odds[i, :length] > 0) == y[i, :length]
            )
    replicas = zip(values, moments.swapaxes(0, 1), steps.tolist())
    states = (
        TrainState(Network(widths, params), *adam_state)
        for params, *adam_state in replicas
    )
    return list(zip(states, losses.tolist(), map(int, num_correct)))


def _group_batches_by_size(
    lengths: list[int], start: int, batch_size: int
) -> Iterator[tuple[slice, int, int]]:
    """Group adjacent shards by batch size at ``start``, yielding the row slice and shard range."""
    low = 0
    for end, group in groupby(min(length, start + batch_size) for length in lengths):
        high = low + len(list(group))
        if end > start:
            yield slice(start, end), low, high
        low = high


def _fill_dropout_mask(mask: np.ndarray, rate: float, rng: np.random.Generator) -> None:
    """Sample a layer's per-row dropout ``mask`` in place; True means the unit is kept."""
    samples = rng.bit_generator.random_raw(math.ceil(mask.size / 4)).view(np.uint16)
    mask[:] = samples[: mask.size].reshape(mask.shape) >= int(rate * 2**16)


class _AdamOptimiser:
    """Applies Adam updates in place to one or more network replicas and their moments."""

    def __init__(
        self, network: Network, moments: np.ndarray, settings: TrainingSettings
    ):
        grads = Network(network.widths, np.zeros_like(network.values))
        self.layers = network.layers()
        self.gradients = grads.layers()
        self.weights = network.trainable
        self.gradient = grads.trainable
        self.kernels = network.hidden_kernels
        self.kernel_gradient = grads.hidden_kernels
        self.moving = network.moving_statistics
        self.observed = grads.moving_statistics
        self.moments = tuple(moments)
        self.settings = settings

    def penalty(self) -> np.ndarray:
        return self.settings.l2_factor * np.vecdot(self.kernels, self.kernels).astype(
            np.float64
        )

    def take_step(
        self, step: float, *batch: np.ndarray | list[np.ndarray]
    ) -> np.ndarray:
        """Apply one Adam update and return the log-odds. See ``backpropagate`` for ``batch``."""
        log_odds = backpropagate(self.layers, self.gradients, *batch)
        self.kernel_gradient += 2 * self.settings.l2_factor * self.kernels

        (first_moment, second_moment), gradient = self.moments, self.gradient.copy()
        delta = gradient - first_moment
        delta *= 1 - ADAM_BETA_1
        first_moment += delta
        np.square(gradient, out=delta)
        delta -= second_moment
        delta *= 1 - ADAM_BETA_2
        second_moment += delta

        bias_correction = math.sqrt(1 - ADAM_BETA_2**step) / (1 - ADAM_BETA_1**step)
        np.multiply(
            first_moment, self.settings.learning_rate * bias_correction, out=delta
        )
        denominator = np.sqrt(second_moment, out=gradient)
        denominator += ADAM_EPSILON
        delta /= denominator
        self.weights -= delta
        self.moving += (self.observed - self.moving) * (1 - BATCH_NORM_MOMENTUM)
        return log_odds


def backpropagate(
    layers: list[Layer],
    gradients: list[Layer],
    inputs: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    dropout_masks: list[np.ndarray],
) -> np.ndarray:
    """Fill ``gradients`` for one batch's mean weighted cross-entropy, and return its log-odds.

    The moving statistics have no gradient, so their slots store the batch mean and variance.
    With multiple network replicas, all arrays have a leading axis with one batch per replica.
    """
    batch_size = inputs.shape[-2]
    # Matrix products with these vectors are much faster than numpy's sum and mean.
    ones = np.ones(batch_size, inputs.dtype)
    mean_weights = ones / batch_size

    activations, forward_cache = inputs, []
    for layer, gradient, mask in zip(layers, gradients, dropout_masks):
        x_hat = activations @ layer.kernel
        x_hat += layer.bias[_BROADCAST_OVER_ROWS]
        x_hat *= (relu_mask := (x_hat > 0).astype(inputs.dtype))
        x_hat -= np.matmul(mean_weights, x_hat, out=gradient.moving_mean)[
            _BROADCAST_OVER_ROWS
        ]
        variance = np.matmul(
            mean_weights, np.square(x_hat), out=gradient.moving_variance
        )
        x_hat *= (inv_std := 1 / np.sqrt(variance + BATCH_NORM_EPSILON))[
            _BROADCAST_OVER_ROWS
        ]
        forward_cache.append(
            (layer, gradient, mask, activations, relu_mask, x_hat, inv_std)
        )
        activations = x_hat * layer.gamma[_BROADCAST_OVER_ROWS]
        activations += layer.beta[_BROADCAST_OVER_ROWS]
        activations *= mask

    logits = activations @ layers[-1].kernel + layers[-1].bias[_BROADCAST_OVER_ROWS]
    log_odds = logits[..., 1] - logits[..., 0]
    error = np.empty_like(logits)
    error[..., 1] = (sigmoid(log_odds) - labels) * row_weights / batch_size
    error[..., 0] = -error[..., 1]
    np.matmul(activations.mT, error, out=gradients[-1].kernel)
    np.matmul(ones, error, out=gradients[-1].bias)

    next_kernel = layers[-1].kernel
    for layer, gradient, mask, activations, relu_mask, x_hat, inv_std in reversed(
        forward_cache
    ):
        error = error @ next_kernel.mT
        error *= mask
        mean_beta_grad = np.matmul(ones, error, out=gradient.beta) / batch_size
        mean_gamma_grad = (
            np.matmul(ones, error * x_hat, out=gradient.gamma) / batch_size
        )
        # Each row also affects the rest of its batch through the batch mean and variance.
        error -= mean_beta_grad[_BROADCAST_OVER_ROWS]
        x_hat *= mean_gamma_grad[_BROADCAST_OVER_ROWS]
        error -= x_hat
        error *= (layer.gamma * inv_std)[_BROADCAST_OVER_ROWS]
        error *= relu_mask
        np.matmul(activations.mT, error, out=gradient.kernel)
        np.matmul(ones, error, out=gradient.bias)
        next_kernel = layer.kernel
    return log_odds
