"""The classifier's neural network.

Hidden layers are dense -> ReLU -> batch normalisation -> dropout; the output layer is a two-class
softmax. Parameters are stored in flat vectors, so an optimiser step takes only a few vector
operations and the replicas trained by different tasks can be averaged with a vector sum.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise, zip_longest
from typing import NamedTuple

import numpy as np

BATCH_NORM_EPSILON = 1e-3
PROBABILITY_CLIP = 1e-7


class Layer(NamedTuple):
    """One layer's parameters. The output layer has only ``kernel`` and ``bias``."""

    kernel: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray | None = None
    beta: np.ndarray | None = None
    moving_mean: np.ndarray | None = None
    moving_variance: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class Network:
    """``values`` holds all kernels, then biases, gammas, betas, moving means and variances.

    Replicas trained together are stacked as matrix rows; all views then keep that leading axis.
    """

    widths: tuple[int, ...]
    values: np.ndarray

    @classmethod
    def of_layers(cls, layers: list[Layer]) -> Network:
        """Copy ``layers`` into a network; the output layer uses only ``kernel`` and ``bias``."""
        widths = (len(layers[0].kernel), *(len(layer.bias) for layer in layers[:-1]), 2)
        network = cls(
            widths, np.zeros(sum(map(math.prod, chain(*_get_parameter_shapes(widths)))))
        )
        for index, (source_layer, target_layer) in enumerate(
            zip(layers, network.layers())
        ):
            for name, source, target in zip(Layer._fields, source_layer, target_layer):
                if target is None:
                    continue
                if np.shape(source) != target.shape:
                    raise ValueError(
                        f"{name} of layer {index} is not of shape {target.shape}"
                    )
                target[:] = source
        return network

    @classmethod
    def untrained(
        cls, input_dim: int, hidden_units: tuple[int, ...], seed: int
    ) -> Network:
        """Initialise with Glorot-uniform kernels, zero biases and identity batch normalisation."""
        rng = np.random.default_rng(seed)
        layers = []
        for fan_in, units in pairwise((input_dim, *hidden_units, 2)):
            limit = np.sqrt(6 / (fan_in + units))
            kernel = rng.uniform(-limit, limit, (fan_in, units))
            zeros, ones = np.zeros(units), np.ones(units)
            layers.append(Layer(kernel, zeros, ones, zeros, zeros, ones))
        return cls.of_layers(layers)

    def layers(self) -> list[Layer]:
        """Return the layers as views of ``values``; writing to them mutates the network."""
        shapes = _get_parameter_shapes(self.widths)
        leading_dims = self.values.shape[:-1]
        chunks = iter(
            np.split(self.values, list(accumulate(map(math.prod, chain(*shapes)))), -1)
        )
        params = [
            [next(chunks).reshape(leading_dims + shape) for shape in group]
            for group in shapes
        ]
        return [Layer(*arrays) for arrays in zip_longest(*params)]

    @property
    def hidden_kernels(self) -> np.ndarray:
        return self.values[..., : sum(map(math.prod, pairwise(self.widths[:-1])))]

    @property
    def trainable(self) -> np.ndarray:
        return self.values[..., : -2 * sum(self.widths[1:-1])]

    @property
    def moving_statistics(self) -> np.ndarray:
        return self.values[..., -2 * sum(self.widths[1:-1]) :]

    def penalty(self, l2_factor: float) -> float:
        """Return the L2 regularisation term; biases and the output layer are not penalised."""
        return l2_factor * float(self.hidden_kernels @ self.hidden_kernels)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an inference function that computes ln(p_attack / p_normal) for each input row.

        It uses the moving statistics and no dropout. Batch normalisation is then linear, so it is
        folded into the next dense layer.
        """
        layers = self.layers()
        dense_layers = [(layers[0].kernel, layers[0].bias)]
        for layer, next_layer in pairwise(layers):
            scale = layer.gamma / np.sqrt(layer.moving_variance + BATCH_NORM_EPSILON)
            offset = (layer.beta - layer.moving_mean * scale) @ next_layer.kernel
            dense_layers.append(
                (scale[:, None] * next_layer.kernel, offset + next_layer.bias)
            )

        def predict_log_odds(x: np.ndarray) -> np.ndarray:
            for depth, (kernel, bias) in enumerate(dense_layers):
                x = (np.maximum(x, 0, out=x) if depth else x) @ kernel
                x += bias
            return x[:, 1] - x[:, 0]

        return predict_log_odds


def _get_parameter_shapes(widths: tuple[int, ...]) -> list[list[tuple[int, ...]]]:
    """Return the per-layer parameter shapes, grouped by ``Layer`` field."""
    vector_shapes = [(units,) for units in widths[1:]]
    return [list(pairwise(widths)), vector_shapes, *[vector_shapes[:-1]] * 4]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid (two-class softmax) without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def cross_entropy(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative log of the clipped true-class probability for each row."""
    p_true = sigmoid(np.where(labels == 1, log_odds, -log_odds).astype(np.float64))
    return -np.log(np.clip(p_true, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP))
