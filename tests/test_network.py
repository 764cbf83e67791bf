"""Check the numerical routines of a training task against plain NumPy reference implementations."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from flowsentry.learning.descent import (
    TrainState,
    Shard,
    backpropagate,
    train_shard,
    train_shards,
)
from flowsentry.learning.network import Network, sigmoid
from flowsentry.learning.settings import TrainingSettings

RNG = np.random.default_rng(0)
INPUTS = RNG.normal(size=(12, 3))
LABELS = np.array([0, 0, 1] * 4, np.int8)
CLASS_WEIGHTS = (0.75, 1.5)
ROW_WEIGHTS = np.array(CLASS_WEIGHTS)[LABELS]


@pytest.fixture
def network():
    untrained = Network.untrained(3, (6, 4), seed=1)
    noise = np.random.default_rng(2).uniform(0, 0.3, len(untrained.values))
    return replace(untrained, values=untrained.values + noise)


def softmax_outputs(network, masks, use_batch_statistics):
    x, (*hidden_layers, output_layer) = INPUTS, network.layers()
    for layer, mask in zip(hidden_layers, masks):
        activations = np.maximum(x @ layer.kernel + layer.bias, 0)
        mean = layer.moving_mean
        variance = layer.moving_variance
        if use_batch_statistics:
            mean = activations.mean(axis=0)
            variance = activations.var(axis=0)
        x = (
            layer.gamma * (activations - mean) / np.sqrt(variance + 0.001) + layer.beta
        ) * mask
    exp_logits = np.exp(x @ output_layer.kernel + output_layer.bias)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def training_loss(network, masks=(1, 1), l2_factor=0.0):
    true_class_probs = softmax_outputs(network, masks, True)[
        np.arange(len(LABELS)), LABELS
    ]
    l2_penalty = l2_factor * sum(
        (layer.kernel**2).sum() for layer in network.layers()[:-1]
    )
    return np.mean(-np.log(true_class_probs) * ROW_WEIGHTS) + l2_penalty


def finite_differences(network, **options):
    def perturbed_loss(delta):
        return training_loss(replace(network, values=network.values + delta), **options)

    deltas = np.eye(len(network.trainable), len(network.values)) * 1e-6
    return np.array(
        [(perturbed_loss(delta) - perturbed_loss(-delta)) / 2e-6 for delta in deltas]
    )


def test_default_network_has_4210_trainable_parameters():
    defaults = TrainingSettings()
    assert (
        len(Network.untrained(defaults.components, defaults.hidden_units, 0).trainable)
        == 4210
    )


def test_scoring_uses_moving_statistics_and_no_dropout(network):
    expected = softmax_outputs(network, (1, 1), use_batch_statistics=False)[:, 1]
    np.testing.assert_allclose(sigmoid(network.scorer()(INPUTS)), expected, rtol=1e-12)


def test_sigmoid_is_stable_for_extreme_logits():
    assert sigmoid(np.array([-1e300, 0, 1e300])).tolist() == [0, 0.5, 1]


def test_gradients_match_finite_differences(network):
    masks = [(RNG.random((len(LABELS), units)) > 0.25) / 0.75 for units in (6, 4)]
    gradients = replace(network, values=np.zeros_like(network.values))
    backpropagate(
        network.layers(), gradients.layers(), INPUTS, LABELS, ROW_WEIGHTS, masks
    )
    expected = finite_differences(network, masks=masks)
    np.testing.assert_allclose(gradients.trainable, expected, atol=1e-7)


def test_each_batch_applies_one_adam_step(network):
    settings = TrainingSettings(dropout_rate=0, l2_factor=0.01, batch_size=len(LABELS))
    state = TrainState.starting_from(network)
    first_moment = 0
    second_moment = 0
    for step in (1, 2, 3):
        old_network = state.network
        gradient = finite_differences(state.network, l2_factor=0.01)
        state, loss, _ = train_shard(
            state, INPUTS, LABELS, CLASS_WEIGHTS, settings, RNG
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        expected = old_network.trainable - step_size * first_moment / (
            np.sqrt(second_moment) + 1e-7
        )
        np.testing.assert_allclose(state.network.trainable, expected, atol=1e-6)
        assert loss / len(LABELS) == pytest.approx(
            training_loss(old_network, l2_factor=0.01)
        )

        old_layer = old_network.layers()[0]
        new_layer = state.network.layers()[0]
        activations = np.maximum(INPUTS @ old_layer.kernel + old_layer.bias, 0)
        mean = activations.mean(axis=0)
        variance = activations.var(axis=0)
        assert new_layer.moving_mean == pytest.approx(
            0.99 * old_layer.moving_mean + 0.01 * mean
        )
        assert new_layer.moving_variance == pytest.approx(
            0.99 * old_layer.moving_variance + 0.01 * variance
        )


@pytest.mark.parametrize(("batch_size", "steps"), [(11, 2), (2, 6), (5, 3)])
def test_partial_final_batch_is_not_dropped(network, monkeypatch, batch_size, steps):
    spy = Mock(wraps=backpropagate)
    monkeypatch.setattr("flowsentry.learning.descent.backpropagate", spy)
    settings = TrainingSettings(batch_size=batch_size)
    initial_state = TrainState.starting_from(network)
    state, loss, _ = train_shard(
        initial_state, INPUTS, LABELS, CLASS_WEIGHTS, settings, RNG
    )
    seen_inputs = np.concatenate([call.args[2] for call in spy.call_args_list])
    assert sorted(seen_inputs.tolist()) == sorted(INPUTS.tolist())
    assert state.steps == steps
    assert np.isfinite([loss, *state.to_vector()]).all()


def random_shards(shard_sizes, precision=np.float32):
    rngs = map(np.random.default_rng, range(len(shard_sizes)))
    return [
        Shard(
            rng.normal(size=(num_rows, 20)).astype(precision),
            rng.integers(2, size=num_rows),
            rng,
        )
        for num_rows, rng in zip(shard_sizes, rngs)
    ]


@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize("hidden_units", [(64, 32, 16), (5, 1)])
def test_multi_shard_training_exactly_matches_single_shard_training(
    precision, hidden_units
):
    shard_sizes = [1, 1, 33, 511, 512, 513, 513, 1100, 1090, 40, 1100]
    settings = TrainingSettings()
    initial_state = TrainState.starting_from(Network.untrained(20, hidden_units, 0))
    results = train_shards(
        initial_state, random_shards(shard_sizes, precision), CLASS_WEIGHTS, settings
    )
    for shard, (state, *metrics) in zip(
        random_shards(shard_sizes, precision), results, strict=True
    ):
        expected_state, *expected_metrics = train_shard(
            initial_state, *shard[:2], CLASS_WEIGHTS, settings, shard.random
        )
        assert (state.to_vector().tolist(), metrics) == (
            expected_state.to_vector().tolist(),
            expected_metrics,
        )


def test_full_batches_are_vectorised_across_shards(monkeypatch):
    spy = Mock(wraps=backpropagate)
    monkeypatch.setattr("flowsentry.learning.descent.backpropagate", spy)
    initial_state = TrainState.starting_from(Network.untrained(20, (4,), 0))
    shard_sizes = [320] * 7 + [325]
    results = train_shards(
        initial_state, random_shards(shard_sizes), CLASS_WEIGHTS, TrainingSettings()
    )
    assert [state.steps for state, _, _ in results] == [10] * 7 + [11]
    assert spy.call_count == 11


def test_shard_count_scales_linearly_with_row_count():
    row_counts = (1, 10_000, 10_001, 4_200_000, 10**12)
    assert [TrainingSettings().shards_for(num_rows) for num_rows in row_counts] == [
        1,
        1,
        2,
        420,
        10**8,
    ]


def test_error_lists_all_out_of_range_settings():
    with pytest.raises(ValueError, match="components.*dropout_rate"):
        TrainingSettings(components=42, dropout_rate=1)
