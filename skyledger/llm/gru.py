"""A bidirectional GRU that classifies every byte in a window.

Both directions are computed in the same vectorised operations. The "direction" axis is 0 for
forward and 1 for backward, and the "gate" axis is ordered reset, update, candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding byte, which never occurs in UTF-8. Padded positions are masked out.
PAD = 0xFF
_BYTES = 256
_MAX_GRADIENT_NORM = 1.0


class GRUWeights(NamedTuple):
    """GRU parameters. Gradients use the same structure."""

    inputs: np.ndarray  # shape: (gate, direction * byte, hidden)
    recurrent: np.ndarray  # shape: (gate, direction, hidden, hidden)
    outputs: np.ndarray  # shape: (direction, class, hidden)
    bias: np.ndarray  # shape: (class,)


def init_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> GRUWeights:
    """Initialise small random weights, biasing the update gates to retain the previous state."""
    inputs = rng.normal(0, 0.1, (3, 2 * _BYTES, hidden_size))
    inputs[1] += 1.5
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
    return GRUWeights(
        *(
            np.float32(param)
            for param in (inputs, recurrent, outputs, np.zeros(num_classes))
        )
    )


def predict_proba(network: GRUWeights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (class, position, window), given one byte window per row."""
    return _softmax_output(network, _run(network, _input_indices(windows)))


def loss_and_gradient(
    network: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, GRUWeights]:
    """Return the mean per-byte cross-entropy against each window's label, and its gradient."""
    input_ids, cache = _input_indices(windows), []
    states = _run(network, input_ids, cache)
    probs = _softmax_output(network, states)
    valid_mask = windows.T != PAD
    loss_weights = (valid_mask / valid_mask.sum()).astype(probs.dtype)
    one_hot = np.arange(len(probs))[:, None, None] == labels
    loss = -(np.log((probs * one_hot).sum(axis=0) + 1e-30) * loss_weights).sum()

    d_logits = (probs - one_hot) * loss_weights
    d_logits_by_dir = np.stack([d_logits, d_logits[:, ::-1]])
    d_outputs = np.einsum("dktb,tdbh->dkh", d_logits_by_dir, states[1:], optimize=True)
    d_states = np.einsum(
        "dktb,dkh->tdbh", d_logits_by_dir, network.outputs, optimize=True
    )
    d_gates, d_recurrent = _backprop_through_time(network, states, cache, d_states)

    order = np.argsort(input_ids, axis=None, kind="stable")
    unique_ids, starts = np.unique(input_ids.ravel()[order], return_index=True)
    d_inputs = np.zeros_like(network.inputs)
    d_inputs[:, unique_ids] = np.add.reduceat(
        d_gates.reshape(3, input_ids.size, -1)[:, order], starts, 1
    )
    return float(loss), GRUWeights(
        d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))
    )


def train(
    network: GRUWeights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the weights in place on (windows, labels) batches, using Adam with learning rate decay."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        _, grads = loss_and_gradient(network, *next(batches))
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        step_size = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into `GRUWeights.inputs`, with shape (step, direction, window)."""
    forward = windows.T.astype(np.int16)
    return np.stack([forward, forward[::-1] + _BYTES], axis=1)


def _run(
    network: GRUWeights, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return all hidden states, starting with the initial zero state.

    If `cache` is given, the activations needed for backpropagation are appended to it.
    """
    num_steps, num_directions, batch_size = input_ids.shape
    hidden_size = network.recurrent.shape[-1]
    states = np.empty(
        (num_steps + 1, num_directions, batch_size, hidden_size), network.inputs.dtype
    )
    states[0] = 0
    for step_ids, prev_state, next_state in zip(input_ids, states, states[1:]):
        gates = network.inputs.take(step_ids, axis=1)
        hidden_proj = prev_state @ network.recurrent
        reset, update, candidate = gates
        _sigmoid(np.add(gates[:2], hidden_proj[:2], out=gates[:2]))
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax_output(network: GRUWeights, states: np.ndarray) -> np.ndarray:
    logits_by_dir = network.outputs @ states[1:].swapaxes(2, 3)
    logits = (
        logits_by_dir[:, 0] + logits_by_dir[::-1, 1] + network.bias[:, None]
    ).swapaxes(0, 1)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _backprop_through_time(
    network: GRUWeights, states: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the gate inputs at every step and of the recurrent weights."""
    d_gates = np.empty((3, *d_states.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(cache))):
        (reset, update, candidate), candidate_proj = cache[step]
        d_state += d_states[step]
        d_candidate_out = d_state * (1 - update)
        d_candidate = d_candidate_out * (1 - candidate * candidate)
        d_update = d_candidate_out * update * (states[step] - candidate)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate])
        d_gates[:, step] = d_hidden_proj
        d_hidden_proj[2] *= reset
        d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
    return d_gates, d_recurrent
