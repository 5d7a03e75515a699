"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Sequences have shape (time, feature, batch), so that every time step operates on contiguous rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. GRU weights have direction as axis 0 and gate order update, reset, candidate."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * scaled_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": 0.1 * scaled_normal(2 * hidden_size),
        "output": 0.1 * scaled_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit of each sequence, attending only to positions where ``mask`` is true."""
    return _attention_pool(weights, _compute_hidden_states(weights, inputs), mask)[0]


def compute_loss_and_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the mean cross-entropy and its weight and input gradients, using full backpropagation through time."""
    cache: list[tuple] = []
    states = _compute_hidden_states(weights, inputs, cache)
    logits, attention, pooled = _attention_pool(weights, states, mask)
    d_logits = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
    values = weights["output"] @ states
    d_scores = attention * (values - (attention * values).sum(axis=0)) * d_logits
    d_states = weights["output"][:, None] * (attention * d_logits)[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]

    hidden_size = states.shape[1] // 2
    d_outputs = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )
    d_input_proj, d_hidden_proj = np.empty(
        (2, len(inputs), 2, 3 * hidden_size, len(labels)), inputs.dtype
    )
    d_state = 0
    recurrent_transposed = weights["recurrent"].swapaxes(1, 2)
    for step in reversed(range(len(inputs))):
        prev_state, update, reset, candidate, hidden_proj = cache[step]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_input_proj[step, :, :hidden_size] = (
            d_state * (prev_state - candidate) * update * (1 - update)
        )
        d_input_proj[step, :, hidden_size:-hidden_size] = (
            d_candidate * hidden_proj * reset * (1 - reset)
        )
        d_input_proj[step, :, -hidden_size:] = d_candidate
        d_hidden_proj[step] = d_input_proj[step]
        d_hidden_proj[step, :, -hidden_size:] *= reset
        d_state = d_state * update + recurrent_transposed @ d_hidden_proj[step]

    gradients = {
        "input": (d_input_proj @ _stack_directions(inputs).swapaxes(2, 3)).sum(axis=0),
        "recurrent": (
            d_hidden_proj @ np.stack([step[0] for step in cache]).swapaxes(2, 3)
        ).sum(axis=0),
        "bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.einsum("tfs,ts->f", states, d_scores),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return (
        float(np.mean(np.logaddexp(0, logits) - labels * logits)),
        gradients,
        d_inputs[:, 0] + d_inputs[::-1, 1],
    )


class Adam:
    """Adam optimizer that updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: Mapping[str, float]) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-6)
            )


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states per position. Both directions run in one loop."""
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    for step, step_inputs in enumerate(_stack_directions(inputs)):
        input_proj = weights["input"] @ step_inputs
        hidden_proj = weights["recurrent"] @ state
        input_proj += weights["bias"]
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if cache is not None:
            cache.append(
                (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
            )
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.where(mask, weights["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tfs,ts->fs", states, attention)
    return weights["output"] @ pooled + weights["output_bias"], attention, pooled
