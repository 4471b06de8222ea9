"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014), with the reset gate applied after the recurrent matrix product. Arrays have
shape (step, unit, window), so each operation in a step is vectorized over all windows in contiguous memory.
"""

from __future__ import annotations

import numpy as np

from stocktally.llm.learning import Weights, sigmoid

# The order in which each direction iterates over the time steps.
DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``input_size`` features per step and ``hidden_size`` units per direction."""
    weights = {
        "attention": rng.normal(0, 0.3, 2 * hidden_size),
        "output": rng.normal(0, 0.3, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    for direction in DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(
            0, input_size**-0.5, (3 * hidden_size, input_size)
        )
        weights[f"{direction}_state"] = rng.normal(
            0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)
        )
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    return {name: value.astype(np.float32) for name, value in weights.items()}


class BidirectionalPass:
    """A forward pass over ``inputs`` of shape (step, feature, window) that computes ``logits``, one per window.

    ``mask`` has shape (step, window) and is false for padding, which leaves the hidden state unchanged and
    receives no attention.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        self.weights = weights
        self.passes = [
            _DirectionalPass(weights, direction, inputs, mask)
            for direction in DIRECTIONS
        ]
        self.states = np.concatenate(
            [gru_pass.states[1:][gru_pass.order] for gru_pass in self.passes], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self.states, np.float32(-1e9))
        exp_scores = np.exp(scores - scores.max(axis=0))
        self.attention = exp_scores / exp_scores.sum(axis=0)
        self.pooled = np.einsum("sw,suw->uw", self.attention, self.states)
        self.logits = weights["output"] @ self.pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits and return the weight and input gradients."""
        output_weights = self.weights["output"]
        attention_weights = self.weights["attention"]
        grad_values = self.attention * grad_logits
        grad_scores = grad_values * (
            output_weights @ self.states - output_weights @ self.pooled
        )
        grad_states = (
            grad_values[:, None] * output_weights[:, None]
            + grad_scores[:, None] * attention_weights[:, None]
        )
        grad_weights = {
            "attention": np.einsum("sw,suw->u", grad_scores, self.states),
            "output": self.pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = 0
        for gru_pass, pass_grad_states in zip(
            self.passes, np.split(grad_states, 2, axis=1), strict=True
        ):
            pass_grad_weights, pass_grad_inputs = gru_pass.gradients(pass_grad_states)
            grad_weights = grad_weights | pass_grad_weights
            grad_inputs = grad_inputs + pass_grad_inputs
        return grad_weights, grad_inputs


class _DirectionalPass:
    """A GRU pass in one direction. ``states`` are in processing order, starting with the initial zero state."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, mask: np.ndarray
    ) -> None:
        self.direction = direction
        self.order = DIRECTIONS[direction]
        self.from_input = weights[f"{direction}_input"]
        self.from_state = weights[f"{direction}_state"]
        self.inputs = inputs[self.order]
        hidden_size = self.from_state.shape[1]
        self.states = np.zeros(
            (len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype
        )
        self.gates = []
        for step, (step_input, step_mask) in enumerate(
            zip(self.inputs, mask[self.order], strict=True)
        ):
            state = self.states[step]
            input_proj = self.from_input @ step_input + weights[f"{direction}_bias"]
            state_proj = self.from_state @ state
            gates = sigmoid(
                input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size]
            )
            reset = gates[:hidden_size]
            update = gates[hidden_size:] * step_mask
            candidate = np.tanh(
                input_proj[2 * hidden_size :] + reset * state_proj[2 * hidden_size :]
            )
            self.states[step + 1] = state + update * (candidate - state)
            self.gates.append((reset, update, candidate, state_proj[2 * hidden_size :]))

    def gradients(self, grad_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        grad_states = grad_states[self.order]
        grad_next = 0
        grad_input_proj, grad_state_proj = np.zeros(
            (2, len(grad_states), len(self.from_state), grad_states.shape[2]),
            grad_states.dtype,
        )
        for step, (reset, update, candidate, state_proj) in reversed(
            list(enumerate(self.gates))
        ):
            grad_hidden = grad_states[step] + grad_next
            grad_candidate = grad_hidden * update * (1 - candidate**2)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_update = (
                grad_hidden * (candidate - self.states[step]) * update * (1 - update)
            )
            grad_input_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate]
            )
            grad_state_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset]
            )
            grad_next = (
                grad_hidden * (1 - update) + self.from_state.T @ grad_state_proj[step]
            )
        step_and_window_axes = ((0, 2), (0, 2))
        grad_weights = {
            f"{self.direction}_input": np.tensordot(
                grad_input_proj, self.inputs, step_and_window_axes
            ),
            f"{self.direction}_state": np.tensordot(
                grad_state_proj, self.states[:-1], step_and_window_axes
            ),
            f"{self.direction}_bias": grad_input_proj.sum(axis=(0, 2))[:, None],
        }
        return grad_weights, (self.from_input.T @ grad_input_proj)[self.order]
