"""Shared utilities for the NumPy models: the sigmoid function and the Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser that updates weights in place, decaying the learning rate linearly to zero over ``steps``."""

    def __init__(
        self, weights: Weights, rate: float, steps: int, decay: float = 0.0
    ) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.decay = decay
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.taken = 0

    def step(self, gradients: Weights) -> None:
        """Perform one optimisation step, with ``decay`` as the L2 penalty."""
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, weight in self.weights.items():
            gradient = gradients[name] + self.decay * weight
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            gradient_rms = np.sqrt(self.squares[name] / (1 - 0.99**self.taken)) + 1e-8
            weight -= (
                learning_rate * self.means[name] / (1 - 0.9**self.taken) / gradient_rms
            )
