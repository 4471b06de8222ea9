"""Positive-unlabelled (PU) learning: train a binary classifier on feature vectors without negative examples.

Given the class prior (the fraction of positives in the unlabelled set U), the risk on the negative class is
the risk on U minus the prior times the risk on the positive set P. This estimator is unbiased, but a flexible
model can drive it below zero, so it is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017):

    prior * mean_P loss(+g) + max(0, mean_U loss(-g) - prior * mean_P loss(-g))
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from stocktally.llm.learning import Adam, Weights, sigmoid

HIDDEN_UNITS = 16
BATCH_ROWS = 1024
STEPS = 500
FOLDS = 2
# A prior of exactly 0 or 1 would give one class zero weight.
PRIOR_RANGE = (0.01, 0.999)

# Maps the logits of positive and unlabelled examples to the gradients of the risk with respect to those logits.
RiskGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with one hidden layer and standardised inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each example is positive."""
        return (
            self._hidden(features) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(self, features: np.ndarray, grad_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient from the logits to the weights."""
        hidden = self._hidden(features)
        grad_preactivation = (
            grad_logits[:, None] * self.weights["output"] * (1 - hidden**2)
        )
        return {
            "hidden": ((features - self.centre) / self.scale).T @ grad_preactivation,
            "hidden_bias": grad_preactivation.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(),
        }

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(
            (features - self.centre) / self.scale @ self.weights["hidden"]
            + self.weights["hidden_bias"]
        )


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0
) -> Network:
    """Train a network by minimising the non-negative PU risk with logistic loss."""
    return _train_network(
        positives, unlabelled, partial(non_negative_slopes, prior=prior), seed
    )


def non_negative_slopes(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative PU risk with respect to the positive and unlabelled logits.

    If the negative-class risk is below zero, return that term's negated gradients instead, which push it
    back towards zero.
    """
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    )
    grad_positive = -prior * sigmoid(positive) / len(positive)
    grad_unlabelled = sigmoid(unlabelled) / len(unlabelled)
    if negative_risk < 0:
        return -grad_positive, -grad_unlabelled
    return grad_positive - prior * sigmoid(-positive) / len(positive), grad_unlabelled


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, seed: int = 0
) -> float:
    """Estimate the fraction of positives in the unlabelled set with best bin estimation (Garg et al., 2021).

    Examples are scored out of fold by a positive-versus-unlabelled classifier. Above a threshold that no
    negative reaches, the tail fraction of U equals the prior times the tail fraction of P. The threshold
    with the lowest upper confidence bound on that ratio is selected.
    """
    if min(len(positives), len(unlabelled)) < FOLDS:
        return PRIOR_RANGE[1]
    estimates = []
    for fold in range(FOLDS):
        train_sets = (
            features[np.arange(len(features)) % FOLDS != fold]
            for features in (positives, unlabelled)
        )
        network = _train_network(*train_sets, _logistic_loss_gradients, seed)
        scores = [
            np.sort(network.logits(features[fold::FOLDS]))
            for features in (positives, unlabelled)
        ]
        positive_tail, unlabelled_tail = (
            1 - np.searchsorted(logits, scores[0]) / len(logits) for logits in scores
        )
        margin = sum(np.sqrt(np.log(40) / (2 * len(logits))) for logits in scores)
        best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
        estimates.append(unlabelled_tail[best_index] / positive_tail[best_index])
    return float(np.clip(np.mean(estimates), *PRIOR_RANGE))


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return -sigmoid(-positive) / len(positive), sigmoid(unlabelled) / len(unlabelled)


def _train_network(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: RiskGradientFn,
    seed: int,
) -> Network:
    rng = np.random.default_rng(seed)
    weights = {
        "hidden": rng.normal(0, 0.1, (positives.shape[1], HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": rng.normal(0, 0.1, HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    # The constant added to the scale stops a feature with near-zero sample variance from dominating
    # the prediction when it does vary.
    network = Network(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02, weights)
    optimiser = Adam(weights, rate=0.02, steps=STEPS, decay=1e-3 + 2 / len(positives))
    for _ in range(STEPS):
        batch = np.concatenate(
            [rng.choice(features, BATCH_ROWS) for features in (positives, unlabelled)]
        )
        grad_logits = gradient_fn(*np.split(network.logits(batch), 2))
        optimiser.step(network.gradients(batch, np.concatenate(grad_logits)))
    return network
