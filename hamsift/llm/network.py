"""A two-layer neural network for in-memory feature matrices, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 121)
_NUM_FOLDS = 3


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one hidden ReLU layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum((features - self.centre) / self.scale @ w1 + b1, 0)
        return hidden @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017).

    Targets are smoothed as in Platt scaling, so separable data cannot drive the temperature to zero.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    scale: np.ndarray,
    units: int,
    steps: int,
    seed: int,
) -> Network:
    """Minimise log loss with weight decay using full-batch Adam."""
    rng = np.random.default_rng(seed)
    centre = features.mean(axis=0, dtype=np.float64)
    inputs = ((features - centre) / scale).astype(np.float32)
    targets = labels.astype(np.float32)
    shapes = (len(centre), units), units, units, 1
    weights = tuple(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    w1, b1, w2, b2 = weights
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    weight_decay = 2e-4 + 1 / len(labels)
    for step in range(1, steps + 1):
        hidden = np.maximum(inputs @ w1 + b1, 0)
        logit_grad = (_sigmoid(hidden @ w2 + b2) - targets) / len(labels)
        hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad + weight_decay * w1,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + weight_decay * w2,
            logit_grad.sum(keepdims=True),
        )
        learning_rate = (
            0.03 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, weights)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    scale: np.ndarray,
    units: int = 32,
    steps: int = 250,
    seed: int = 0,
) -> Network:
    """Fit a network on shuffled rows with 0/1 labels; ``scale`` is the divisor for each feature.

    The temperature is fitted on out-of-fold logits. If either class has fewer rows than there are
    folds, the network always predicts the Laplace-smoothed positive rate (0.5 for empty input).
    """
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    if min(n_positive, n_negative) < _NUM_FOLDS:
        zero_weights = np.zeros((len(scale), 1)), np.zeros(1), np.zeros(1)
        return Network(
            np.zeros(len(scale)),
            scale,
            (*zero_weights, np.log([(n_positive + 1) / (n_negative + 1)])),
        )
    fold_ids = np.empty(len(labels), np.int64)
    logits = np.empty(len(labels))
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
    for holdout in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        network = _train_with_adam(
            features[~holdout], labels[~holdout], scale, units, steps, seed
        )
        logits[holdout] = network.logits(features[holdout])
    network = _train_with_adam(features, labels, scale, units, steps, seed)
    return replace(network, temperature=fit_temperature(logits, labels))
