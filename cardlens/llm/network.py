"""A two-layer NumPy network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 48
_STEPS = 1_200
_BATCH_ROWS = 128
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.002
_FOLDS = 3
_TEMPERATURES = np.geomspace(0.2, 20, 101)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one hidden ReLU layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit a network on all rows and calibrate its temperature on out-of-fold logits.

    If either class is missing, training is skipped and the network predicts the smoothed prior.
    """
    rng = np.random.default_rng(seed)
    network = _fit_network(features, labels, rng)
    if min(labels.sum(), len(labels) - labels.sum()) < _FOLDS:
        return network
    fold_ids = np.empty(len(labels), int)
    oof_logits = np.empty(len(labels))
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    for held_out in (fold_ids == fold for fold in range(_FOLDS)):
        fold_network = _fit_network(features[~held_out], labels[~held_out], rng)
        oof_logits[held_out] = fold_network.logits(features[held_out])
    return replace(network, temperature=best_temperature(oof_logits, labels))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled ``logits``.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a few easy examples.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _fit_network(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise the log loss with Adam, starting from a network that predicts the class prior."""
    (num_rows, num_features), num_positives = features.shape, labels.sum()
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.log([(num_positives + 1) / (num_rows - num_positives + 1)]),
    ]
    if num_positives in (0, num_rows):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(num_rows, size=_BATCH_ROWS)
        scaled = (features[batch] - network.centre) / network.spread
        gradients = _gradients(weights, scaled, labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _forward(
    weights: list[np.ndarray], scaled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(scaled @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    weights: list[np.ndarray], scaled: np.ndarray, labels: np.ndarray
) -> list:
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, scaled)
    output_error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(output_error, w2) * (hidden > 0)
    return [
        scaled.T @ hidden_error + _WEIGHT_DECAY * w1,
        hidden_error.sum(axis=0),
        output_error @ hidden + _WEIGHT_DECAY * w2,
        output_error.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
