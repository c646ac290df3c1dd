"""A two-layer network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

N_HIDDEN = 32
N_FOLDS = 3

_N_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MAX_Z_SCORE = 3
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Convert features to z-scores, clipped so that an outlier in one feature can't dominate the others."""
    return np.clip((features - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and an output logit divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, _standardise(features, self.centre, self.spread))[
            1
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the mean cross-entropy loss with weight decay."""
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + _WEIGHT_DECAY * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * w2,
        grad_logits.sum(keepdims=True),
    )


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train with minibatch Adam. If either class is missing, the network always predicts the smoothed class prior."""
    n_features = features.shape[1]
    n_positive = labels.sum()
    prior_logit = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0, 0.1 * n_features**-0.5, (n_features, N_HIDDEN))
    weights = (w1, np.zeros(N_HIDDEN), np.zeros(N_HIDDEN), prior_logit)
    if n_positive in (0, len(labels)):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0, dtype=float), 1e-3)
    inputs = _standardise(features, mean, std)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _N_TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=min(_BATCH_SIZE, len(labels)))
        step_size = (
            _LEARNING_RATE
            * (1 - step / _N_TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch], labels[batch])
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, std, weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature. Labels are smoothed as in Platt (1999) so that a small,
    perfectly separable sample doesn't push every probability to 0 or 1."""
    n_positive = labels.sum()
    soft_labels = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - soft_labels * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all rows, then fit the temperature on out-of-fold logits from stratified cross-validation."""
    network = _train(features, labels, seed)
    if min(labels.sum(), len(labels) - labels.sum()) < N_FOLDS:
        return network
    folds = np.argsort(np.argsort(labels, kind="stable")) % N_FOLDS
    logits = np.empty(len(labels))
    for held_out in (folds == fold for fold in range(N_FOLDS)):
        logits[held_out] = _train(features[~held_out], labels[~held_out], seed).logits(
            features[held_out]
        )
    return replace(network, temperature=fit_temperature(logits, labels))
