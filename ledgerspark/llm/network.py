"""Two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAIN_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with mean-centred inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(
            (inputs - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> MlpClassifier:
    """Train on pre-shuffled rows, holding out every fifth row to calibrate the temperature.

    With no rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    network = MlpClassifier(
        centre=inputs.sum(axis=0) / max(len(inputs), 1),
        hidden_weights=rng.normal(
            0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    if len(labels):
        _train(network, inputs[~is_holdout], labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Platt's smoothed targets keep it stable on separable data."""
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    network: MlpClassifier,
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss with Adam, updating the weights in place. The learning rate decays linearly to zero."""
    params = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, _TRAIN_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = network.hidden(inputs[batch_idx])
        logit_grads = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch_idx]
        ) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        gradients = [
            (inputs[batch_idx] - network.centre).T @ hidden_grads
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * network.output_weights,
            logit_grads.sum(keepdims=True),
        ]
        lr = _LEARNING_RATE * (1 - step / _TRAIN_STEPS)
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
