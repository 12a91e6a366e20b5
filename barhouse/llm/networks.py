"""Small numpy networks: softmax, Adam steps and temperature calibration."""

from __future__ import annotations

import numpy as np


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(-1, keepdims=True))


def calibrated_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-out rows their highest likelihood; 1 without rows."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(np.log(0.25), np.log(8), 60))
    loss = [-log_softmax(logits / t)[np.arange(len(labels)), labels].mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


class Adam:
    """Adam updates for a dict of weight arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.step)
            square = self.square[k] / (1 - 0.999**self.step)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.weights[k].dtype)


class TwoLayerNetwork:
    """Standardized inputs, one hidden tanh layer, softmax outputs with a calibrated temperature."""

    def __init__(self, hidden: int = 32, epochs: int = 40, rate: float = 0.003, decay: float = 1e-4, seed: int = 7) -> None:
        self.hidden, self.epochs, self.rate, self.decay, self.seed = hidden, epochs, rate, decay, seed
        self.temperature = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray, classes: int) -> TwoLayerNetwork:
        """Train on four fifths of the rows and calibrate on the rest."""
        rng = np.random.default_rng(self.seed)
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-6
        x = self._inputs(x)
        w = self.weights = {
            "a": (rng.normal(size=(x.shape[1], self.hidden)) / np.sqrt(x.shape[1])).astype(np.float32),
            "b": np.zeros(self.hidden, np.float32),
            "c": np.zeros((self.hidden, classes), np.float32),
            "d": np.log(np.bincount(y, minlength=classes) + 1.0).astype(np.float32),
        }
        order = rng.permutation(len(y))
        held, used = order[: len(y) // 5], order[len(y) // 5 :]
        adam = Adam(w, self.rate)
        for _ in range(self.epochs):
            rng.shuffle(used)
            for at in range(0, len(used), 256):
                rows = used[at : at + 256]
                h = np.tanh(x[rows] @ w["a"] + w["b"])
                out = np.exp(log_softmax(h @ w["c"] + w["d"]))
                out[np.arange(len(rows)), y[rows]] -= 1
                out /= len(rows)
                back = (out @ w["c"].T) * (1 - h * h)
                adam.apply({
                    "a": x[rows].T @ back + self.decay * w["a"], "b": back.sum(0),
                    "c": h.T @ out + self.decay * w["c"], "d": out.sum(0),
                })
        self.temperature = calibrated_temperature(self._logits(x[held]), y[held])
        return self

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8).astype(np.float32)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh(x @ w["a"] + w["b"]) @ w["c"] + w["d"]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.exp(log_softmax(self._logits(self._inputs(x)) / self.temperature))
