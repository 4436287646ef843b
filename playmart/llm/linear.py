"""Softmax regression on sparse rows, trained by following the regularised leader."""

from __future__ import annotations

import numpy as np

#: A row for training: feature numbers (no repeats), their values, and the share of each class.
Row = tuple[np.ndarray, np.ndarray, np.ndarray]


class FtrlSoftmax:
    """FTRL-proximal with an elastic net: ``l1`` keeps rare, weak features at zero and
    ``l2`` keeps the others small.  The bias isn't penalised."""

    def __init__(self, features: int, classes: int, rate: float = 0.3, l1: float = 0.5, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((features, classes)), np.zeros((features, classes))
        self.bias = np.zeros(classes)

    def _weights(self, rows: np.ndarray | slice) -> np.ndarray:
        z = self.z[rows]
        step = (1.0 + np.sqrt(self.n[rows])) / self.rate + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)

    def fit(self, rows: list[Row], epochs: int, seed: int = 0) -> FtrlSoftmax:
        order = np.random.default_rng(seed)
        for epoch in range(epochs):
            for i in order.permutation(len(rows)):
                index, value, target = rows[i]
                w = self._weights(index)
                error = softmax(value @ w + self.bias) - target
                g = value[:, None] * error
                grown = self.n[index] + g * g
                self.z[index] += g - (np.sqrt(grown) - np.sqrt(self.n[index])) / self.rate * w
                self.n[index] = grown
                self.bias -= 0.05 / (1 + epoch) * error
        return self

    def weights(self) -> np.ndarray:
        return self._weights(slice(None))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
