"""Gated attention over the passages of a document, trained from document labels.

Every passage vector x is embedded, h = tanh(W x + b).  A gate decides how much
each passage counts: the weights are the softmax over a document's passages of
w . (tanh(V h) * sigmoid(U h)).  The weighted sum of the embeddings is scored by
a logistic unit (M. Ilse, J. Tomczak, M. Welling, Attention-based Deep Multiple
Instance Learning, 2018).
"""

from __future__ import annotations

import numpy as np

EMBEDDING, ATTENTION = 24, 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """``score`` and ``fit`` take passages ordered by document, and each document's first passage."""

    def __init__(self, n_features: int, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(n_features), np.ones(n_features)
        self.weights = {
            "W": draw(size=(n_features, EMBEDDING)) / np.sqrt(n_features),
            "b": np.zeros(EMBEDDING),
            "V": draw(size=(EMBEDDING, ATTENTION)) / np.sqrt(EMBEDDING),
            "U": draw(size=(EMBEDDING, ATTENTION)) / np.sqrt(EMBEDDING),
            "w": draw(size=ATTENTION) / np.sqrt(ATTENTION),
            "c": draw(size=EMBEDDING) / np.sqrt(EMBEDDING),
            "d": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p, lengths = self.weights, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), lengths))
        a = e / np.repeat(np.add.reduceat(e, starts), lengths)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ p["c"] + p["d"]), "lengths": lengths}

    def score(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document."""
        return self._forward((features - self.mean) / self.scale, starts)["score"]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self._forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * p["c"], f["lengths"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["lengths"]))
        dt = de[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {
            "W": x.T @ dh,
            "b": dh.sum(axis=0),
            "V": f["h"].T @ dt,
            "U": f["h"].T @ dg,
            "w": (f["t"] * f["g"]).T @ de,
            "c": f["z"].T @ error,
            "d": error.sum(keepdims=True),
        }

    def fit(
        self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01, seed: int = 0
    ) -> AttentionModel:
        """Minimise the log loss with Adam, in a seeded order."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, ends = (features - self.mean) / self.scale, np.append(starts[1:], len(features))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order, step = np.random.default_rng(seed), 0
        for _ in range(epochs):
            for chosen in np.array_split(order.permutation(len(labels)), max(1, len(labels) // batch)):
                rows = np.concatenate([np.arange(starts[k], ends[k]) for k in chosen])
                begins = np.cumsum(np.append(0, (ends - starts)[chosen][:-1]))
                step += 1
                for k, gradient in self._gradients(x[rows], begins, labels[chosen]).items():
                    first[k] += 0.1 * (gradient - first[k])
                    second[k] += 0.001 * (gradient**2 - second[k])
                    at = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] = self.weights[k] - at * (first[k] / (np.sqrt(second[k]) + 1e-8) + 1e-4 * self.weights[k])
        return self
