"""Linear-chain conditional random fields over batches of sequences, in numpy.

Positions of all sequences lie one after another.  A position has a fixed
number of active features; a sequence's score is the sum of its positions'
feature weights for their labels and of a weight for each pair of neighbouring
labels.  Sequences of a batch advance side by side, longest first, so a step
handles one position of every sequence that is long enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """``weights``: features by labels; ``steps``: label by next label."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Summed weights of each position's active features, by label."""
        return self.weights[features].sum(axis=1)


def _order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions of the non-empty sequences, longest first, and how many reach each step."""
    first = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    longest = int(lengths.max()) if len(lengths) else 0
    reach = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    return first[order], reach


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: label probabilities by position, expected steps, and the sum of log partition sums."""
    top = scores.max(axis=1, keepdims=True) if len(scores) else scores
    local, move = np.exp(scores - top), np.exp(steps)
    first, reach = _order(lengths)
    forward, scale = np.empty_like(local), np.ones(len(local))
    for t, n in enumerate(reach):
        at = first[:n] + t
        a = local[at] if t == 0 else (forward[at - 1] @ move) * local[at]
        scale[at] = a.sum(axis=1)
        forward[at] = a / scale[at][:, None]
    backward = np.ones_like(local)
    for t in range(len(reach) - 1, 0, -1):
        at = first[: reach[t]] + t
        backward[at - 1] = ((backward[at] * local[at]) @ move.T) / scale[at][:, None]
    later = np.ones(len(local), bool)
    later[first] = False
    later = np.flatnonzero(later)
    into = backward[later] * local[later] / scale[later][:, None]
    expected = (forward[later - 1].T @ into) * move
    return forward * backward, expected, float(np.log(scale).sum() + top.sum())


def viterbi(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best label of each position."""
    first, reach = _order(lengths)
    best, back = scores.copy(), np.zeros(scores.shape, np.int64)
    for t, n in enumerate(reach):
        if t:
            at = first[:n] + t
            through = best[at - 1][:, :, None] + steps
            back[at] = through.argmax(axis=1)
            best[at] += through.max(axis=1)
    labels = best.argmax(axis=1)
    for t in range(len(reach) - 1, 0, -1):
        at = first[: reach[t]] + t
        labels[at - 1] = back[at, labels[at]]
    return labels


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int,
    rounds: int = 150, rate: float = 0.15, ridge: float = 1e-4,
) -> Model:
    """Maximise the labels' likelihood by Adam over the whole (small) sample; the same input gives the same model."""
    model = Model(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    n = max(len(labels), 1)
    seen_weights, seen_steps = np.zeros_like(model.weights), np.zeros_like(model.steps)
    for column in features.T:
        np.add.at(seen_weights, (column, labels), 1.0)
    later = np.ones(len(labels), bool)
    later[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    later = np.flatnonzero(later)
    np.add.at(seen_steps, (labels[later - 1], labels[later]), 1.0)
    params, seen = (model.weights, model.steps), (seen_weights, seen_steps)
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for i in range(1, rounds + 1):
        p, expected_steps, _ = marginals(model.scores(features), lengths, model.steps)
        expected = np.stack(
            [sum(np.bincount(c, weights=p[:, k], minlength=n_features) for c in features.T) for k in range(n_labels)], axis=1
        )
        for j, wanted in enumerate((expected, expected_steps)):
            slope = (seen[j] - wanted) / n - ridge * params[j]
            mean[j] = 0.9 * mean[j] + 0.1 * slope
            square[j] = 0.99 * square[j] + 0.01 * slope**2
            params[j][...] += rate * (mean[j] / (1 - 0.9**i)) / (np.sqrt(square[j] / (1 - 0.99**i)) + 1e-8)
    return model
