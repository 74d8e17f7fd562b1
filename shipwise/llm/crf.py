"""Linear-chain conditional random fields over batches of short sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Field:
    """``weights[feature, label]`` and ``moves[label before, label]``.

    Sequences are arrays of feature numbers, (sequences, positions, features
    of a position), with a mask of the positions that exist.  Feature 0
    stands for anything unknown and weighs nothing.  Label 0 stands before
    every sequence.
    """

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The likeliest labels of all sequences (Viterbi)."""
        emit = self.weights[features].sum(axis=2)
        n, length, _ = emit.shape
        back = np.zeros(emit.shape, np.int64)
        best = emit[:, 0] + self.moves[0]
        for t in range(1, length):
            ways = best[:, :, None] + self.moves
            back[:, t] = ways.argmax(axis=1)
            best = np.where(mask[:, t, None], ways.max(axis=1) + emit[:, t], best)
        labels = np.zeros((n, length), np.int64)
        label = best.argmax(axis=1)
        for t in range(length - 1, -1, -1):
            labels[:, t] = np.where(mask[:, t], label, 0)
            label = np.where(mask[:, t], back[np.arange(n), t, label], label)
        return labels


def fit_field(
    features: np.ndarray, mask: np.ndarray, labels: np.ndarray, n_features: int, n_labels: int,
    steps: int = 250, rate: float = 0.1, decay: float = 0.002,
) -> Field:
    """Maximise the likelihood of the labels of all sequences together."""
    field = Field(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    n, length = mask.shape
    truth = np.eye(n_labels)[labels] * mask[:, :, None]
    before = np.concatenate([np.eye(n_labels)[np.zeros((n, 1), int)], truth[:, :-1]], axis=1)
    true_moves = np.einsum("nti,ntj->ij", before, truth)
    pace = [np.full_like(field.weights, 1e-8), np.full_like(field.moves, 1e-8)]
    for _ in range(steps):
        emit = field.weights[features].sum(axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0] + field.moves[0]
        for t in range(1, length):
            step = emit[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.moves, 1)
            ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 1, 0, -1):
            step = _log_sum(field.moves + (emit[:, t] + behind[:, t])[:, None, :], 2)
            behind[:, t - 1] = np.where(mask[:, t, None], step, behind[:, t])
        total = _log_sum(ahead[:, -1], 1)[:, None, None]

        expected = np.exp(ahead + behind - total) * mask[:, :, None]
        expected_moves = np.zeros_like(field.moves)
        expected_moves[0] = expected[:, 0].sum(axis=0)
        for t in range(1, length):
            ways = ahead[:, t - 1, :, None] + field.moves + (emit[:, t] + behind[:, t])[:, None, :] - total
            expected_moves += (np.exp(ways) * mask[:, t, None, None]).sum(axis=0)

        slope = np.zeros_like(field.weights)
        np.add.at(slope, features, (truth - expected)[:, :, None, :])
        slope[0] = 0
        slopes = [slope - decay * field.weights, true_moves - expected_moves - decay * field.moves]
        for values, g, p in zip((field.weights, field.moves), slopes, pace):
            p += g * g
            values += rate * 5 * g / np.sqrt(p)
    return field
