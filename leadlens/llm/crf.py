"""A linear-chain conditional random field with two states, in numpy.

Sequences lie one after another in flat arrays; ``starts`` and ``lengths`` cut
them.  All sequences of a batch advance together, longest first, so the cost
is that of the longest one.  State 1 is good, state 0 is bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Model:
    """``weights`` score state 1 against state 0; ``moves[i, j]`` scores going from state i to j."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        half = features @ self.weights / 2
        return np.stack([-half, half], 1)


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them reach each position."""
    order = np.argsort(-lengths, kind="stable")
    reached = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return order, reached


def marginals(model: Model, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of state 1 at each position, and the expected number of each move, by forward-backward."""
    starts = np.cumsum(lengths) - lengths
    order, reached = _steps(lengths)
    first = starts[order]
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(reached)):
        at = first[:reached[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + model.moves[0], forward[at - 1, 1:] + model.moves[1])
    for t in range(len(reached) - 1, 0, -1):
        at = first[:reached[t]] + t
        ahead = backward[at] + scores[at]
        backward[at - 1] = np.logaddexp(ahead[:, :1] + model.moves[:, 0], ahead[:, 1:] + model.moves[:, 1])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(scores), bool)
    inner[starts[lengths > 0]] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] + model.moves + (scores[at] + backward[at])[:, None, :]
    total = np.logaddexp(both[at, 0], both[at, 1])
    return good, np.exp(pair - total[:, None, None]).sum(0)


def best_states(model: Model, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest sequence of states, by Viterbi decoding."""
    starts = np.cumsum(lengths) - lengths
    order, reached = _steps(lengths)
    first = starts[order]
    best, came = scores.copy(), np.zeros(scores.shape, np.int8)
    for t in range(1, len(reached)):
        at = first[:reached[t]] + t
        ways = best[at - 1][:, :, None] + model.moves
        came[at] = ways.argmax(1)
        best[at] += ways.max(1)
    states = np.zeros(len(scores), np.int8)
    ends = starts[lengths > 0] + lengths[lengths > 0] - 1
    states[ends] = best[ends].argmax(1)
    for t in range(len(reached) - 1, 0, -1):
        at = first[:reached[t]] + t
        states[at - 1] = came[at, states[at]]
    return states


def fit(features: np.ndarray, states: np.ndarray, lengths: np.ndarray, steps: int = 300, penalty: float = 1e-3,
        rate: float = 0.05) -> Model:
    """Maximise the penalised likelihood of the given states by gradient steps of adapted size (Adam)."""
    inner = np.ones(len(states), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[at - 1], states[at]), 1)
    size = features.shape[1]
    values, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        model = Model(values[:size], values[size:].reshape(2, 2))
        good, moves = marginals(model, model.scores(features), lengths)
        slope = np.concatenate([features.T @ (states - good), (seen - moves).ravel()]) / len(states) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(values[:size], values[size:].reshape(2, 2))
