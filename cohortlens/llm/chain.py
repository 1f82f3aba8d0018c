"""Forward-backward and Viterbi passes of a linear-chain conditional random field, for many sequences at once.

Sequences lie end to end in one array, and a flag marks the first step of each. The array is cut into
lanes of equal length that are worked through side by side, so one long sequence costs no more than many
short ones. A first sweep finds how each lane maps the state before it to the state after it, which
gives every lane its exact start.
"""

from __future__ import annotations

import numpy as np


#: Steps between two rescalings of the running products, and the least potential kept within them.
_RESCALE, _LEAST = 8, 1e-12


def _lanes(values: np.ndarray, count: int, length: int, fill: float) -> np.ndarray:
    """Entry [t, ..., l] is what step t of lane l holds."""
    padded = np.full((count * length, *values.shape[1:]), fill, values.dtype)
    padded[: len(values)] = values
    return np.ascontiguousarray(np.moveaxis(padded.reshape(count, length, *values.shape[1:]), 0, -1))


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, initial: np.ndarray,
              expected_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of every state at every step, and on request the expected number of each move.

    ``scores`` (steps x states), ``moves`` (from x to) and ``initial`` are log-potentials.
    """
    steps, states = scores.shape
    if not steps:
        return scores.astype(np.float64), np.zeros_like(moves) if expected_moves else None
    length = int(np.clip(np.sqrt(steps) / 3, 16, 1024))
    count = -(-steps // length)
    top = scores[:, 0]
    for k in range(1, states):
        top = np.maximum(top, scores[:, k])
    match = _lanes(np.exp(scores - top[:, None]).astype(np.float64) + _LEAST, count, length, 1.0)
    reset = _lanes(first, count, length, True)
    move, start = np.exp(moves - moves.max()) + _LEAST, np.exp(initial - initial.max()) + _LEAST
    start = (start / start.sum())[:, None]

    # through[i, j, l]: weight of reaching state j at the present step of lane l from state i before the lane.
    through = np.repeat(np.eye(states)[:, :, None], count, axis=2)
    for t in range(length):
        moved = move.T @ through
        if reset[t].any():
            moved = np.where(reset[t], through.sum(axis=1, keepdims=True) * start, moved)
        through = moved * match[t]
        if t % _RESCALE == 0 or t == length - 1:
            through /= through.max(axis=(0, 1))
    before, after = np.ones((states, count)), np.ones((states, count))
    for lane in range(1, count):
        state = before[:, lane - 1] @ through[:, :, lane - 1]
        before[:, lane] = state / state.sum()
    for lane in range(count - 2, -1, -1):
        state = through[:, :, lane + 1] @ after[:, lane + 1]
        after[:, lane] = state / state.sum()

    forward, backward = np.empty_like(match), np.empty_like(match)
    state = before
    for t in range(length):
        state = np.where(reset[t], start, move.T @ state) * match[t]
        if t % _RESCALE == 0 or reset[t].any():
            state /= state.sum(axis=0)
        forward[t] = state
    state = after
    for t in range(length - 1, -1, -1):
        backward[t] = state
        ahead = match[t] * state
        state = np.where(reset[t], (ahead * start).sum(axis=0), move @ ahead)
        if t % _RESCALE == 0 or reset[t].any():
            state /= state.sum(axis=0)

    def flat(x: np.ndarray) -> np.ndarray:
        return np.moveaxis(x, -1, 0).reshape(count * length, states)[:steps]

    both = forward * backward
    found = flat(both / both.sum(axis=1, keepdims=True))
    if not expected_moves:
        return found, None
    inside = np.flatnonzero(~first[1:]) + 1
    pairs = flat(forward)[inside - 1][:, :, None] * move * flat(backward * match)[inside][:, None, :]
    return found, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def best_path(scores: np.ndarray, moves: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """The most probable states of one sequence (Viterbi); of equal ones, the lower state."""
    steps, states = scores.shape
    if not steps:
        return np.empty(0, np.int64)
    back = np.zeros((steps, states), np.int64)
    value = initial + scores[0]
    for t in range(1, steps):
        options = value[:, None] + moves
        back[t] = options.argmax(axis=0)
        value = options.max(axis=0) + scores[t]
    path = np.empty(steps, np.int64)
    path[-1] = value.argmax()
    for t in range(steps - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def adam(weights: list[np.ndarray], gradient, rounds: int, rate: float) -> None:
    """Minimise in place by full-batch steps; ``gradient()`` returns one array per weight array."""
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        for w, m, s, g in zip(weights, mean, square, gradient()):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
