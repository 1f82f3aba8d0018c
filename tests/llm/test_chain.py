import itertools

import numpy as np

from cohortlens.llm.chain import best_path, marginals


def paths(scores, moves, initial):
    """Log-weight of every state path of one sequence."""
    steps, states = scores.shape
    for path in itertools.product(range(states), repeat=steps):
        yield path, initial[path[0]] + sum(scores[t, s] for t, s in enumerate(path)) + sum(
            moves[a, b] for a, b in zip(path, path[1:]))


def test_marginals_and_best_path_match_enumeration():
    rng = np.random.default_rng(11)
    moves, initial = rng.normal(size=(3, 3)), rng.normal(size=3)
    parts = [rng.normal(size=(n, 3)) * 2 for n in (1, 5, 2, 7, 1, 1, 6, 4, 7)]
    first = np.concatenate([[True] + [False] * (len(p) - 1) for p in parts])
    found, moved = marginals(np.concatenate(parts), first, moves, initial, expected_moves=True)
    expected, counts = [], np.zeros((3, 3))
    for p in parts:
        weighed = [(path, np.exp(w)) for path, w in paths(p, moves, initial)]
        total, out = sum(w for _, w in weighed), np.zeros(p.shape)
        for path, w in weighed:
            out[np.arange(len(p)), path] += w / total
            for a, b in zip(path, path[1:]):
                counts[a, b] += w / total
        expected.append(out)
        assert tuple(best_path(p, moves, initial)) == max(weighed, key=lambda x: x[1])[0]
    assert np.allclose(found, np.concatenate(expected), atol=1e-6) and np.allclose(moved, counts, atol=1e-6)


def test_lanes_do_not_change_a_long_sequence():
    rng = np.random.default_rng(2)
    scores, moves, initial = rng.normal(size=(5000, 2)) * 3, np.array([[2.0, -2], [-1, 1]]), np.array([0.3, 0.0])
    first = np.arange(5000) == 0
    found = marginals(scores, first, moves, initial)[0]
    forward, backward = np.zeros((5000, 2)), np.ones((5000, 2))
    for t in range(5000):
        state = np.exp(initial if t == 0 else 0) * np.exp(scores[t]) * (1 if t == 0 else forward[t - 1] @ np.exp(moves))
        forward[t] = state / state.sum()
    for t in range(4998, -1, -1):
        state = np.exp(moves) @ (np.exp(scores[t + 1]) * backward[t + 1])
        backward[t] = state / state.sum()
    both = forward * backward
    assert np.allclose(found, both / both.sum(axis=1, keepdims=True), atol=1e-6)


def test_empty_sequences():
    assert marginals(np.empty((0, 2)), np.empty(0, bool), np.zeros((2, 2)), np.zeros(2))[0].shape == (0, 2)
    assert len(best_path(np.empty((0, 2)), np.zeros((2, 2)), np.zeros(2))) == 0
