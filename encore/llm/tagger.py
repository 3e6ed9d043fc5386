"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def create(n_chars: int, n_tags: int, dims: int = 12, hidden: int = 20, seed: int = 1) -> Params:
    rng = np.random.default_rng(seed)
    p = {"embed": rng.normal(0, 0.3, (n_chars, dims)), "out": rng.normal(0, 0.2, (2 * hidden, n_tags)),
         "out_bias": np.zeros(n_tags), "moves": np.zeros((n_tags, n_tags))}
    for way in ("ahead", "back"):
        p[way] = rng.normal(0, 0.25, (dims + hidden, 4 * hidden))
        p[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # the forget gate starts open
    return {k: v.astype(np.float32) for k, v in p.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(x: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, batch, hidden) for inputs (time, batch, dims), and what the gradient needs."""
    size = len(bias) // 4
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, steps = np.empty((*x.shape[:2], size), np.float32), []
    for t, now in enumerate(x):
        joined = np.concatenate([now, h], axis=1)
        gates = joined @ weights + bias
        opened = _sigmoid(gates[:, : 3 * size])
        i, f, o, g = opened[:, :size], opened[:, size: 2 * size], opened[:, 2 * size:], np.tanh(gates[:, 3 * size:])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        h = states[t] = o * squashed
        steps.append((joined, i, f, o, g, before, squashed))
    return states, steps


def _lstm_gradient(d_states: np.ndarray, steps: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = weights.shape[1] // 4
    dims = len(weights) - size
    d_weights, d_bias = np.zeros_like(weights), np.zeros(4 * size, np.float32)
    d_x = np.empty((*d_states.shape[:2], dims), np.float32)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in reversed(range(len(steps))):
        joined, i, f, o, g, before, squashed = steps[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
        d_weights += joined.T @ d_gates
        d_bias += d_gates.sum(axis=0)
        d_joined = d_gates @ weights.T
        d_x[t], d_h, d_c = d_joined[:, :dims], d_joined[:, dims:], d_c * f
    return d_x, d_weights, d_bias


def _scores(p: Params, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
    x = p["embed"][chars.T]
    ahead, steps = _lstm(x, p["ahead"], p["ahead_bias"])
    back, steps_back = _lstm(x[::-1], p["back"], p["back_bias"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ p["out"] + p["out_bias"], (states, steps, steps_back)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_gradient(p: Params, chars: np.ndarray, tags: np.ndarray) -> tuple[float, Params]:
    """Mean negative log-likelihood of the tag sequences (batch, time), and its gradient."""
    scores, (states, steps, steps_back) = _scores(p, chars)
    gold, moves, (length, batch, n_tags) = tags.T, p["moves"], scores.shape
    before, after = np.empty_like(scores), np.zeros_like(scores)
    before[0] = scores[0]
    for t in range(1, length):
        before[t] = _log_sum(before[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(length - 2, -1, -1):
        after[t] = _log_sum(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
    total = _log_sum(before[-1], 1)
    pairs = np.exp(before[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[None, :, None, None])
    at = np.arange(batch)
    right = sum(scores[t, at, gold[t]] for t in range(length)) + moves[gold[:-1], gold[1:]].sum(axis=0)
    d_scores = np.exp(before + after - total[None, :, None])
    np.subtract.at(d_scores, (np.arange(length)[:, None], at[None], gold), 1)
    d_moves = pairs.sum(axis=(0, 1))
    np.subtract.at(d_moves, (gold[:-1].ravel(), gold[1:].ravel()), 1)

    hidden = states.shape[2] // 2
    d_states = d_scores @ p["out"].T
    d_ahead, *ahead = _lstm_gradient(d_states[:, :, :hidden], steps, p["ahead"])
    d_back, *back = _lstm_gradient(d_states[::-1, :, hidden:], steps_back, p["back"])
    d_embed = np.zeros_like(p["embed"])
    np.add.at(d_embed, chars.T, d_ahead + d_back[::-1])
    gradient = {"embed": d_embed, "out": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "out_bias": d_scores.sum(axis=(0, 1)), "moves": d_moves,
                "ahead": ahead[0], "ahead_bias": ahead[1], "back": back[0], "back_bias": back[1]}
    return float((total - right).mean()), {k: v / batch for k, v in gradient.items()}


def train(chars: np.ndarray, tags: np.ndarray, n_chars: int, n_tags: int, rounds: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Params:
    """Fit a tagger on equally long character windows (count, time) and their tags, with Adam."""
    p, rng = create(n_chars, n_tags, seed=seed), np.random.default_rng(seed)
    mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    steps = rounds * -(-len(chars) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(chars))
        for start in range(0, len(chars), batch):
            own, step = order[start: start + batch], step + 1
            _, gradient = loss_and_gradient(p, chars[own], tags[own])
            norm = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
            for k, g in gradient.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                now = rate * (1 - step / (steps + 1))
                p[k] = (p[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return p


def decode(p: Params, chars: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of every window (batch, time)."""
    scores, _ = _scores(p, chars)
    best, came = scores[0], []
    for now in scores[1:]:
        paths = best[:, :, None] + p["moves"]
        came.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + now
    tags = [best.argmax(axis=1)]
    for back in reversed(came):
        tags.append(back[np.arange(len(back)), tags[-1]])
    return np.array(tags[::-1]).T
