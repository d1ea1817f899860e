"""A small bidirectional gated recurrent network with attention pooling, in numpy.

A batch holds windows of word vectors, shaped (steps, windows, inputs), and a
mask of the steps that hold a word.  Attention weighs each step by its two
states and its input, and the weighted sum gives one value per window.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def new_network(inputs: int, hidden: int, seed: int = 1) -> Parameters:
    rng = np.random.default_rng(seed)
    parameters = {}
    for way in ("forth", "back"):
        parameters[f"{way}_in"] = rng.normal(0, 0.3, (inputs, 3 * hidden))
        parameters[f"{way}_state"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
        parameters[f"{way}_bias"] = np.zeros(3 * hidden)
    parameters["attention"] = rng.normal(0, 0.1, 2 * hidden + inputs)
    parameters["out"] = rng.normal(0, 0.1, 2 * hidden + inputs)
    parameters["out_bias"] = np.zeros(1)
    return {k: v.astype(np.float32) for k, v in parameters.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _states(p: Parameters, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
    """State after each step; a step without a word keeps the state."""
    hidden = p[f"{way}_state"].shape[0]
    given = x @ p[f"{way}_in"] + p[f"{way}_bias"]
    state = np.zeros((x.shape[1], hidden), dtype=x.dtype)
    out = np.empty((*x.shape[:2], hidden), dtype=x.dtype)
    for t in range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1):
        own = state @ p[f"{way}_state"]
        gates = _sigmoid(given[t, :, : 2 * hidden] + own[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[t, :, 2 * hidden :] + reset * own[:, 2 * hidden :])
        if trace is not None:
            trace.append((t, state, keep, reset, new, own[:, 2 * hidden :]))
        state = state + mask[t][:, None] * (1 - keep) * (new - state)
        out[t] = state
    return out


def values(p: Parameters, x: np.ndarray, mask: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """One value per window, above 0 for the positive label.  A window has at least one word."""
    if trace is not None:
        trace |= {"forth": [], "back": []}
    steps = [_states(p, way, x, mask, None if trace is None else trace[way]) for way in ("forth", "back")]
    seen = np.concatenate([*steps, x], axis=2)
    score = np.where(mask > 0, seen @ p["attention"], -np.inf)
    weight = np.exp(score - score.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnd->nd", weight, seen)
    if trace is not None:
        trace |= {"seen": seen, "weight": weight, "pooled": pooled}
    return pooled @ p["out"] + p["out_bias"][0]


def gradients(p: Parameters, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Parameters:
    """Gradients of the weighted mean log loss, by backpropagation through time."""
    trace: dict = {}
    error = (_sigmoid(values(p, x, mask, trace)) - labels) * weights / weights.sum()
    seen, weight = trace["seen"], trace["weight"]
    grad = {"out": trace["pooled"].T @ error, "out_bias": np.array([error.sum()])}
    pooled = error[:, None] * p["out"]
    by_weight = np.einsum("tnd,nd->tn", seen, pooled)
    by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
    grad["attention"] = np.einsum("tn,tnd->d", by_score, seen)
    by_seen = weight[:, :, None] * pooled + by_score[:, :, None] * p["attention"]
    hidden = p["forth_state"].shape[0]
    for k, way in enumerate(("forth", "back")):
        from_steps = by_seen[:, :, k * hidden : (k + 1) * hidden]
        into, states, bias = (np.zeros_like(p[f"{way}_{part}"]) for part in ("in", "state", "bias"))
        later = np.zeros_like(from_steps[0])
        for t, state, keep, reset, new, own in reversed(trace[way]):
            later = later + from_steps[t]
            active = later * mask[t][:, None]
            by_new = active * (1 - keep) * (1 - new * new)
            by_keep = active * (state - new) * keep * (1 - keep)
            by_reset = by_new * own * reset * (1 - reset)
            given = np.concatenate([by_keep, by_reset, by_new], axis=1)
            recurrent = np.concatenate([by_keep, by_reset, by_new * reset], axis=1)
            into += x[t].T @ given
            bias += given.sum(axis=0)
            states += state.T @ recurrent
            later = later - active * (1 - keep) + recurrent @ p[f"{way}_state"].T
        grad |= {f"{way}_in": into, f"{way}_state": states, f"{way}_bias": bias}
    return grad


def trained(p: Parameters, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, weights: np.ndarray, passes: int = 12, batch: int = 256, rate: float = 0.01, seed: int = 2) -> Parameters:
    """Parameters after ``passes`` over all windows with the Adam method."""
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        order = rng.permutation(x.shape[1])
        for at in range(0, len(order), batch):
            rows, step = order[at : at + batch], step + 1
            for k, g in gradients(p, x[:, rows], mask[:, rows], labels[rows], weights[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                p = p | {k: (p[k] - rate * (move + 0.001 * p[k])).astype(p[k].dtype)}
    return p
