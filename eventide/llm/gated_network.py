"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as an embedding of the word, if it is in the vocabulary, beside the mean embedding
of its parts, a few letters each. Two recurrent passes read a window of words from either end; attention
weighs their states, and the pooled state gives one logit per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WINDOW = 32
#: Half a window, so that every passage of so many words lies whole in some window.
STRIDE = 16
#: Windows to learn from share fewer words; a model learned at STRIDE told unseen toxic texts apart less well.
LEARN_STRIDE = 24
STATE = 8
EMBED = 8
PARTS = 1 << 14


class Lexicon(NamedTuple):
    """Distinct words: index into the vocabulary (0: unknown), and the hashed parts of each, one word after another."""

    known: np.ndarray
    parts: np.ndarray
    first: np.ndarray


def initial(vocabulary: int, seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"words": draw(vocabulary + 1, EMBED) * 0.1, "parts": draw(PARTS, EMBED) * 0.1, "attend": draw(2 * STATE),
               "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}
    for side in ("ahead", "back"):
        weights |= {f"{side}_in": draw(2 * EMBED, 3 * STATE), f"{side}_bias": np.zeros(3 * STATE, np.float32), f"{side}_state": draw(STATE, 3 * STATE)}
    return weights


def inputs(weights: dict, lexicon: Lexicon) -> np.ndarray:
    """The input vector of each distinct word."""
    sums = np.add.reduceat(weights["parts"][lexicon.parts], lexicon.first[:-1], axis=0)
    return np.hstack([weights["words"][lexicon.known], sums / np.diff(lexicon.first)[:, None]]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(weights: dict, vectors: np.ndarray, at: np.ndarray, filled: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Logits of windows. at: word index per window and step; filled: false where a short text has no word."""
    n, steps = at.shape
    states = np.empty((steps, n, 2 * STATE), np.float32)
    trace: dict = {"ahead": {}, "back": {}}
    for side, order, part in (("ahead", range(steps), slice(0, STATE)), ("back", range(steps - 1, -1, -1), slice(STATE, 2 * STATE))):
        entering = vectors @ weights[f"{side}_in"] + weights[f"{side}_bias"]
        h = np.zeros((n, STATE), np.float32)
        for t in order:
            x, own = entering[at[:, t]], h @ weights[f"{side}_state"]
            gates = sigmoid(x[:, :2 * STATE] + own[:, :2 * STATE])
            hold, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if keep:
                trace[side][t] = (h, hold, reset, new, own[:, 2 * STATE:])
            h = new + hold * (h - new)
            states[t, :, part] = h
    bent = np.tanh(states)
    attention = np.where(filled.T, bent @ weights["attend"], -1e9)
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tns->ns", attention, states)
    logits = pooled @ weights["out"] + weights["bias"][0]
    return logits, trace | {"states": states, "bent": bent, "attention": attention, "pooled": pooled} if keep else {}


def gradients(weights: dict, lexicon: Lexicon, at: np.ndarray, filled: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
    """Gradients of the weighted log loss, by back-propagation through time."""
    vectors = inputs(weights, lexicon)
    logits, trace = forward(weights, vectors, at, filled, keep=True)
    error = ((sigmoid(logits) - labels) * importance / len(labels)).astype(np.float32)
    states, attention = trace["states"], trace["attention"]
    pooled = error[:, None] * weights["out"]
    by_step = np.einsum("ns,tns->tn", pooled, states)
    scores = attention * (by_step - (attention * by_step).sum(axis=0))
    to_states = attention[:, :, None] * pooled + scores[:, :, None] * weights["attend"] * (1 - trace["bent"] ** 2)
    out = {"out": error @ trace["pooled"], "bias": np.array([error.sum()]), "attend": np.einsum("tn,tns->s", scores, trace["bent"])}
    to_vectors = np.zeros_like(vectors)
    for side, order, part in (("ahead", range(at.shape[1] - 1, -1, -1), slice(0, STATE)), ("back", range(at.shape[1]), slice(STATE, 2 * STATE))):
        carried, to_state, to_entering = 0, 0, np.zeros((len(vectors), 3 * STATE), np.float32)
        for t in order:
            before, hold, reset, new, own = trace[side][t]
            total = to_states[t, :, part] + carried
            to_new = total * (1 - hold) * (1 - new ** 2)
            to_hold = total * (before - new) * hold * (1 - hold)
            to_reset = to_new * own * reset * (1 - reset)
            to_own = np.hstack([to_hold, to_reset, to_new * reset])
            np.add.at(to_entering, at[:, t], np.hstack([to_hold, to_reset, to_new]))
            to_state = to_state + before.T @ to_own
            carried = total * hold + to_own @ weights[f"{side}_state"].T
        out |= {f"{side}_state": to_state, f"{side}_in": vectors.T @ to_entering, f"{side}_bias": to_entering.sum(axis=0)}
        to_vectors += to_entering @ weights[f"{side}_in"].T
    out["words"], out["parts"] = np.zeros_like(weights["words"]), np.zeros_like(weights["parts"])
    np.add.at(out["words"], lexicon.known, to_vectors[:, :EMBED])
    counts = np.diff(lexicon.first)
    np.add.at(out["parts"], lexicon.parts, np.repeat(to_vectors[:, EMBED:] / counts[:, None], counts, axis=0))
    return out


class Adam:
    """Adaptive steps, with weights drawn towards zero."""

    def __init__(self, weights: dict, rate: float = 0.01, decay: float = 1e-4):
        self.weights, self.rate, self.decay, self.step = weights, rate, decay, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def apply(self, found: dict) -> None:
        self.step += 1
        for k, g in found.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.999 ** self.step)) + 1e-8
            self.weights[k] -= (self.rate * (self.mean[k] / (1 - 0.9 ** self.step) / size + self.decay * self.weights[k])).astype(np.float32)


def windows(rows: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over every row's words, the last one ending with the row. rows: first word of each row.

    Returns per window its row, its first word and its number of words.
    """
    sizes = np.diff(rows)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // stride)), 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    k = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.maximum(0, np.minimum(k * stride, sizes[row] - WINDOW))
    return row, rows[row] + start, np.minimum(WINDOW, sizes[row])


def score(weights: dict, vectors: np.ndarray, words: np.ndarray, start: np.ndarray, size: np.ndarray, block: int = 4096) -> np.ndarray:
    """Logits of all windows over `words`, the distinct-word index of each word."""
    out = np.empty(len(start), np.float32)
    steps = np.arange(WINDOW)
    for k in range(0, len(start), block):
        filled = steps < size[k:k + block, None]
        at = words[np.where(filled, start[k:k + block, None] + steps, start[k:k + block, None])]
        out[k:k + block] = forward(weights, vectors, at, filled)[0]
    return out
