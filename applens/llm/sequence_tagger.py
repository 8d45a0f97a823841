"""A small character-level bidirectional LSTM with a conditional random field, in numpy.

Inputs are windows of character classes; outputs are one tag per character. All
windows of a batch advance together, one character at a time.
"""

from __future__ import annotations

import numpy as np


def _softmax_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    def __init__(self, classes: int, tags: int, hidden: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        # Per direction: what each character class adds to the four gates, and what the state adds.
        self.weights = {
            "in0": small(classes, 4 * hidden), "state0": small(hidden, 4 * hidden),
            "in1": small(classes, 4 * hidden), "state1": small(hidden, 4 * hidden),
            "out": small(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32),
        }

    def _read(self, windows: np.ndarray, way: int, keep: bool = False):
        """Hidden states of one direction, time first; with ``keep`` also what training needs."""
        length, n, h = windows.shape[1], len(windows), self.hidden
        into, state = self.weights[f"in{way}"], self.weights[f"state{way}"]
        out = np.empty((length, n, h), np.float32)
        kept = []
        hid, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            gates = into[windows[:, t]] + hid @ state
            gates = np.tanh(gates)
            # The first three gates are sigmoids of twice the input: (1 + tanh) / 2.
            opened = 0.5 + 0.5 * gates[:, : 3 * h]
            fresh = gates[:, 3 * h :]
            before, hid_before = cell, hid
            cell = opened[:, :h] * fresh + opened[:, h : 2 * h] * before
            shown = np.tanh(cell)
            hid = opened[:, 2 * h :] * shown
            out[t] = hid
            if keep:
                kept.append((t, gates, opened, before, hid_before, shown))
        return (out, kept) if keep else out

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores, time first."""
        out, h = self.weights["out"], self.hidden
        return self._read(windows, 0) @ out[:h] + self._read(windows, 1) @ out[h:] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window (Viterbi)."""
        scores, move = self.emissions(windows), self.weights["next"]
        back = np.empty(scores.shape, np.int8)
        best = scores[0]
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            back[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        tags = np.empty((len(windows), len(scores)), np.int8)
        tags[:, -1] = best.argmax(1)
        rows = np.arange(len(windows))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t][rows, tags[:, t]]
        return tags

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood per character and its gradients."""
        h, w = self.hidden, self.weights
        (ahead, kept0), (behind, kept1) = self._read(windows, 0, True), self._read(windows, 1, True)
        both = np.concatenate([ahead, behind], 2)
        scores = both @ w["out"] + w["bias"]
        length, n, k = scores.shape
        gold = tags.T
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + _softmax_sum(alpha[t - 1][:, :, None] + w["next"], 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _softmax_sum(w["next"] + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _softmax_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[:, None])
        pair = np.exp(alpha[:-1, :, :, None] + w["next"] + (scores + beta)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        right = np.eye(k, dtype=np.float32)[gold]
        grad = {"next": pair - np.einsum("tni,tnj->ij", right[:-1], right[1:])}
        path = (scores * right).sum() + w["next"][gold[:-1], gold[1:]].sum()
        error = error - right
        grad["out"], grad["bias"] = np.einsum("tnh,tnk->hk", both, error), error.sum((0, 1))
        pull = error @ w["out"].T
        for way, kept in enumerate((kept0, kept1)):
            state, moved = np.zeros_like(w[f"state{way}"]), np.empty((length, n, 4 * h), np.float32)
            d_hid = d_cell = np.zeros((n, h), np.float32)
            for t, gates, opened, before, hid_before, shown in reversed(kept):
                d_hid = d_hid + pull[t][:, way * h : (way + 1) * h]
                d_cell = d_cell + d_hid * opened[:, 2 * h :] * (1 - shown**2)
                d_open = np.concatenate([d_cell * gates[:, 3 * h :], d_cell * before, d_hid * shown], 1) * 0.5
                d_gates = np.concatenate([d_open, d_cell * opened[:, :h]], 1) * (1 - gates**2)
                moved[t] = d_gates
                state += hid_before.T @ d_gates
                d_hid, d_cell = d_gates @ w[f"state{way}"].T, d_cell * opened[:, h : 2 * h]
            seen = np.eye(len(w[f"in{way}"]), dtype=np.float32)[windows.T.ravel()]
            grad[f"in{way}"], grad[f"state{way}"] = seen.T @ moved.reshape(-1, 4 * h), state
        size = length * n
        return float(total.sum() - path) / size, {name: g / n for name, g in grad.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 2) -> list[float]:
        """Adam over about ``steps`` shuffled batches; returns the mean loss of each epoch."""
        epochs = max(1, round(steps * batch / len(windows)))
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses, step = [], 0
        for epoch in range(epochs):
            order, total = draw.permutation(len(windows)), []
            for low in range(0, len(order), batch):
                rows = order[low : low + batch]
                loss, grad = self._gradients(windows[rows], tags[rows])
                step += 1
                for name, g in grad.items():
                    g = np.clip(g, -5, 5)
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.999 * square[name] + 0.001 * g * g
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-6)
                    self.weights[name] = (self.weights[name] - rate * (1 - epoch / epochs) * change).astype(np.float32)
                total.append(loss)
            losses.append(float(np.mean(total)))
        return losses
