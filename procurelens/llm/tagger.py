"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are read as classes (digit, small letter, capital, and the marks that
matter in addresses and numbers), so a short training set covers all of them.
Labels are 0 for outside and, per kind, one for the first and one for further
characters of a span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MARKS = "@.-+()_% :\n\t,/\"'="
CLASSES = len(MARKS) + 4
HIDDEN = 16


def class_table() -> np.ndarray:
    """The class of every character below 128; all others share one."""
    table = np.zeros(129, np.int64)
    table[ord("0") : ord("9") + 1] = 1
    table[ord("a") : ord("z") + 1] = 2
    table[ord("A") : ord("Z") + 1] = 3
    for k, mark in enumerate(MARKS):
        table[ord(mark)] = 4 + k
    table[128] = 2
    return table


TABLE = class_table()


def classes(text: str, length: int) -> np.ndarray:
    """The classes of a text, filled up to ``length`` with class 0."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(length, np.int64)
    out[: len(codes)] = TABLE[np.minimum(codes, 128)]
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def lstm(ids: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, row, unit) and what the backward pass needs."""
    rows, steps = ids.shape
    h = c = np.zeros((rows, HIDDEN), np.float32)
    states, memory = np.empty((steps, rows, HIDDEN), np.float32), []
    for t in range(steps):
        z = wx[ids[:, t]] + h @ wh
        gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        keep, add, show = np.split(gates, 3, axis=1)
        before, below = c, h
        c = keep * c + add * new
        top = np.tanh(c)
        h = states[t] = show * top
        memory.append((keep, add, show, new, before, below, top))
    return states, memory


def lstm_slopes(ids: np.ndarray, wh: np.ndarray, memory: list, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``wx`` and ``wh`` from those of the hidden states."""
    dwx, dwh = np.zeros((CLASSES, 4 * HIDDEN), np.float32), np.zeros_like(wh)
    dh = dc = np.zeros_like(out[0])
    for t in range(len(memory) - 1, -1, -1):
        keep, add, show, new, before, below, top = memory[t]
        dh = dh + out[t]
        dc = dc + dh * show * (1 - top**2)
        dz = np.concatenate(
            [
                dc * before * keep * (1 - keep),
                dc * new * add * (1 - add),
                dh * top * show * (1 - show),
                dc * add * (1 - new**2),
            ],
            axis=1,
        )
        np.add.at(dwx, ids[:, t], dz)
        dwh += below.T @ dz
        dh, dc = dz @ wh.T, dc * keep
    return dwx, dwh


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; ``move`` holds the transition scores between labels."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(labels: int, seed: int = 1) -> Tagger:
        draw = np.random.default_rng(seed)
        shapes = {
            "ahead_x": (CLASSES, 4 * HIDDEN),
            "ahead_h": (HIDDEN, 4 * HIDDEN),
            "back_x": (CLASSES, 4 * HIDDEN),
            "back_h": (HIDDEN, 4 * HIDDEN),
            "out": (2 * HIDDEN, labels),
            "bias": (labels,),
            "move": (labels, labels),
        }
        return Tagger({k: draw.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items()})

    def emissions(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Label scores (time, row, label) and the hidden states behind them."""
        w = self.weights
        ahead, memory_a = lstm(ids, w["ahead_x"], w["ahead_h"])
        back, memory_b = lstm(ids[:, ::-1], w["back_x"], w["back_h"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, memory_a, memory_b

    def slopes(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood, averaged over rows."""
        w, (steps, rows) = self.weights, (ids.shape[1], ids.shape[0])
        scores, states, memory_a, memory_b = self.emissions(ids)
        move, at = w["move"], np.arange(rows)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = log_sum(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        demit = np.exp(ahead + back - total[:, None])
        dmove = np.zeros_like(move)
        for t in range(steps):
            demit[t, at, labels[:, t]] -= 1
            if t:
                pair = ahead[t - 1][:, :, None] + move + (scores[t] + back[t])[:, None, :]
                dmove += np.exp(pair - total[:, None, None]).sum(axis=0)
                np.subtract.at(dmove, (labels[:, t - 1], labels[:, t]), 1)
        dstates = demit @ w["out"].T
        ahead_x, ahead_h = lstm_slopes(ids, w["ahead_h"], memory_a, dstates[:, :, :HIDDEN])
        back_x, back_h = lstm_slopes(ids[:, ::-1], w["back_h"], memory_b, dstates[::-1, :, HIDDEN:])
        out = {"ahead_x": ahead_x, "ahead_h": ahead_h, "back_x": back_x, "back_h": back_h}
        out |= {"out": np.einsum("trh,trl->hl", states, demit), "bias": demit.sum(axis=(0, 1)), "move": dmove}
        return {k: v / rows for k, v in out.items()}

    def fit(self, ids: np.ndarray, labels: np.ndarray, passes: int = 6, rows: int = 48, rate: float = 0.03) -> None:
        """Adam over shuffled batches."""
        draw = np.random.default_rng(2)
        mean, square, step = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}, 0
        for turn in range(passes):
            order = draw.permutation(len(ids))
            for at in range(0, len(ids), rows):
                part = order[at : at + rows]
                step += 1
                for k, slope in self.slopes(ids[part], labels[part]).items():
                    slope = np.clip(slope, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope**2
                    change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * 0.8**turn * change).astype(np.float32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The most likely labels (row, time) under emissions and transitions."""
        scores, move = self.emissions(ids)[0], self.weights["move"]
        steps, rows, labels = scores.shape
        best, came = scores[0], np.zeros((steps, rows, labels), np.int8)
        for t in range(1, steps):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(axis=1)
            best = scores[t] + ways.max(axis=1)
        out = np.zeros((rows, steps), np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            out[:, t - 1] = came[t, np.arange(rows), out[:, t]]
        return out
