"""Character tagger: a bidirectional LSTM with CRF transitions, trained in NumPy.

Windows of characters are tagged as batches.  Two LSTMs read them in either
direction; a linear layer turns their states into a score per tag, and the
CRF's transition scores choose the best sequence as a whole.  Training
maximises the likelihood of the labelled sequences with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction; ``x`` holds character classes (time, batch), ``w`` a row of gate inputs per class."""
    hidden = u.shape[0]
    h = c = np.zeros((x.shape[1], hidden), np.float32)
    states, kept = np.empty((len(x), x.shape[1], hidden), np.float32), []
    for t in range(len(x)):
        gates = w[x[t]] + h @ u
        i, f, o = np.split(_sigmoid(gates[:, :3 * hidden]), 3, axis=1)
        g = np.tanh(gates[:, 3 * hidden:])
        before, last = h, c
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        kept.append((i, f, o, g, before, last, squashed))
    return states, kept


def _lstm_slopes(x: np.ndarray, u: np.ndarray, kept: list, pull: np.ndarray,
                 classes: int) -> tuple[np.ndarray, np.ndarray]:
    dw, du = np.zeros((classes, u.shape[1]), np.float32), np.zeros_like(u)
    dh = dc = np.zeros(pull.shape[1:], np.float32)
    one_hot = np.eye(classes, dtype=np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, last, squashed = kept[t]
        dh = dh + pull[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * last * f * (1 - f), dh * squashed * o * (1 - o),
                                dc * i * (1 - g ** 2)], axis=1)
        dw += one_hot[x[t]].T @ gates
        du += before.T @ gates
        dh, dc = gates @ u.T, dc * f
    return dw, du


@dataclass
class Tagger:
    """Parameters: per direction ``w`` and ``u``, then output layer, bias, transitions and start scores."""

    params: list[np.ndarray]

    @staticmethod
    def new(classes: int, tags: int, hidden: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        return Tagger([draw(classes, 4 * hidden), draw(hidden, 4 * hidden), draw(classes, 4 * hidden),
                       draw(hidden, 4 * hidden), draw(2 * hidden, tags), np.zeros(tags, np.float32),
                       np.zeros((tags, tags), np.float32), np.zeros(tags, np.float32)])

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        wf, uf, wb, ub, out, bias = self.params[:6]
        ahead, kept_f = _lstm(x, wf, uf)
        back, kept_b = _lstm(x[::-1], wb, ub)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ out + bias, states, kept_f, kept_b

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences (time, batch) and its gradient."""
        score, states, kept_f, kept_b = self._emissions(x)
        move, start = self.params[6], self.params[7]
        steps, batch, kinds = score.shape
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = start + score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(move + (score[t + 1] + back[t + 1])[:, None, :], 2)
        norm = _log_sum(ahead[-1], 1)
        dscore = np.exp(ahead + back - norm[:, None])
        dmove = np.zeros_like(move)
        for t in range(1, steps):
            dmove += np.exp(ahead[t - 1][:, :, None] + move + (score[t] + back[t])[:, None, :]
                            - norm[:, None, None]).sum(0)
        np.add.at(dmove, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        rows, columns = np.indices(tags.shape)
        path = score[rows, columns, tags].sum() + start[tags[0]].sum() + move[tags[:-1], tags[1:]].sum()
        dscore[rows, columns, tags] -= 1
        dstart = dscore[0].sum(0)
        wf, uf, wb, ub, out = self.params[:5]
        hidden = uf.shape[0]
        pull = dscore @ out.T
        dwf, duf = _lstm_slopes(x, uf, kept_f, pull[:, :, :hidden], len(wf))
        dwb, dub = _lstm_slopes(x[::-1], ub, kept_b, pull[::-1, :, hidden:], len(wb))
        flat = dscore.reshape(-1, kinds)
        every = [dwf, duf, dwb, dub, states.reshape(-1, 2 * hidden).T @ flat, flat.sum(0), dmove, dstart]
        return float((norm.sum() - path) / batch), [g / batch for g in every]

    def fit(self, x: np.ndarray, tags: np.ndarray, *, epochs: int, batch: int = 64, step: float = 0.02,
            seed: int = 5) -> Tagger:
        """Train on sequences of equal length, one per row."""
        rng = np.random.default_rng(seed)
        mean, var, t = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params], 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                _, slopes = self.slopes(x[rows].T, tags[rows].T)
                scale = min(1.0, 5 / (np.sqrt(sum(float((g ** 2).sum()) for g in slopes)) + 1e-9))
                t += 1
                for i, slope in enumerate(slopes):
                    mean[i] = 0.9 * mean[i] + 0.1 * scale * slope
                    var[i] = 0.999 * var[i] + 0.001 * (scale * slope) ** 2
                    self.params[i] = self.params[i] - (step * (1 - epoch / epochs) * mean[i] / (1 - 0.9 ** t)
                                                       / (np.sqrt(var[i] / (1 - 0.999 ** t)) + 1e-8)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags of each row (Viterbi)."""
        score = self._emissions(x.T)[0]
        move, start = self.params[6], self.params[7]
        best, came = start + score[0], []
        for t in range(1, len(score)):
            ways = best[:, :, None] + move
            came.append(ways.argmax(1))
            best = ways.max(1) + score[t]
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
