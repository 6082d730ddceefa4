"""A bidirectional LSTM that labels the elements of sequences, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (time, sequence, feature), and where they have elements."""
    longest = max(map(len, sequences))
    x = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    there = np.zeros((longest, len(sequences), 1), np.float32)
    for k, s in enumerate(sequences):
        x[: len(s), k], there[: len(s), k] = s, 1
    return x, there


class Direction:
    """One LSTM layer read in one direction."""

    def __init__(self, draw: np.random.Generator, inputs: int):
        self.wx = draw.normal(0, 0.2, (inputs, 4 * HIDDEN)).astype(np.float32)
        self.wh = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.b = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)

    def forward(self, x: np.ndarray, there: np.ndarray, learn: bool) -> np.ndarray:
        """States after every element; those within a step are kept only to ``learn`` from them."""
        pre = x @ self.wx + self.b
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        self.seen, out = [], np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = pre[t] + h @ self.wh
            i, f, o = np.hsplit(sigmoid(z[:, : 3 * HIDDEN]), 3)
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = (f * c + i * g) * there[t]
            if learn:
                self.seen.append((h, c, i, f, o, g, new))
            h, c = o * np.tanh(new) * there[t], new
            out[t] = h
        return out

    def backward(self, x: np.ndarray, there: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dwh, dh, dc = np.zeros_like(self.wh), 0, 0
        for t in reversed(range(len(x))):
            h, c, i, f, o, g, new = self.seen[t]
            dh = (slope[t] + dh) * there[t]
            tanh = np.tanh(new)
            dnew = (dh * o * (1 - tanh**2) + dc) * there[t]
            dz[t] = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * tanh * o * (1 - o), dnew * i * (1 - g**2)])
            dwh += h.T @ dz[t]
            dh, dc = dz[t] @ self.wh.T, dnew * f
        return [np.einsum("tnf,tnk->fk", x, dz, optimize=True), dwh, dz.sum((0, 1))]


class Labeller:
    """Probability of the label for every element, seen with all others of its sequence."""

    def __init__(self, inputs: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.sides = [Direction(draw, inputs), Direction(draw, inputs)]
        self.w = draw.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.b = np.zeros(1, np.float32)

    def _hidden(self, x: np.ndarray, there: np.ndarray, learn: bool = False) -> np.ndarray:
        onward = self.sides[0].forward(x, there, learn)
        back = self.sides[1].forward(x[::-1], there[::-1], learn)[::-1]
        return np.concatenate([onward, back], 2)

    def predict(self, sequences: list[np.ndarray], room: int = 1 << 15) -> list[np.ndarray]:
        """Probabilities for each sequence.

        Sequences of like length are computed together, as many as fit in
        ``room`` elements once all are as long as the longest.
        """
        out = [np.zeros(0, np.float32)] * len(sequences)
        order = sorted((k for k, s in enumerate(sequences) if len(s)), key=lambda k: -len(sequences[k]))
        while order:
            fit = max(1, room // len(sequences[order[0]]))
            own, order = order[:fit], order[fit:]
            x, there = padded([sequences[k] for k in own])
            found = sigmoid(self._hidden(x, there) @ self.w + self.b)[:, :, 0]
            for column, k in enumerate(own):
                out[k] = found[: len(sequences[k]), column]
        return out

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 30, rate: float = 0.02, seed: int = 0) -> None:
        """Lower the cross-entropy with Adam on batches of 32 sequences, in ever smaller steps."""
        draw = np.random.default_rng(seed)
        weights = [w for s in self.sides for w in (s.wx, s.wh, s.b)] + [self.w, self.b]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        steps = rounds * -(-len(sequences) // 32)
        for own in self._batches([len(s) for s in sequences], rounds, draw):
            x, there = padded([sequences[k] for k in own])
            y, _ = padded([labels[k][:, None].astype(np.float32) for k in own])
            hidden = self._hidden(x, there, learn=True)
            error = (sigmoid(hidden @ self.w + self.b) - y) * there / there.sum()
            slope = error @ self.w.T
            slopes = self.sides[0].backward(x, there, slope[:, :, :HIDDEN])
            slopes += self.sides[1].backward(x[::-1], there[::-1], slope[::-1, :, HIDDEN:])
            slopes += [np.einsum("tnh,tnk->hk", hidden, error, optimize=True), error.sum((0, 1))]
            step += 1
            for w, d, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (d - m)
                v += 0.001 * (d**2 - v)
                w -= rate * (1 - (step - 1) / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _batches(sizes: list[int], rounds: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
        """Random batches; of every 512 sequences, those of like length stay together, so little is padded."""
        for _ in range(rounds):
            order = draw.permutation(len(sizes))
            parts = [sorted(order[at : at + 512], key=sizes.__getitem__) for at in range(0, len(order), 512)]
            batches = [part[at : at + 32] for part in parts for at in range(0, len(part), 32)]
            yield from (np.array(batches[k]) for k in draw.permutation(len(batches)))
