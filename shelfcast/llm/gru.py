"""A bidirectional gated recurrent network over bytes that labels every position."""

from __future__ import annotations

import numpy as np

UNITS = 6
EMBEDDING = 6
SEGMENT = 64
BATCH = 256
STEPS = 250
RATE = 0.02


class ByteTagger:
    """Class probabilities for each byte of a text, read in both directions.

    Arrays are laid out as (time, feature, sequence).  Each direction has one matrix that maps
    embedding, constant and state to the update gate, the reset gate and the two parts of the new state.
    """

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        wide = EMBEDDING + 1 + UNITS
        self.used = np.ones((4 * UNITS, wide), np.float32)
        self.used[2 * UNITS:3 * UNITS, EMBEDDING + 1:] = 0
        self.used[3 * UNITS:, :EMBEDDING] = 0

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "bytes": normal(EMBEDDING, 256, scale=0.5),
            "forward": normal(*self.used.shape, scale=0.3) * self.used,
            "backward": normal(*self.used.shape, scale=0.3) * self.used,
            "out": normal(classes, 2 * UNITS, scale=0.3), "bias": np.zeros((classes, 1), np.float32)}

    def _read(self, embedded: np.ndarray, matrix: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The states after each step; ``kept`` collects what the way back needs."""
        steps, _, n = embedded.shape
        states = np.empty((steps, UNITS, n), np.float32)
        inputs = np.zeros((EMBEDDING + 1 + UNITS, n), np.float32)
        inputs[EMBEDDING] = 1
        state = inputs[EMBEDDING + 1:]
        for t in range(steps):
            inputs[:EMBEDDING] = embedded[t]
            sums = matrix @ inputs
            gates = sums[:2 * UNITS]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(sums[2 * UNITS:3 * UNITS] + reset * sums[3 * UNITS:])
            if kept is not None:
                kept.append((inputs.copy(), update, reset, new, sums[3 * UNITS:]))
            state -= new
            state *= update
            state += new
            states[t] = state
        return states

    def _read_back(self, into: np.ndarray, matrix: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the matrix and the embedded bytes, from those of the states."""
        for_matrix, for_bytes = np.zeros_like(matrix), np.empty((len(into), EMBEDDING, into.shape[2]), np.float32)
        carried = np.zeros(into.shape[1:], np.float32)
        for t in range(len(into) - 1, -1, -1):
            inputs, update, reset, new, recurrent = kept[t]
            carried = carried + into[t]
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (inputs[EMBEDDING + 1:] - new) * update * (1 - update)
            to_reset = to_new * recurrent * reset * (1 - reset)
            to_sums = np.concatenate([to_update, to_reset, to_new, to_new * reset])
            for_matrix += to_sums @ inputs.T
            back = matrix.T @ to_sums
            for_bytes[t] = back[:EMBEDDING]
            carried = carried * update + back[EMBEDDING + 1:]
        return for_matrix * self.used, for_bytes

    def _embed(self, data: np.ndarray) -> np.ndarray:
        return np.stack([row[data] for row in self.weights["bytes"]], axis=1)

    def probabilities(self, data: np.ndarray, kept: tuple | None = None) -> np.ndarray:
        """(time, class, sequence) for bytes laid out as (time, sequence)."""
        embedded, (ahead, behind, both) = self._embed(data), kept or (None, None, [])
        both.append(np.concatenate([self._read(embedded, self.weights["forward"], ahead),
                                    self._read(embedded[::-1], self.weights["backward"], behind)[::-1]], axis=1))
        scores = np.matmul(self.weights["out"], both[0]) + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all positions, by backpropagation through time."""
        ahead, behind, both = [], [], []
        wrong = self.probabilities(data, (ahead, behind, both))
        wrong[:, labels, np.arange(data.shape[1])] -= 1
        wrong /= data.size
        to_states = np.matmul(self.weights["out"].T, wrong)
        forward, bytes_ahead = self._read_back(to_states[:, :UNITS], self.weights["forward"], ahead)
        backward, bytes_behind = self._read_back(to_states[::-1, UNITS:], self.weights["backward"], behind)
        to_bytes = bytes_ahead + bytes_behind[::-1]
        flat = data.ravel()
        return {"bytes": np.array([np.bincount(flat, to_bytes[:, k].ravel(), 256) for k in range(EMBEDDING)]),
                "forward": forward, "backward": backward,
                "out": np.einsum("tcn,thn->ch", wrong, both[0], optimize=True),
                "bias": wrong.sum(axis=(0, 2))[:, None]}

    def train(self, segments: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam over random batches of (sequence, time) segments, with a falling rate."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(segments), BATCH)
            found = self.gradients(np.ascontiguousarray(segments[chosen].T), labels[chosen])
            rate = RATE * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, gradient in found.items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.001 * (gradient * gradient - square[name])
                self.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
