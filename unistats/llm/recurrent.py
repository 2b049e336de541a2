"""A gated recurrent network over numbered units, with a class-factored softmax, in plain numpy.

The first ``words`` units are single words, most frequent first, and the others
stand for groups of words. Consecutive words form classes of ``PER_CLASS``. The
network first predicts the class of the next unit, then the word within its
class. Each group is a class of its own. Training is by backpropagation through
windows of ``STEPS`` units, and the state goes on from each window to the next,
so that the likelihood of a text follows from all of its units.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
PER_CLASS = 64
STEPS = 16
#: Texts read side by side: few while learning, so that weights change often.
TRAIN_LANES, SCORE_LANES = 256, 512
RATE = 0.1


def _side_by_side(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray]:
    """Texts dealt to lanes of about equal length: (units by step and lane, place of each text, lengths).

    Lanes come in order of falling length. Fewer are used where one text is most of the whole.
    """
    total, longest = sum(map(len, texts)), max(map(len, texts))
    lanes = max(1, min(lanes, len(texts), 4 * total // longest))
    loads, places = [(0, lane) for lane in range(lanes)], [(0, 0)] * len(texts)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        load, lane = loads[0]
        places[i] = (lane, load)
        heapq.heapreplace(loads, (load + len(texts[i]), lane))
    order = sorted(loads, key=lambda at: (-at[0], at[1]))
    rank = {lane: i for i, (_, lane) in enumerate(order)}
    units = np.zeros((order[0][0], lanes), np.int32)
    for i, (lane, start) in enumerate(places):
        places[i] = (rank[lane], start)
        units[start : start + len(texts[i]), rank[lane]] = texts[i]
    return units, places, np.array([load for load, _ in order])


def _powers(inputs: np.ndarray, weights: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unscaled probabilities of each row, their sums and the log-probability of its target.

    Inputs lie between -1 and 1. Logits are kept within what a 32-bit number can hold.
    """
    logits = inputs @ weights
    if np.abs(weights).sum(axis=0).max() > 60:
        np.clip(logits, -60, 60, out=logits)
    own = logits[np.arange(len(target)), target]
    found = np.exp(logits, out=logits)
    sums = found @ np.ones(found.shape[1], np.float32)
    return found, sums, own - np.log(sums)


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Columns for what to keep, what to reset and the new candidate, as three matrices."""
    return np.stack(np.split(weights, 3, axis=1))


class Network:
    """Weights of the network and what Adagrad remembers of their gradients. Unit 0 ends every text."""

    def __init__(self, mass: np.ndarray, words: int, seed: int = 1):
        """``mass`` is the expected share of every unit; at first the network predicts just that."""
        rng = np.random.default_rng(seed)
        self.words, self.classes = words, words // PER_CLASS
        inner = mass[:words].reshape(-1, PER_CLASS)
        classes = np.log(np.concatenate((inner.sum(axis=1), mass[words:])))
        h, outputs = HIDDEN, len(classes)
        self.weights = {
            "input": rng.normal(0, 0.1, (len(mass), 3 * h)), "state": _by_gate(rng.normal(0, h**-0.5, (h, 3 * h))),
            "class": np.vstack((np.zeros((h, outputs)), classes)),
            "word": np.concatenate((np.zeros((*inner.shape, h)), np.log(inner / inner.sum(axis=1, keepdims=True))[:, :, None]), axis=2),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        self.seen = {name: np.full(w.shape, 1e-3, np.float32) for name, w in self.weights.items()}

    def vector(self) -> np.ndarray:
        """All weights and gradient sums in one row."""
        return np.concatenate([part.ravel() for parts in (self.weights, self.seen) for part in parts.values()])

    def load(self, vector: np.ndarray) -> None:
        """Take over what :meth:`vector` gave."""
        at = 0
        for parts in (self.weights, self.seen):
            for name, part in parts.items():
                parts[name] = vector[at : at + part.size].reshape(part.shape).astype(np.float32)
                at += part.size

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        self.seen[name][rows] += gradient * gradient
        self.weights[name][rows] -= RATE * gradient / np.sqrt(self.seen[name][rows])

    def _forward(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(states before each step, gates, candidates, states after) for a window of units that stand ``before`` others."""
        gates, goes_on = np.take(_by_gate(self.weights["input"]), before, axis=1), (before > 0).astype(np.float32)[:, :, None]
        old = np.empty(gates.shape[1:], np.float32)
        fresh, new = np.empty_like(old), np.empty_like(old)
        for t in range(len(before)):
            np.multiply(state, goes_on[t], out=old[t])
            pulled = old[t] @ self.weights["state"]
            pulled[:2] += gates[:2, t]
            np.exp(np.negative(pulled[:2], out=pulled[:2]), out=pulled[:2])
            pulled[:2] += 1
            keep, reset = np.reciprocal(pulled[:2], out=pulled[:2])
            np.tanh(gates[2, t] + reset * pulled[2], out=fresh[t])
            state = np.subtract(old[t], fresh[t], out=new[t])
            state *= keep
            state += fresh[t]
            gates[:, t] = pulled
        return old, gates, fresh, new

    def _predict(self, states: np.ndarray, units: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each unit after its state and, when learning, what the states should change."""
        # Words of one class stand together, groups at the end.
        target = np.where(units < self.words, units // PER_CLASS, units - self.words + self.classes)
        order = np.argsort(target.astype(np.uint16), kind="stable")
        target, place = target[order], units[order] % PER_CLASS
        whole = np.ones((len(states), HIDDEN + 1), np.float32)
        whole[:, :-1] = np.take(states, order, axis=0)
        powers, sums, found = _powers(whole, self.weights["class"], target)
        if learn:
            change, gradient = self._changes(whole, self.weights["class"], powers, sums, target)
            self._step("class", gradient)
            gradients = np.zeros_like(self.weights["word"])
        ends = np.searchsorted(target, np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(ends)):
            own, weights = slice(ends[c], ends[c + 1]), self.weights["word"][c].T
            powers, sums, logs = _powers(whole[own], weights, place[own])
            found[own] += logs
            if learn:
                more, gradient = self._changes(whole[own], weights, powers, sums, place[own])
                change[own] += more
                gradients[c] = gradient.T
        logs = np.empty_like(found)
        logs[order] = found
        if not learn:
            return logs, None
        self._step("word", gradients)
        changes = np.empty_like(change)
        changes[order] = change
        return logs, changes

    @staticmethod
    def _changes(
        inputs: np.ndarray, weights: np.ndarray, powers: np.ndarray, sums: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the states in ``inputs`` and of ``weights``; overwrites ``powers``."""
        powers[np.arange(len(target)), target] -= sums
        share = (1 / sums)[:, None]
        change = powers @ weights[:-1].T
        change *= share
        return change, (inputs * share).T @ powers

    def _backward(self, before: np.ndarray, old: np.ndarray, gates: np.ndarray, fresh: np.ndarray, change: np.ndarray) -> None:
        """Adapt the recurrent weights to what the states of one window should change."""
        h, (steps, lanes) = HIDDEN, before.shape
        keep, reset, pulled = gates
        by_candidate, by_keep = (1 - keep) * (1 - fresh * fresh), (old - fresh) * keep * (1 - keep)
        by_reset, goes_on = pulled * reset * (1 - reset), (before > 0).astype(np.float32)[:, :, None]
        to_state, candidates = np.empty_like(gates), np.empty_like(old)
        later, back = np.zeros((lanes, h), np.float32), np.ascontiguousarray(self.weights["state"].transpose(0, 2, 1))
        for t in range(steps - 1, -1, -1):
            total = change[t] + later
            candidate = np.multiply(total, by_candidate[t], out=candidates[t])
            np.multiply(total, by_keep[t], out=to_state[0, t])
            np.multiply(candidate, by_reset[t], out=to_state[1, t])
            np.multiply(candidate, reset[t], out=to_state[2, t])
            total *= keep[t]
            for pull, way in zip(to_state[:, t], back, strict=True):
                total += pull @ way
            later = total * goes_on[t]
        self._step("state", np.clip(old.reshape(-1, h).T @ to_state.reshape(3, -1, h), -50, 50))
        order = np.argsort(before.astype(np.uint16), axis=None, kind="stable")
        units = before.ravel()[order]
        starts = np.flatnonzero(np.concatenate(([True], units[1:] != units[:-1])))
        to_input = np.concatenate([part.reshape(-1, h) for part in (*to_state[:2], candidates)], axis=1)
        self._step("input", np.add.reduceat(np.take(to_input, order, axis=0), starts), units[starts])

    def read(self, texts: list[np.ndarray], learn: bool = False) -> Iterator[float]:
        """The natural log-likelihood of each text, a row of units that ends with unit 0; weights change if ``learn``."""
        units, places, lengths = _side_by_side(texts, TRAIN_LANES if learn else SCORE_LANES)
        before = np.vstack((np.zeros((1, units.shape[1]), np.int32), units[:-1]))
        logs = np.zeros(units.shape[::-1], np.float32)
        state = np.zeros((units.shape[1], HIDDEN), np.float32)
        for at in range(0, len(units), STEPS):
            lanes = int(np.searchsorted(-lengths, -at))
            window = slice(at, at + STEPS)
            old, gates, fresh, new = self._forward(before[window, :lanes], state[:lanes])
            state = new[-1]
            real = (np.arange(at, at + len(new))[:, None] < lengths[:lanes]).ravel()
            found = np.zeros(real.shape, np.float32)
            found[real], change = self._predict(new.reshape(-1, HIDDEN)[real], units[window, :lanes].ravel()[real], learn)
            logs[:lanes, window] = found.reshape(-1, lanes).T
            if learn:
                whole = np.zeros((len(real), HIDDEN), np.float32)
                whole[real] = change
                self._backward(before[window, :lanes], old, gates, fresh, whole.reshape(new.shape))
        for text, (lane, start) in zip(texts, places, strict=True):
            yield float(logs[lane, start : start + len(text)].sum(dtype=np.float64))
