"""A small gated recurrent language model in numpy, with a class-factored output.

The probability of a word is that of its class times its own within the class, each a
softmax of the state, so a step costs a few dozen exponentials instead of one for each
word.  The two tokens that stand for no word, often half of a text, are a class of
their own, and frequent words are in smaller classes than rare ones.  Training truncates backpropagation to short windows; the state itself is carried
on, in training as in scoring, so a word is scored given the whole text before it.

Many texts are read side by side, one to a lane.  Arrays hold a row for each unit and a
column for each lane, so each gate is one contiguous block of memory.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np

STATE, SPAN, LANES = 16, 16, 512
END, RARE = 0, 1  # tokens: a text's end, and any word outside the vocabulary


def _softmax(x: np.ndarray) -> np.ndarray:
    """Of each column, in place."""
    x -= x.max(0)
    np.exp(x, out=x)
    x /= x.sum(0)
    return x


def _order(numbers: np.ndarray, limit: int) -> np.ndarray:
    """Stable order of whole numbers below ``limit``; 16 bits are sorted much faster."""
    return np.argsort(numbers.astype(np.uint16) if limit <= 1 << 16 else numbers, kind="stable")


def class_bounds(tokens: int) -> np.ndarray:
    """First token of each class, and the end: classes grow as words, in order of frequency, get rarer."""
    classes = math.isqrt(tokens) // 2 + 1
    return np.unique(np.append(0, 2 + np.ceil((tokens - 2) * (np.arange(classes + 1) / classes) ** 2).astype(np.int64)))


@dataclass
class Moments:
    """Running means of slopes and of their squares, by which training scales its steps."""

    mean: dict[str, np.ndarray] = field(default_factory=dict)
    square: dict[str, np.ndarray] = field(default_factory=dict)
    time: int = 0


@dataclass
class GatedModel:
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, tokens: int, seed: int = 7) -> GatedModel:
        """Random weights for that many tokens, the more frequent ones first."""
        random = np.random.default_rng(seed)
        shapes = {"input": (tokens, STATE), "given": (3 * STATE, STATE), "state": (3 * STATE, STATE)}
        shapes |= {"kind": (len(class_bounds(tokens)) - 1, STATE + 1), "member": (tokens, STATE + 1)}
        return cls({name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> GatedModel:
        """A model of the same shape with other weights, in the order of :meth:`flat`."""
        cuts = np.cumsum([v.size for v in self.weights.values()])[:-1]
        return GatedModel({k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.weights.items(), np.split(flat, cuts), strict=True)})

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after one more token in each lane, and what it was made of."""
        state = state * (tokens != END)
        given, own = self.weights["given"] @ self.weights["input"][tokens].T, self.weights["state"] @ state
        gates = own[: 2 * STATE] + given[: 2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:STATE], gates[STATE:]
        fresh = reset * own[2 * STATE :]
        fresh += given[2 * STATE :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, state, own, keep, reset, fresh

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradient: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each target given its state, a row; with ``gradient``, also the loss's slope by state."""
        kind_weights, member_weights = self.weights["kind"], self.weights["member"]
        bounds = class_bounds(len(member_weights))
        kinds = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[targets]
        order = _order(kinds, len(bounds))
        kinds, member = kinds[order], (targets - bounds[kinds])[order]
        rows = np.ones((len(order), STATE + 1), np.float32)
        rows[:, :-1] = states[order]
        logs, slope = np.empty(len(order), np.float32), np.empty_like(rows) if gradient is not None else None
        for start in range(0, len(order), LANES):  # small enough to stay in the processor's cache
            part = slice(start, min(start + LANES, len(order)))
            chance, at = _softmax(kind_weights @ rows[part].T), (kinds[part], np.arange(part.stop - start))
            logs[part] = np.log(chance[at])
            if gradient is not None:
                chance[at] -= 1
                gradient["kind"] += chance @ rows[part]
                slope[part] = chance.T @ kind_weights
        cuts = np.searchsorted(kinds, np.arange(len(bounds))).tolist()
        for kind, (first, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            places = slice(bounds[kind], bounds[kind + 1])
            own = member_weights[places]
            for start in range(first, end, LANES):
                part = slice(start, min(start + LANES, end))
                inside, at = _softmax(own @ rows[part].T), (member[part], np.arange(part.stop - start))
                logs[part] += np.log(inside[at])
                if gradient is not None:
                    inside[at] -= 1
                    gradient["member"][places] += inside @ rows[part]
                    slope[part] += inside.T @ own
        out = np.empty_like(logs)
        out[order] = logs
        if slope is None:
            return out, None
        slopes = np.empty((len(order), STATE), np.float32)
        slopes[order] = slope[:, :-1]
        return out, slopes

    def train(self, tokens: np.ndarray, moments: Moments, lanes: int = LANES, rate: float = 0.03) -> None:
        """Adam on truncated windows of whole texts, each with its END, cut into lanes that are read side by side.

        The lanes' last places are filled from the start of ``tokens``, so every token is learnt.
        """
        lanes = min(lanes, max(1, len(tokens) // SPAN))
        steps = -(-len(tokens) // lanes)
        inputs, targets = (np.ascontiguousarray(np.resize(x, steps * lanes).reshape(lanes, steps).T) for x in (np.roll(tokens, 1), tokens))
        if not moments.mean:
            moments.mean, moments.square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        state = np.zeros((STATE, lanes), np.float32)
        for start in range(0, steps, SPAN):
            window, wanted = inputs[start : start + SPAN], targets[start : start + SPAN]
            trace = []
            for row in window:
                trace.append(self.step(row, state))
                state = trace[-1][0]
            gradient = {k: np.zeros_like(v) for k, v in self.weights.items() if k != "input"}
            _, slopes = self.outputs(np.concatenate([t[0].T for t in trace]), wanted.ravel(), gradient)
            given = self._unrolled(window, trace, slopes, gradient)
            order = _order(window.ravel(), len(self.weights["input"]))
            read, heads = np.unique(window.ravel()[order], return_index=True)
            gradient["given"] += given @ self.weights["input"][window.ravel()]
            gradient["input"] = np.add.reduceat((given.T @ self.weights["given"])[order], heads)
            moments.time += 1
            for name, slope in gradient.items():
                self._move(name, read if name == "input" else slice(None), slope / window.size, moments, rate)

    def _unrolled(self, window: np.ndarray, trace: list[tuple[np.ndarray, ...]], slopes: np.ndarray, gradient: dict[str, np.ndarray]) -> np.ndarray:
        """Go back through a window; the loss's slope by what each token put in."""
        lanes = window.shape[1]
        given, back = np.empty((3 * STATE, window.size), np.float32), np.zeros((STATE, lanes), np.float32)
        inner = np.empty((3 * STATE, lanes), np.float32)
        for at in range(len(window) - 1, -1, -1):
            _, before, own, keep, reset, fresh = trace[at]
            here = slice(at * lanes, (at + 1) * lanes)
            back += slopes[here].T
            kept = back * keep
            new = (back - kept) * (1 - fresh * fresh)
            inner[:STATE] = (before - fresh) * kept * (1 - keep)
            through = new * reset
            inner[STATE : 2 * STATE] = through * own[2 * STATE :] * (1 - reset)
            inner[2 * STATE :] = new
            given[:, here] = inner
            inner[2 * STATE :] = through
            gradient["state"] += inner @ before.T
            back = self.weights["state"].T @ inner
            back += kept
            back *= window[at] != END
        return given

    def _move(self, name: str, rows: np.ndarray | slice, slope: np.ndarray, moments: Moments, rate: float) -> None:
        """One step of Adam; words that were not read stay as they are."""
        np.clip(slope, -1, 1, out=slope)
        mean, square = moments.mean[name][rows], moments.square[name][rows]
        mean *= 0.9
        mean += 0.1 * slope
        slope *= slope
        slope *= 0.01
        square *= 0.99
        square += slope
        if name == "input":  # only some rows, so these are copies
            moments.mean[name][rows], moments.square[name][rows] = mean, square
        scale = np.sqrt(square, out=slope)
        scale *= (1 - 0.9**moments.time) / (rate * math.sqrt(1 - 0.99**moments.time))
        scale += 1e-6 / rate
        self.weights[name][rows] -= np.divide(mean, scale, out=scale)

    def score(self, tokens: np.ndarray, bounds: np.ndarray, lanes: int = LANES) -> np.ndarray:
        """Natural log-probability of each text; ``bounds`` cut ``tokens``, and each text ends with END."""
        sizes, queue = np.diff(bounds), [(0, lane) for lane in range(min(lanes, max(1, len(bounds) - 1)))]
        order: list[list[int]] = [[] for _ in queue]
        for text in np.argsort(-sizes, kind="stable").tolist():  # longest first, each to the lane that is free first
            filled, lane = heapq.heappop(queue)
            order[lane].append(text)
            heapq.heappush(queue, (filled + int(sizes[text]), lane))
        order.sort(key=lambda texts: -sum(sizes[t] for t in texts))
        lengths = np.array([sum(int(sizes[t]) for t in texts) for texts in order])
        # one step after the other, each with the lanes that have a word left
        live = len(order) - np.searchsorted(lengths[::-1], np.arange(int(lengths.max(initial=0))), "right")
        steps = np.append(0, np.cumsum(live))
        table, owner = np.empty(steps[-1], np.int32), np.empty(steps[-1], np.int32)
        for lane, texts in enumerate(order):
            if texts:
                at = steps[: lengths[lane]] + lane
                table[at] = np.concatenate([tokens[bounds[t] : bounds[t + 1]] for t in texts])
                owner[at] = np.repeat(texts, sizes[texts])
        total, state, last, states, first = np.zeros(len(sizes)), np.zeros((STATE, len(order)), np.float32), np.zeros(len(order), np.int32), [], 0
        for at, lanes in enumerate(live.tolist()):
            state = self.step(last[:lanes], state[:, :lanes])[0]
            states.append(state.T)
            last, end = table[steps[at] : steps[at + 1]], steps[at + 1]
            if end - first >= SPAN * LANES or at == len(live) - 1:
                total += np.bincount(owner[first:end], self.outputs(np.concatenate(states), table[first:end])[0], len(sizes))
                states, first = [], end
        return total
