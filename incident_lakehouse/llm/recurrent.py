"""A gated recurrent network over words, in numpy, with a class-factored softmax.

Words come as numbers: the frequent ones first, in the order of their frequency
classes, then one number for each spelling class of all other words.  The output
is the probability of the next word's class times that of the word in its class.
For a spelling class the second factor is not the network's business.

Weights and slopes of the two gates and the new state lie one after the other, and
large arrays are changed in place, some rows at a time, so that they stay in the
processor's cache: most of the time goes into moving memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np

HIDDEN = 32
WINDOW = 32
#: Texts side by side in training: the fewer there are to learn from, the more steps each word is worth.
TRAINING_LANES = 64, 256
STEPS = 200
MOST_LANES = 512
OUTPUTS_AT_ONCE = 1 << 14
ROWS_AT_ONCE = 1 << 10
LOG2_E = float(np.log2(np.e))  # powers of two are quicker than those of e


@dataclass
class Network:
    """Weights.  ``ends`` has the end of each frequency class among the frequent words."""

    ends: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, counts: np.ndarray, ends: np.ndarray) -> Network:
        """A network that starts as a plain count model: ``counts`` of the frequent words, then of the spelling classes."""
        rng, frequent = np.random.default_rng(0), int(ends[-1])
        shares = np.log(np.r_[np.add.reduceat(counts[:frequent], np.r_[0, ends[:-1]]), counts[frequent:]] + 0.5)
        def small(*shape: int) -> np.ndarray:
            return rng.normal(scale=0.1, size=shape)

        weights = {
            "input": np.stack(np.split(small(len(counts), 3 * HIDDEN), 3, 1)), "state": np.stack(np.split(small(HIDDEN, 3 * HIDDEN), 3, 1)), "classes": small(HIDDEN, len(shares)) * 0.1, "class_bias": shares - shares.max(),
            "words": small(frequent, HIDDEN) * 0.1, "word_bias": np.log(counts[:frequent] + 0.5)}
        return cls(ends, {k: v.astype(np.float32) for k, v in weights.items()})

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def filled(self, flat: np.ndarray) -> Network:
        """A network of this shape with the weights of such a row."""
        parts = np.split(flat, np.cumsum([w.size for w in self.weights.values()])[:-1])
        return Network(self.ends, {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(self.weights.items(), parts)})

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after one more word in each lane, with what the way back needs."""
        given, kept = np.take(self.weights["input"], words, 1), state @ self.weights["state"]
        gates = given[:2]
        gates += kept[:2]
        np.exp2(np.multiply(gates, -LOG2_E, gates), gates)
        gates += 1
        reset, update = np.reciprocal(gates, gates)
        new = given[2]
        new += reset * kept[2]
        np.tanh(new, new)
        after = state - new
        after *= update
        after += new
        return after, reset, update, new, kept[2]

    def classes_of(self, words: np.ndarray) -> np.ndarray:
        frequent = int(self.ends[-1])
        return np.where(words < frequent, np.searchsorted(self.ends, words, "right"), words - frequent + len(self.ends))

    def output(self, states: np.ndarray, words: np.ndarray, back: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word after its state; with ``back``, also the slope of their sum by state."""
        w, of = self.weights, self.classes_of(words)
        order = np.argsort(of.astype(np.uint16), kind="stable")  # words of one class side by side
        words, of = words[order], of[order]
        # Each state gets a one at its end, which the bias is the weight of.
        with_one = np.ones((len(order), HIDDEN + 1), states.dtype)
        with_one[:, :-1] = np.take(states, order, 0)
        by_class, by_word = np.vstack([w["classes"], w["class_bias"]]) * LOG2_E, np.c_[w["words"], w["word_bias"]] * LOG2_E
        logs = np.empty(len(order), states.dtype)
        if back is not None:
            by_state, slopes, word_slopes = np.empty((len(order), HIDDEN), states.dtype), np.zeros_like(by_class), np.zeros_like(by_word)
        for at in range(0, len(order), ROWS_AT_ONCE):
            some = slice(at, at + ROWS_AT_ONCE)
            logs[some], odds, scale = _softmax(with_one[some], by_class, of[some], back is not None)
            if back is not None:
                np.multiply(odds @ w["classes"].T, scale, by_state[some])
                slopes += (with_one[some] * scale).T @ odds
        bounds = np.searchsorted(of, np.arange(len(self.ends) + 1)).tolist()
        ends = self.ends.tolist()
        for k, (low, high) in enumerate(zip([0, *ends], ends)):
            some = slice(bounds[k], bounds[k + 1])
            if high - low < 2 or some.start == some.stop:
                continue
            more, odds, scale = _softmax(with_one[some], by_word[low:high].T, words[some] - low, back is not None)
            logs[some] += more
            if back is not None:
                by_state[some] += odds @ w["words"][low:high] * scale
                word_slopes[low:high] = odds.T @ (with_one[some] * scale)
        placed, slope = np.empty_like(logs), None
        placed[order] = logs / LOG2_E
        if back is not None:
            slope = np.empty_like(by_state)
            slope[order] = by_state
            back |= {"classes": slopes[:-1], "class_bias": slopes[-1], "words": word_slopes[:, :-1], "word_bias": word_slopes[:, -1]}
        return placed, slope

    def train(self, texts: list[np.ndarray], rate: float = 0.004) -> None:
        """One pass over the texts: truncated backpropagation, with the state carried from window to window."""
        words, starts, _ = lanes(texts, int(np.clip(sum(map(len, texts)) // (WINDOW * STEPS), *TRAINING_LANES)))
        state, moments = np.zeros((words.shape[1], HIDDEN), np.float32), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        count = -(-len(words) // WINDOW)
        for number in range(count):
            some = slice(number * WINDOW, (number + 1) * WINDOW)
            slopes, state = self.slopes(words[some], starts[some], state)
            # Plain numbers, since numpy's own would turn the weights into double precision.
            size = max(1, int((words[some] >= 0).sum()))
            pace = rate * (1 - number / count) * (1 - 0.99 ** (number + 1)) ** 0.5 / (1 - 0.9 ** (number + 1))
            for k, slope in slopes.items():
                first, second = moments[k]
                slope /= size
                first *= 0.9
                first += 0.1 * slope
                slope *= slope
                slope *= 0.01
                second *= 0.99
                second += slope
                change = np.sqrt(second)
                change += 1e-6
                np.divide(first, change, change)
                change *= pace
                self.weights[k] += change

    def slopes(self, words: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slope of the log probability of a window by each weight, and the state after the window."""
        before, after = [], []
        for word, start in zip(words, starts):
            if start.any():
                state = np.where(start[:, None], np.float32(0), state)
            before.append(state)
            after.append(self.step(np.maximum(word, 0), state))
            state = after[-1][0]
        there, back = words >= 0, {}
        _, by_state = self.output(np.stack(before)[there], words[there], back)
        slope = np.zeros((*words.shape, HIDDEN), np.float32)
        slope[there] = by_state
        by_input = np.empty((3, *words.shape, HIDDEN), state.dtype)  # by what the word gives to either gate and the new state
        by_kept = np.empty((*words.shape, HIDDEN), state.dtype)  # by what the new state keeps of the old one
        by_old = np.zeros_like(self.weights["state"])
        back_from = self.weights["state"].transpose(0, 2, 1).copy()
        later = np.zeros_like(state)  # by the state after the word
        for at in range(len(words) - 1, -1, -1):
            _, reset, update, new, kept = after[at]
            passed = later * update
            by_reset, by_update, by_new = by_input[:, at]
            np.subtract(later, passed, by_new)
            np.subtract(before[at], new, by_update)
            by_update *= passed
            by_update *= 1 - update
            by_new *= 1 - new * new
            np.multiply(by_new, reset, by_kept[at])
            np.multiply(by_kept[at], kept, by_reset)
            by_reset *= 1 - reset
            later = passed
            later += by_reset @ back_from[0]
            later += by_update @ back_from[1]
            later += by_kept[at] @ back_from[2]
            later += slope[at]
            later[starts[at]] = 0
            old = before[at].T
            for own, by in zip(by_old, (by_reset, by_update, by_kept[at])):
                own += old @ by
        back["state"] = by_old
        back["input"] = np.zeros_like(self.weights["input"])
        read = np.maximum(words, 0).ravel()
        order = np.argsort(read.astype(np.uint16), kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(read[order]) > 0])
        pairs = np.result_type(state.dtype, np.complex64)  # two numbers are added at once, which is quicker
        for own, by in zip(back["input"], by_input):
            own[read[order][first]] = np.add.reduceat(np.take(by.reshape(-1, HIDDEN), order, 0).view(pairs), first).view(state.dtype)
        return back, state

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each whole text; the state goes on from window to window until a text ends."""
        words, starts, text = lanes(texts, MOST_LANES)
        state, sums = np.zeros((words.shape[1], HIDDEN), np.float32), np.zeros(len(texts))
        window = max(1, OUTPUTS_AT_ONCE // max(1, words.shape[1]))
        for at in range(0, len(words), window):
            some, before = slice(at, at + window), []
            for word, start in zip(words[some], starts[some]):
                if start.any():
                    state = np.where(start[:, None], np.float32(0), state)
                before.append(state)
                state = self.step(word, state)[0]  # -1, after a lane's last text, reads the last number and counts for nothing
            there = words[some] >= 0
            logs, _ = self.output(np.stack(before)[there], words[some][there])
            sums += np.bincount(text[some][there], logs, len(texts))
        return sums


def _softmax(states: np.ndarray, weights: np.ndarray, taken: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Binary log probability of the output ``taken`` after each state; with ``slopes``, its slope by each output's score, and a factor for each row of that."""
    at = np.arange(len(taken)) * weights.shape[1] + taken
    for by_row in (False, True):
        odds = states @ weights
        if by_row:  # only where the scores of a row are too large or too small to be taken as they are
            odds -= odds.max(1, keepdims=True)
        logs = np.take(odds, at)
        with np.errstate(over="ignore"):
            np.exp2(odds, odds)
            total = odds @ np.ones(odds.shape[1], odds.dtype)
        if 1e-25 < total.min() and total.max() < 1e25:
            break
    logs -= np.log2(total)
    if not slopes:
        return logs, None, None
    odds.reshape(-1)[at] -= total
    return logs, odds, (-1 / total)[:, None]


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts end to end in lanes of about the same length: words (-1: none), starts of texts, and text numbers."""
    sizes = [len(t) for t in texts]
    count = max(1, min(most, len(texts), -(-sum(sizes) // max(1, *sizes, 1))))
    loads, place = [(0, i) for i in range(count)], {}
    heapify(loads)
    for number in sorted(range(len(texts)), key=sizes.__getitem__, reverse=True):
        load, lane = loads[0]
        place[number] = load, lane
        heapreplace(loads, (load + sizes[number], lane))
    shape = max(loads)[0], count
    words, starts, of = np.full(shape, -1, np.int32), np.zeros(shape, bool), np.zeros(shape, np.int32)
    for number, (load, lane) in place.items():
        if sizes[number]:
            some = slice(load, load + sizes[number])
            words[some, lane], of[some, lane], starts[load, lane] = texts[number], number, True
    return words, starts, of
