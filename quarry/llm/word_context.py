"""How likely a kind of word is after the words before it, by logistic mixing of bit predictors.

Every word has one of 256 classes, a hash of its letters, that is coded bit by
bit.  Three predictors know how often classes came after a context: the kind of
text, the word before, and the two words before, the last two hashed.  Their log
odds are added up with weights that a gate chooses by the bit's number and by how
often the two words before were seen.

Learning is online: a batch of training words is predicted from the counts so far,
the weights are corrected by the errors, then the batch is counted.  Models learned
apart are added.
"""

from __future__ import annotations

import zlib

import numpy as np

CLASSES, KINDS = 256, 8
_BITS, _LEVELS = 8, 12
#: Contexts of each predictor: kinds of text, then hashed words.
_CONTEXTS = (KINDS, 1 << 12, 1 << 12)
_BATCH = 1 << 19
_RATE = 0.02
_PRIOR = 0.4


def code_of(word: str) -> int:
    """32 bits that stand for a word; the lowest eight are its class."""
    return zlib.crc32(word.encode())


def _odds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a one, and how often the bit was seen, for every context and bits seen of the class."""
    odds, seen = np.zeros(counts.shape, np.float32), np.zeros(counts.shape, np.float32)
    for bit in range(_BITS):
        halves = counts.reshape(len(counts), 1 << bit, 2, -1).sum(axis=3, dtype=np.float32)
        nodes = slice(1 << bit, 2 << bit)
        odds[:, nodes] = np.log((halves[..., 1] + _PRIOR) / (halves[..., 0] + _PRIOR))
        seen[:, nodes] = halves.sum(axis=2)
    return odds.ravel(), seen.ravel()


class ContextModel:
    """Counts of classes by context, and the weights of the predictors."""

    def __init__(self) -> None:
        self.counts = [np.zeros((n, CLASSES), np.int64) for n in _CONTEXTS]
        self.weights = np.full((_BITS * _LEVELS, len(_CONTEXTS)), 1 / len(_CONTEXTS))
        self.learned = 0
        self._tables: tuple[list[np.ndarray], np.ndarray] | None = None

    def _prepare(self) -> None:
        found = [_odds(c) for c in self.counts]
        level = np.minimum(np.log2(found[-1][1] + 1), _LEVELS - 1).astype(np.int8)
        self._tables = [odds for odds, _ in found], level

    @staticmethod
    def _contexts(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """Each word's contexts; ``first`` marks the words that begin a text."""
        one = np.concatenate([[0], codes])[:-1]
        one[first] = 0
        two = np.concatenate([[0], one])[:-1]
        two[first] = 0
        mixed = ((one * 0x9E3779B1 + two * 0x85EBCA6B) >> 7) ^ one
        return [kinds, (one >> 8) % _CONTEXTS[1], (mixed >> 8) % _CONTEXTS[2]]

    def _bits(self, codes: np.ndarray, contexts: list[np.ndarray]):
        """For each bit of the classes: its sign, the predictors' log odds, the gate and the mixed log odds."""
        tables, level = self._tables
        own = codes % CLASSES
        starts = [c * CLASSES for c in contexts]
        for bit in range(_BITS):
            node = (1 << bit) | (own >> (_BITS - bit))
            x = [t[s + node] for t, s in zip(tables, starts)]
            gate = level[starts[-1] + node] * np.int64(_BITS) + bit
            mixed = sum(self.weights[:, i][gate] * v for i, v in enumerate(x))
            yield (own >> (_BITS - 1 - bit)) & 1, x, gate, mixed

    def learn(self, codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> None:
        for i in range(0, len(codes), _BATCH):
            part = slice(i, i + _BATCH)
            own, contexts = codes[part], self._contexts(codes[part], kinds[part], first[part])
            self._prepare()
            for value, x, gate, mixed in self._bits(own, contexts):
                error = value - 1 / (1 + np.exp(-mixed))
                total = np.bincount(gate, minlength=len(self.weights)) + 100
                for k, v in enumerate(x):
                    self.weights[:, k] += _RATE * np.bincount(gate, error * v, len(self.weights)) / total
            for counts, context in zip(self.counts, contexts):
                counts += np.bincount(context * CLASSES + own % CLASSES, minlength=counts.size).reshape(counts.shape)
            self.learned += len(own)
        self._tables = None

    def log10_probability(self, codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each word's class, given the words before it."""
        if self._tables is None:
            self._prepare()
        total = np.zeros(len(codes))
        for value, _, _, mixed in self._bits(codes, self._contexts(codes, kinds, first)):
            total -= np.log1p(np.exp(np.clip(np.where(value, -mixed, mixed), -30, 30)))
        return total / np.log(10)

    def parts(self) -> list[np.ndarray]:
        """The model as arrays that may be added to those of other models."""
        return [*self.counts, np.append(self.weights * self.learned, self.learned)]

    @staticmethod
    def of(parts: dict[int, np.ndarray]) -> ContextModel:
        """The model of added parts."""
        model = ContextModel()
        for i, counts in enumerate(model.counts):
            if i in parts:
                model.counts[i] = parts[i].reshape(counts.shape).astype(np.int64)
        weights = parts.get(len(model.counts))
        if weights is not None and weights[-1]:
            model.weights, model.learned = (weights[:-1] / weights[-1]).reshape(model.weights.shape), int(weights[-1])
        return model
