"""Word probabilities by logistic mixing of bit predictors.

A word is coded as its UTF-8 bytes and a closing space, bit by bit.  Several
predictors each know how often a bit was 0 and 1 in their own hashed context:
the place in the word, the last one to four bytes, and the word so far.  Their
log odds are added up with weights that a gate chooses by the bit's number and by how
often the word so far was seen; the weights are corrected online after every
batch of bits.  A last map
refines the mixed probability by how often it came true for the bits seen of the
current byte.

The tables have a fixed size, ``PREDICTORS * 2 ** (TABLE_BITS + 1)`` counts,
however large the corpus is, so the model may be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

PREDICTORS = 6
TABLE_BITS = 20
_LEVELS = 12
_GATES = 8 * _LEVELS
_STEPS = 33
_PRIOR = np.float32(0.4)
_BATCH_WORDS = 8192
_RATE = 0.15

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Model:
    """Counts of bits by context, gated weights and the refining map."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((PREDICTORS, 2 << TABLE_BITS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((_GATES, PREDICTORS), 0.3))
    #: Probability by bits seen of the byte and by step of the mixed log odds.
    refined: np.ndarray | None = None


def _coded(words: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Bytes of all words, each byte's word, and its contexts."""
    octets = [w.encode() + b" " for w in words]
    sizes = np.array([len(o) for o in octets])
    data = np.frombuffer(b"".join(octets), np.uint8)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts, last = [np.minimum(place, 12).astype(np.uint64)], np.zeros(len(data), np.uint64)
    for back in range(1, 5):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back] + np.uint64(1)
        last = last * np.uint64(257) + np.where(place >= back, before, 0).astype(np.uint64)
        contexts.append(last)
    # The word so far: running sums of byte values times powers, less the sum at the word's start.
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, _ODD))
    terms = np.cumsum(_hash(data.astype(np.uint64) + np.uint64(7)) * powers[place])
    before = np.concatenate([np.zeros(1, np.uint64), terms[:-1]])
    contexts.append(before - before[np.arange(len(data)) - place])
    # All but the last two bytes' contexts also tell kinds of text apart.
    kind = _hash(kinds.astype(np.uint64) + np.uint64(1))[word]
    return data, word, [_hash((c + kind * np.uint64(i not in (2, 3))) * _ODD + np.uint64(i)) for i, c in enumerate(contexts)]


def _bits(data: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each of a byte's bits: its number, the bits before it, its value, and every predictor's slot."""
    for bit in range(8):
        node = (1 << bit) | (data.astype(np.int64) >> (8 - bit))
        step = node.astype(np.uint64) * _ODD
        slots = [(_hash(c + step) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for c in contexts]
        yield bit, node, (data >> (7 - bit)) & 1, slots


def count(model: Model, words: list[str], kinds: np.ndarray, seen: np.ndarray) -> None:
    """Add words to the predictors' counts, each as often as it was seen in texts of its kind."""
    for i in range(0, len(words), _BATCH_WORDS):
        part = slice(i, i + _BATCH_WORDS)
        times = seen[part]
        data, word, contexts = _coded(words[part], kinds[part])
        for _, _, value, slots in _bits(data, contexts):
            for table, slot in zip(model.counts, slots):
                np.add.at(table, 2 * slot + value, times[word].astype(np.float32))


def _inputs(model: Model, bit: int, slots: list[np.ndarray], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a one by each predictor, and the gate; ``own`` bits are first taken out of the counts once."""
    out = np.empty((PREDICTORS, len(slots[0])), np.float32)
    for x, table, slot in zip(out, model.counts, slots):
        zero, one = table[2 * slot], table[2 * slot + 1]
        if own is not None:
            zero, one = np.maximum(zero - (own == 0), 0), np.maximum(one - (own == 1), 0)
        np.log((one + _PRIOR) / (zero + _PRIOR), out=x)
    level = np.minimum(np.log2(zero + one + 1), _LEVELS - 1).astype(np.int64)  # the last predictor's: the word so far
    return out, level * 8 + bit


def _squash(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _step(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.round(odds * 2) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)


def _batches(seen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All words in batches, and how often each counts there; the commonest have an equal part in every batch."""
    n = -(-len(seen) // _BATCH_WORDS)
    common = seen * 8.0 * n > seen.sum()  # no word rules the batch that it is in
    often = np.flatnonzero(common)
    for rest in np.array_split(np.flatnonzero(~common), n) if n else []:
        yield np.concatenate([often, rest]), np.concatenate([seen[often] / n, seen[rest]])


def learn(model: Model, words: list[str], kinds: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Correct the weights by every word, each as often as it was seen.

    Returns how often the map's steps came up and how often a one followed.
    """
    hits = np.zeros((2, 256 * _STEPS))
    for part, times in _batches(seen):
        data, word, contexts = _coded([words[j] for j in part], kinds[part])
        times = times[word]
        for bit, node, value, slots in _bits(data, contexts):
            x, gate = _inputs(model, bit, slots, value)
            mixed = np.einsum("ij,ji->j", x, model.weights[gate])
            error = (value - _squash(mixed)) * times
            total = np.bincount(gate, times, _GATES) + 10
            for k in range(PREDICTORS):
                model.weights[:, k] += _RATE * np.bincount(gate, error * x[k], _GATES) / total
            at = node * _STEPS + _step(mixed)
            hits[0] += np.bincount(at, times, 256 * _STEPS)
            hits[1] += np.bincount(at, value * times, 256 * _STEPS)
    return hits


def refine(model: Model, hits: np.ndarray) -> None:
    """Set the refining map; steps seen rarely stay near the mixed probability."""
    centre = _squash((np.arange(_STEPS) - _STEPS // 2) / 2)
    model.refined = (hits[1] + 20 * np.tile(centre, 256)) / (hits[0] + 20)


def log10_probability(model: Model, words: list[str], kinds: np.ndarray) -> np.ndarray:
    """The log10 probability of each word in a text of its kind, its closing space included."""
    out = []
    for i in range(0, len(words), _BATCH_WORDS):
        part = slice(i, i + _BATCH_WORDS)
        data, word, contexts = _coded(words[part], kinds[part])
        total = np.zeros(len(data))
        for bit, node, value, slots in _bits(data, contexts):
            x, gate = _inputs(model, bit, slots)
            mixed = np.einsum("ij,ji->j", x, model.weights[gate])
            one = _squash(mixed)
            if model.refined is not None:
                one = (one + model.refined[node * _STEPS + _step(mixed)]) / 2
            one = np.clip(one, 1e-6, 1 - 1e-6)
            total += np.log10(np.where(value, one, 1 - one))
        out.append(np.bincount(word, total, len(words[part])))
    return np.concatenate(out) if out else np.zeros(0)
