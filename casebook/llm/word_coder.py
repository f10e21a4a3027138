"""Word probabilities by logistic mixing of bit predictors.

A word is a row of bits: for each byte a one and its eight bits, then a zero for
the word's end. Several predictors know how often a one followed in their
context: the last one to three bytes, hashed into tables, and the whole word so
far, counted exactly. Weights chosen by a gate (how often the word so far has
occurred, whether the same bit always followed, and whether the bit is an end
mark) mix them, and a last table corrects the mix by what came true.
Each bit has probabilities that add up to one, and so have the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

ORDERS = 3  # contexts of one to so many bytes
SLOTS_LOG = 18  # hashed contexts of each order
PREFIX = 16  # bytes of a word whose beginnings are counted exactly
BITS = 9 * PREFIX
GATES = 64
INPUTS = ORDERS + 2
STEPS = 33  # of the correction table, for each of 256 places within a byte
_LITTLE = 0.05  # added to counts, so that nothing is impossible
_AT_ONCE = 1 << 18


@dataclass
class Words:
    """Sorted words with their counts, and the counts of neighbours outside that share their beginnings.

    before[j] counts earlier words that share j bits with the first word, after[j]
    later ones that share j bits with the last word.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    before: np.ndarray = field(default_factory=lambda: np.zeros(BITS + 1))
    after: np.ndarray = field(default_factory=lambda: np.zeros(BITS + 1))

    @classmethod
    def of(cls, words: list[bytes], counts, *edges) -> Words:
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        return cls(data, np.cumsum(lengths) - lengths, lengths, np.asarray(counts, float), *edges)

    def sharing(self, word: bytes) -> np.ndarray:
        """For each j how many occurrences share the first j bits with a word."""
        shared, going = np.zeros(len(self.lengths), np.int64), np.ones(len(self.lengths), bool)
        for p in range(min(len(word), PREFIX)):
            going &= self.lengths > p
            apart = np.where(going, self.data[np.minimum(self.starts + p, len(self.data) - 1)] ^ word[p], 255)
            shared += going * (1 + 8 - np.frexp(apart.astype(float))[1])
            going &= apart == 0
        if len(word) < PREFIX:
            shared += going & (self.lengths == len(word))
        return np.bincount(shared, self.counts, BITS + 1)[::-1].cumsum()[::-1]


@dataclass
class Bits:
    """Bits that are coded in one step; words with the same beginning share theirs."""

    words: np.ndarray  # numbers of the words
    place: np.ndarray | slice  # for each of them its place in the other arrays
    history: np.ndarray  # the last bytes before
    node: np.ndarray  # 0 for the end mark, else a one and the bits of this byte so far
    bit: np.ndarray
    zeros: np.ndarray  # how often a zero or a one followed the same beginning
    ones: np.ndarray
    counts: np.ndarray  # how often it was this bit, within these words


def coded_bits(w: Words) -> Iterator[Bits]:
    """All bits of all words."""
    active, history = np.arange(len(w.lengths)), np.zeros(len(w.lengths), np.uint64)
    new = np.zeros(len(active), bool)  # where a word begins otherwise than the one before
    new[:1] = True
    depth = 0

    def step(node, bit):
        nonlocal depth
        counts = w.counts[active]
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        total, ones = np.add.reduceat(counts, first), np.add.reduceat(counts * bit, first)
        if active[0] == 0:
            total[0] += w.before[depth]
            ones[0] += w.before[depth + 1] * bit[0]
        if active[-1] == len(w.lengths) - 1:
            total[-1] += w.after[depth]
            ones[-1] += w.after[depth] - w.after[depth + 1] * (1 - bit[-1])
        new[1:] |= bit[1:] != bit[:-1]
        depth += 1
        first = np.flatnonzero(new)
        group = group[first]
        return Bits(active, np.cumsum(new) - 1, history[first], node[first], bit[first], (total - ones)[group], ones[group],
                    np.add.reduceat(counts, first))

    for p in range(PREFIX):
        if not len(active):
            return
        goes_on = w.lengths[active] > p
        yield step(np.zeros(len(active), np.int64), goes_on.astype(np.int64))
        active, history, new = active[goes_on], history[goes_on], new[goes_on]
        if not len(active):
            return
        byte, node = w.data[w.starts[active] + p].astype(np.int64), np.ones(len(active), np.int64)
        for b in range(7, -1, -1):
            bit = byte >> b & 1
            yield step(node, bit)
            node = 2 * node + bit
        history = history << np.uint64(8) | byte.astype(np.uint64)
    rest = w.lengths[active] - PREFIX + 1  # bytes and the end
    ends = np.cumsum(rest)
    for at in range(0, int(ends[-1]) if len(ends) else 0, _AT_ONCE):
        place = np.arange(at, min(at + _AT_ONCE, ends[-1]))
        row = np.searchsorted(ends, place, "right")
        word, inside = active[row], place - (ends - rest)[row]
        source = w.starts[word] + PREFIX + inside
        history = np.zeros(len(place), np.uint64)
        for back in range(ORDERS, 0, -1):
            history = history << np.uint64(8) | w.data[source - back].astype(np.uint64)
        goes_on = inside < rest[row] - 1
        none, whole = np.zeros(len(place)), slice(None)
        yield Bits(word, whole, history, np.zeros(len(place), np.int64), goes_on.astype(np.int64), none, none, w.counts[word])
        word, history, byte = word[goes_on], history[goes_on], w.data[source[goes_on]].astype(np.int64)
        none, node = none[goes_on], np.ones(len(byte), np.int64)
        for b in range(7, -1, -1):
            bit = byte >> b & 1
            yield Bits(word, whole, history, node, bit, none, none, w.counts[word])
            node = 2 * node + bit


def slots(bits: Bits) -> Iterator[np.ndarray]:
    """Places of the hashed contexts, for each order."""
    for order in range(1, ORDERS + 1):
        context = bits.history & np.uint64((1 << 8 * order) - 1)
        key = (context << np.uint64(8) | bits.node.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        yield ((key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOTS_LOG)).astype(np.int64)


def context_counts(w: Words, into: np.ndarray) -> None:
    """Add to `into` (order, bit, slot) how many different beginnings had each bit in each context."""
    for bits in coded_bits(w):
        seen = (bits.counts > 0).astype(np.float32)
        for order, slot in enumerate(slots(bits)):
            np.add.at(into[order].reshape(-1), (bits.bit << SLOTS_LOG) + slot, seen)


@dataclass
class Evidence:
    """What the bits seen so far say about weights and corrections; adds up over tasks."""

    curvature: np.ndarray = field(default_factory=lambda: np.zeros((GATES, INPUTS, INPUTS)))
    pull: np.ndarray = field(default_factory=lambda: np.zeros((GATES, INPUTS)))
    corrections: np.ndarray = field(default_factory=lambda: np.zeros((2, 256 * STEPS)))

    def numbers(self) -> np.ndarray:
        """All of it in one row."""
        return np.concatenate([self.curvature.reshape(-1), self.pull.reshape(-1), self.corrections.reshape(-1)])

    @classmethod
    def of(cls, numbers: np.ndarray) -> Evidence:
        a, b = GATES * INPUTS * INPUTS, GATES * INPUTS * (INPUTS + 1)
        return cls(numbers[:a].reshape(GATES, INPUTS, INPUTS), numbers[a:b].reshape(GATES, INPUTS), numbers[b:].reshape(2, -1))

    def weights(self) -> np.ndarray:
        """The best weights of each gate; without evidence those to begin with."""
        start = np.array([0.1] * ORDERS + [0.6, 0.0])
        return np.linalg.solve(self.curvature + np.eye(INPUTS), (self.pull + start)[..., None])[..., 0]

    def corrected(self) -> np.ndarray:
        """How often a bit was a one for each prediction, which itself counts as some cases."""
        p = np.tile(1 / (1 + np.exp(16.0 - np.arange(STEPS))), 256)
        return np.clip((self.corrections[1] + 32 * p) / (self.corrections[0] + 32), 1e-7, 1 - 1e-7)


@dataclass
class Mixer:
    """Context counts, weights for each gate, and the correction table."""

    contexts: np.ndarray
    weights: np.ndarray
    corrected: np.ndarray | None = None

    def inputs(self, bits: Bits, seen: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """What each predictor says, as log odds, and the gate.

        With `seen`, one occurrence of each bit is left out, as it is being predicted.
        """
        own = (bits.counts > 0) * seen
        last = own * (np.maximum(np.where(bits.bit == 1, bits.ones, bits.zeros), bits.counts) == 1)  # then its contexts lose a beginning too
        x = np.empty((INPUTS, len(bits.bit)))
        for order, slot in enumerate(slots(bits)):
            zeros, ones = self.contexts[order, 0][slot] - last * (1 - bits.bit), self.contexts[order, 1][slot] - last * bits.bit
            x[order] = np.log((ones + _LITTLE) / (zeros + _LITTLE))
        zeros, ones = np.maximum(bits.zeros - own * (1 - bits.bit), 0), np.maximum(bits.ones - own * bits.bit, 0)
        x[ORDERS] = np.log((ones + _LITTLE) / (zeros + _LITTLE))
        x[ORDERS + 1] = 1.0
        often = np.minimum(np.frexp(zeros + ones)[1], 15)
        return x, often * 4 + 2 * ((zeros == 0) | (ones == 0)) + (bits.node == 0)

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Log odds of a one."""
        return np.clip((x * self.weights.T[:, gate]).sum(0), -16, 16)

    def learn(self, w: Words, evidence: Evidence) -> None:
        """Predict each bit, then let what came true move the weights."""
        for bits in coded_bits(w):
            x, gate = self.inputs(bits, True)
            odds, counts = self.mixed(x, gate), bits.counts
            key = bits.node * STEPS + np.rint(odds + 16).astype(np.int64)
            evidence.corrections[0] += np.bincount(key, counts, 256 * STEPS)
            evidence.corrections[1] += np.bincount(key, counts * bits.bit, 256 * STEPS)
            bend = counts * np.tanh(odds / 2 + 1e-9) / (2 * odds + 4e-9)  # a parabola that touches the loss from above
            for i in range(INPUTS):
                evidence.pull[:, i] += np.bincount(gate, counts * (bits.bit - 0.5) * x[i], GATES)
                for j in range(i + 1):
                    evidence.curvature[:, i, j] += np.bincount(gate, bend * x[i] * x[j], GATES)
                    evidence.curvature[:, j, i] = evidence.curvature[:, i, j]
            self.weights = evidence.weights()

    def log10_probabilities(self, w: Words, given: int = 0) -> np.ndarray:
        """Of each word, after the first `given` bytes."""
        total = np.zeros(len(w.lengths))
        for step, bits in enumerate(coded_bits(w)):
            if step < 9 * given:
                continue
            odds = self.mixed(*self.inputs(bits))
            p = 1 / (1 + np.exp(-odds))
            if self.corrected is not None:
                at = np.minimum((odds + 16).astype(np.int64), STEPS - 2)
                key, part = bits.node * STEPS + at, odds + 16 - at
                p = (p + (1 - part) * self.corrected[key] + part * self.corrected[key + 1]) / 2
            own = np.log10(np.where(bits.bit == 1, p, 1 - p))[bits.place]
            total += np.bincount(bits.words, own, len(total))
        return total
