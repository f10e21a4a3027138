"""Text probabilities by logistic mixing of bit predictors.

A text is a row of bytes: its words, each followed by a space or, at the end, by a
line break. The bytes are coded bit by bit in reading order, frequent ones in four bits
and others in eight or twelve. For each bit, several predictors know how often a one
followed in their context: the last one to three bytes, the word so far in texts of this
kind, and the word so far with the word before it, all hashed into tables. Weights,
chosen by a gate (how sure the word so far makes the first of four bits), mix them. They
are learned online: predict some bits, then let what came true move the weights. A last
table corrects the mix by what came true in all texts. Each bit has probabilities that
add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

ORDERS = 3  # contexts of one to so many bytes
CONTEXTS = ORDERS + 2
ROWS_LOG = 17  # hashed contexts of each predictor, for four bits each
SLOTS_LOG = ROWS_LOG + 4
SLOTS = CONTEXTS << SLOTS_LOG
PIECE = 1 << 14  # bytes that are coded at once
LEAD = b"\n" * ORDERS  # what each text has before it
GATES = 8  # for log odds of up to 2, 4, ... 16
_STEPS = 8  # of log odds, for each whole number from -16 to 16
ODDS = 32 * _STEPS + 1
_START = np.array([0.1, 0.2, 0.4, 0.4, 0.2])  # weight of each predictor to begin with
_PRIOR = 3000  # how much evidence that counts for, and each mix by itself
_SCALE = 8  # of log odds in the predictors' tables, which hold small whole numbers
_LITTLE = 0.1  # added to counts, so that nothing is impossible
_FACTOR = 0x9E3779B97F4A7C15
_FACTORS = [np.uint64(f) for f in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _powers(of: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(PIECE, of, np.uint64)], dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


class ByteCode:
    """Codes of one to three half bytes, of four bits each, for all bytes: the more frequent, the shorter."""

    def __init__(self, shares: np.ndarray | None = None):
        """`shares` says how frequent each byte is; otherwise low bytes have the short codes."""
        codes = [(i,) for i in range(12)] + [(i, j) for i in (12, 13, 14) for j in range(16)] + [(15, i, j) for i in range(13) for j in range(16)]
        order = np.arange(256) if shares is None else np.argsort(-shares, kind="stable")
        self.of = dict(zip(order.tolist(), codes))
        self.sizes = np.array([len(self.of[b]) for b in range(256)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        # What comes after the first half byte has rows of its own, for each beginning.
        self.moves = np.array([self._row(code[:i]) << 4 | code[i] for code in map(self.of.get, range(256)) for i in range(len(code))])

    @staticmethod
    def _row(beginning: tuple) -> int:
        number = sum((half + 1) * 17 ** i for i, half in enumerate(beginning))
        return (number * int(_FACTORS[2]) & (1 << 64) - 1) >> 64 - ROWS_LOG


_PLAIN = ByteCode()


def coded_bytes(words: list[bytes]) -> bytes:
    """A text as it is coded, after its lead."""
    return LEAD + b" ".join(words) + b"\n"


def _rows(context: np.ndarray, number: int) -> np.ndarray:
    key = (context + np.uint64(number + 1)) * _FACTORS[0]
    key ^= key >> np.uint64(31)
    key *= _FACTORS[1]
    key >>= np.uint64(64 - ROWS_LOG)
    key <<= np.uint64(4)
    key |= np.uint64(number << SLOTS_LOG)
    return key.view(np.int64)


def context_slots(data: np.ndarray, coded: np.ndarray, kinds: np.ndarray, code: ByteCode = _PLAIN) -> Iterator[np.ndarray]:
    """Places of all half bytes of the bytes that are `coded`, in the tables of all contexts, some at a time.

    `kinds` has the kind of text for each byte.
    """
    last, word, before = np.full(ORDERS, 10, np.uint64), np.uint64(0), np.uint64(0)
    for at in range(0, len(data), PIECE):
        piece = data[at: at + PIECE]
        n, wide = len(piece), np.r_[last, piece.astype(np.uint64)]
        # Each half byte has the context of its byte, and moves on from there.
        sizes = code.sizes[piece] * coded[at: at + n]
        ends = np.cumsum(sizes)
        of = np.repeat(np.arange(n), sizes)
        moves = code.moves[(code.starts[piece] - ends + sizes)[of] + np.arange(len(of))]
        slots, history = np.empty((CONTEXTS, len(of)), np.int64), np.zeros(n, np.uint64)
        for order in range(ORDERS):
            history |= wide[ORDERS - 1 - order:][:n] << np.uint64(8 * order)
            np.bitwise_xor(_rows(history, order)[of], moves, out=slots[order])
        # The word so far is a polynomial of its bytes, taken from sums over the piece.
        breaks = np.flatnonzero((piece == 32) | (piece == 10)) + 1
        lengths = np.diff(np.r_[0, breaks, n + 1])
        sums = np.cumsum(np.r_[word, wide[ORDERS:] * _DOWN[:n]], dtype=np.uint64)
        words = (sums - np.repeat(np.r_[np.uint64(0), sums[breaks]], lengths)) * _UP[: n + 1]
        befores = np.r_[before, words[breaks - 1]]
        np.bitwise_xor(_rows(words[:n] ^ kinds[at: at + n] * _FACTORS[0], ORDERS)[of], moves, out=slots[ORDERS])
        paired = words ^ np.repeat(befores * _FACTORS[2], lengths)
        np.bitwise_xor(_rows(paired[:n], ORDERS + 1)[of], moves, out=slots[ORDERS + 1])
        last, word, before = wide[n:], words[n], befores[-1]
        yield slots


def predictions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For half bytes with these counts, 16 in each row: log odds of their four bits, packed in one number.

    They are the odds of what the bit is against what it is not. First with one
    occurrence left out, as when it is being predicted, then with all.
    """
    counts = counts.reshape(-1, 16).astype(np.float32)
    found = np.empty((2, len(counts), 16, 4), np.int8)
    for place in range(4):
        sides = counts.reshape(len(counts), 2 << place, -1).sum(2)
        others = sides.reshape(len(counts), -1, 2)[:, :, ::-1].reshape(sides.shape)
        for out, own in zip(found, (1, 0)):
            odds = np.log((np.maximum(sides - own, 0) + _LITTLE) / (others + _LITTLE))
            out[:, :, place] = np.repeat(np.rint(_SCALE * odds).clip(-127, 127), 8 >> place, 1)
    return tuple(f.view(np.uint32).reshape(-1) for f in found)


_GATES = (np.abs(np.arange(256, dtype=np.uint8).view(np.int8)) >> 4).astype(np.int8)
_CHANCES = (1 / (1 + np.exp(-np.linspace(-16, 16, ODDS)))).astype(np.float32)
_BENDS = (np.tanh((np.abs(np.linspace(-16, 16, ODDS)) + 1e-6) / 2) / (2 * np.abs(np.linspace(-16, 16, ODDS)) + 2e-6)).astype(np.float32)


@dataclass
class Mixer:
    """What the bits seen so far say about the weights of each gate, and how often each mix came true."""

    curvature: np.ndarray = field(default_factory=lambda: np.zeros((GATES, CONTEXTS, CONTEXTS)))
    pull: np.ndarray = field(default_factory=lambda: np.zeros((GATES, CONTEXTS)))
    came: np.ndarray = field(default_factory=lambda: np.zeros(ODDS))

    def __post_init__(self):
        self.settle()

    def settle(self) -> None:
        """Take the best weights; without evidence those to begin with."""
        found = np.linalg.solve(self.curvature + _PRIOR * np.eye(CONTEXTS), (self.pull + _PRIOR * _START)[..., None])[..., 0]
        self.weights = (found * (_STEPS / _SCALE)).astype(np.float32)

    def numbers(self) -> np.ndarray:
        """What was learned in one row, which adds up over tasks."""
        return np.concatenate([self.curvature.reshape(-1), self.pull.reshape(-1), self.came])

    @classmethod
    def of(cls, numbers: np.ndarray) -> Mixer:
        curvature, pull, came = np.split(numbers, np.cumsum([GATES * CONTEXTS * CONTEXTS, GATES * CONTEXTS]))
        return cls(curvature.reshape(GATES, CONTEXTS, CONTEXTS), pull.reshape(GATES, CONTEXTS), came)

    def mixed(self, table: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice], np.ndarray]:
        """Half bytes in the order of their gates: which they are, what the predictors say of each bit, where the bits of
        each gate are, and the mix on a grid of log odds."""
        found = table[slots]
        gate = _GATES[found[ORDERS].view(np.uint8)[::4]]
        order, ends = np.argsort(gate, kind="stable"), 4 * np.cumsum(np.bincount(gate, minlength=GATES))
        x = np.array([row[order] for row in found]).view(np.int8).astype(np.float32)
        parts, odds = [slice(start, end) for start, end in zip([0, *ends], ends)], np.empty(x.shape[1], np.float32)
        for weights, part in zip(self.weights, parts):
            np.dot(weights, x[:, part], out=odds[part])
        odds += np.float32(ODDS / 2)
        return order, x, parts, odds.clip(0, ODDS - 1, out=odds).astype(np.int64)

    def learn(self, table: np.ndarray, slots: np.ndarray) -> None:
        """Predict bits, then let what came true move the weights."""
        for total, own in zip((self.curvature, self.pull, self.came), self.evidence(table, slots)):
            total += own
        self.settle()

    def evidence(self, table: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What some bits say, as curvature, pull, and how often each mix came true."""
        _, x, parts, mix = self.mixed(table, slots)
        bent = np.empty((CONTEXTS + 1, len(mix)), np.float32)
        np.multiply(x, _BENDS[mix], out=bent[:-1])  # bends of parabolas that touch the loss from above
        bent[-1] = 0.5
        found = np.array([bent[:, p] @ x[:, p].T for p in parts], float) / _SCALE
        return found[:, :-1] / _SCALE, found[:, -1], np.bincount(mix, minlength=ODDS)

    def costs(self) -> np.ndarray:
        """log10 probability of a bit for each mix, corrected by how often it came true."""
        return np.log10((self.came + _PRIOR * _CHANCES) / (self.came + self.came[::-1] + _PRIOR)).astype(np.float32)

    def log10_probabilities(self, table: np.ndarray, slots: np.ndarray, costs: np.ndarray, together: int = 2) -> np.ndarray:
        """Of every two half bytes, or as many as are taken `together`."""
        order, _, _, mix = self.mixed(table, slots)
        found = np.empty(len(order), np.float32)
        found[order] = costs[mix].reshape(-1, 4) @ np.ones(4, np.float32)
        return found.reshape(-1, together).sum(1) if together > 1 else found
