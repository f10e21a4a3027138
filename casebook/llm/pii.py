"""Personal data in documents: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment card numbers and
phone numbers in their usual forms. A linear-chain conditional random field
over the shapes of words adds those that are written otherwise or run into
their neighbours: (555) 010-4477, jo [at] example [dot] com, or a phone number
and a card number with only a space between. It is fitted to a small table of
labelled lines and decoded by Viterbi for many stretches of text at once.

Only stretches near a digit, an @ or the words at and dot are decoded, as personal
data of these kinds has one; a span that the field proposes must also have the digits, check
sum or parts of its kind.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.pii_examples import EXAMPLES
from casebook.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Outside, and the first and further words of each kind.
TAGS = ["-"] + [p + k for k in KINDS for p in ("first ", "more ")]
REACH = 48  # characters around such a sign that are decoded with it
STRETCH = 2048  # characters that are decoded together at most
OVERLAP = 512  # characters that two parts of a longer stretch share, more than twice the longest span
EPOCHS = 120

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_REVERSED = re.compile(r"[A-Za-z0-9._%+-]+")
# Numbers with single separators between digits hold every IP and card match.
_NUMBER = re.compile(r"[0-9](?:[\x20.-]?[0-9])*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A digit, an @, or the word at or dot; the set in front lets the search skip other characters.
_SIGN = re.compile(r"[0-9@AaDd](?:(?<=[0-9@])|(?<=\b[Aa])[Tt]\b|(?<=\b[Dd])[Oo][Tt]\b)")
_WORD = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    return 13 <= len(d := _digits(text)) <= 19 and luhn(d)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all matches of the fixed patterns, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        local = _LOCAL_REVERSED.match(text[end:at][::-1])
        if local and (m := _DOMAIN.match(text, at)):
            found.append(("email", at - local.end(), m.end()))
            end = m.end()
        else:
            end = at + 1
        at = text.find("@", end)
    cards = []
    for number in _NUMBER.finditer(text):
        own = number[0]
        if own.count(".") >= 3:
            found += [("ip", number.start() + m.start(), number.start() + m.end()) for m in _IP.finditer(own) if _is_ip(m[0])]
        if len(own) >= 13:
            cards += [("card", number.start() + m.start(), number.start() + m.end())
                      for m in _CARD.finditer(own) if _is_card(m[0])]
    phones = [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found + cards + phones


def _shape(word: str, known: frozenset[str]) -> str:
    if word[0].isdigit():
        return "9" * len(word) if len(word) < 13 else "card" if len(word) < 20 else "long"
    if word[0].isspace():
        return "_" if "\n" not in word else "/"
    if word.lower() in known:
        return word.lower()
    return word if not word[0].isalpha() else "A" if word.isupper() else "a"


def _features(words: list[str], known: frozenset[str]) -> list[list[str]]:
    """Of each word: shapes around it, and pairs and triples of them."""
    s = ["<"] * 4 + [_shape(w, known) for w in words] + [">"] * 4
    return [[f"{k}{s[i + k]}" for k in range(-4, 5)] + [f"b{s[i - 1]}|{s[i]}", f"c{s[i]}|{s[i + 1]}",
             f"d{s[i - 2]}|{s[i - 1]}|{s[i]}", f"e{s[i]}|{s[i + 1]}|{s[i + 2]}"] for i in range(4, len(s) - 4)]


class RandomField:
    """Weights of features and of pairs of tags, and the words that count as their own shape."""

    def __init__(self, known: frozenset[str], numbers: dict[str, int], weights: np.ndarray, pairs: np.ndarray):
        self.known, self.numbers, self.weights, self.pairs = known, numbers, weights, pairs

    def potentials(self, lines: list[list[str]]) -> np.ndarray:
        """Lines x words x tags; the last row of weights is zero and stands for unknown features and for padding."""
        out = np.zeros((len(lines), max(map(len, lines)), len(TAGS)))
        for i, words in enumerate(lines):
            numbers = [[self.numbers.get(f, -1) for f in fs] for fs in _features(words, self.known)]
            out[i, : len(words)] = self.weights[np.array(numbers)].sum(1)
        return out

    def decode(self, lines: list[list[str]]) -> list[list[int]]:
        """The best tags of each line, by Viterbi over all lines at once."""
        scores = self.potentials(lines)
        best, back = scores[:, 0], []
        lengths = np.array([len(w) for w in lines])
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.pairs
            step = through.argmax(1)
            inside = (t < lengths)[:, None]
            back.append(np.where(inside, step, np.arange(len(TAGS))))
            best = np.where(inside, through.max(1) + scores[:, t], best)
        path = [best.argmax(1)]
        for step in reversed(back):
            path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
        tags = np.array(path[::-1]).T
        return [t[:n].tolist() for t, n in zip(tags, lengths.tolist())]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def labelled(line: str) -> tuple[list[str], list[int]]:
    """Words and tags of a line in which personal data stands in braces, as {phone:555 0100}."""
    words, tags = [], []
    for part in re.split(r"(\{(?:" + "|".join(KINDS) + r"):[^}]*\})", line):
        kind, _, inner = part[1:-1].partition(":") if part.startswith("{") else ("", "", part)
        own = _WORD.findall(inner)
        first = TAGS.index("first " + kind) if kind else 0
        tags += [first] + [first + 1] * (len(own) - 1) if kind else [0] * len(own)
        words += own
    return words, tags


def fit_field(examples: list[str], epochs: int = EPOCHS) -> RandomField:
    """A field of the greatest likelihood, with a small penalty on weights."""
    lines, tags = zip(*map(labelled, examples))
    counts: dict[str, int] = {}
    for words in lines:
        for w in {w.lower() for w in words if w[0].isalpha()}:
            counts[w] = counts.get(w, 0) + 1
    known = frozenset(w for w, n in counts.items() if n >= 3)
    features = [_features(words, known) for words in lines]
    numbers = {f: i for i, f in enumerate(sorted({f for line in features for fs in line for f in fs}))}
    field = RandomField(known, numbers, np.zeros((len(numbers) + 1, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
    flat = np.array([[numbers[f] for f in fs] for line in features for fs in line])
    width, n = max(map(len, lines)), np.array([len(w) for w in lines])
    inside = np.arange(width) < n[:, None]
    truth = np.zeros((len(lines), width), int)
    truth[inside] = [t for line in tags for t in line]
    right, both = np.eye(len(TAGS))[truth] * inside[:, :, None], inside[:, 1:]
    right_pairs = np.einsum("ltx,lty->xy", right[:, :-1], right[:, 1:])
    moments = [np.zeros_like(field.weights), np.zeros_like(field.pairs)]
    for _ in range(epochs):
        scores = np.zeros((len(lines), width, len(TAGS)))
        scores[inside] = field.weights[flat].sum(1)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, width):
            ahead[:, t] = np.where(both[:, t - 1, None], _log_sum(ahead[:, t - 1, :, None] + field.pairs, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            behind[:, t] = np.where(both[:, t, None], _log_sum(field.pairs + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * inside[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + field.pairs + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        wrong = np.zeros_like(field.weights)
        for column in flat.T:
            np.add.at(wrong, column, (right - chance)[inside])
        for w, m, g in zip((field.weights, field.pairs), moments, (wrong, right_pairs - (pairs * both[:, :, None, None]).sum((0, 1)))):
            g -= 0.05 * w
            m += g * g
            w += 0.3 * g / np.sqrt(m + 1e-8)
    field.weights[-1] = 0
    return field


@cache
def default_field() -> RandomField:
    return fit_field(EXAMPLES)


def _parts(start: int, end: int):
    """A stretch in overlapping parts: start and end of each, and the borders between which its spans count."""
    border = start
    while end - start > STRETCH:
        yield start, start + STRETCH, border, start + STRETCH - OVERLAP // 2
        start += STRETCH - OVERLAP
        border = start + OVERLAP // 2
    yield start, end, border, end


def _stretches(text: str):
    """The parts of a text that are decoded, as _parts gives them."""
    start = end = None
    for m in _SIGN.finditer(text):
        at = m.start()
        if end is None or at - REACH > end:
            if end is not None:
                yield from _parts(start, end)
            start = max(at - REACH, 0)
        end = min(at + REACH, len(text))
    if end is not None:
        yield from _parts(start, end)


def _plausible(kind: str, text: str) -> bool:
    if kind == "card":
        return _is_card(text)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and _is_ip(".".join(parts))
    return bool(re.search(r"(?:@|\bat\b)\W*\w.*?(?:\.|\bdot\b)\W*\w", text, re.I | re.S))


def personal_spans(texts: list[str | None], field: RandomField) -> list[tuple[list, list]]:
    """The spans of the patterns, and those that the field adds, of each text."""
    out, lines, places = [], [], []
    for i, text in enumerate(texts):
        out.append((pattern_spans(text or ""), []))
        for start, end, low, high in _stretches(text or ""):
            lines.append(_WORD.findall(text, start, end))
            places.append((i, start, low, high))
    order = sorted(range(len(lines)), key=lambda k: len(lines[k]))
    found: list[list] = [[] for _ in lines]
    for at in range(0, len(order), 256):  # lines of about one length are decoded together
        some = order[at: at + 256]
        for k, tags in zip(some, field.decode([lines[k] for k in some])):
            i, place, low, high = places[k]
            begin, kind = None, None
            for word, tag in [*zip(lines[k], tags), ("", 0)]:
                if begin is not None and (tag == 0 or TAGS[tag] != "more " + kind):
                    if begin < high and place > low and _plausible(kind, texts[i][begin:place]):
                        found[k].append((kind, begin, place))
                    begin = None
                if begin is None and TAGS[tag].startswith("first "):
                    begin, kind = place, TAGS[tag][6:]
                place += len(word)
    for (i, *_), spans in zip(places, found):
        base, added = out[i]
        for kind, begin, end in spans:  # one that lies across a border is found on both sides of it
            if not (added and begin < added[-1][2]) and not any(s < end and begin < e for _, s, e in base):
                added.append((kind, begin, end))
    return out


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of personal data replaced by its kind, as [EMAIL]."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, field: RandomField | None = None) -> DataFrame:
    """Personal data of each document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_spans (those of the
    fixed patterns), spans (all) and redacted, the text with the data replaced.
    Spans read kind:start:end in characters, joined by commas. A null text
    counts as empty; an empty table gives an empty result; other columns are
    ignored.
    """
    field = field or default_field()

    def of(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = personal_spans(texts, field)
            spans = [base + added for base, added in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *(pa.array([sum(s[0] == k for s in own) for own in spans], pa.int64()) for k in KINDS),
                pa.array([_joined(base) for base, _ in found], pa.string()), pa.array(map(_joined, spans), pa.string()),
                pa.array([redact(t or "", own) for t, own in zip(texts, spans)], pa.string()),
            ], ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans", "redacted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string, redacted string")


def without_personal_data(text: Column, field: RandomField | None = None) -> Column:
    """A text with its personal data replaced by kind; empty for a null text."""
    field = field or default_field()

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return pa.array([redact(t or "", base + added) for t, (base, added) in zip(texts, personal_spans(texts, field))], pa.string())

    return redacted(text.cast("string"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.regexp_count("base_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
