"""Quality scores of documents, learned from labelled ones.

Words get vectors by random indexing: each word of the vocabulary has a sparse
random index vector, and its word vector is the sum of the index vectors of the
words around it in the training texts. A word outside the vocabulary is taken
by its shape (`Word,` is `Aa,`), which has a vector of its own; so has a word
that repeats the one before it. A document is the mean of its words' vectors. A network of two layers turns that into the
chance that the document is good, calibrated by one temperature on documents
that the weights were not fitted to.

The model is fitted on a bounded sample of labelled documents and then sent to
every task; scoring reads each whole text once and shuffles nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read_table

SAMPLE_PER_CLASS = 2000  # labelled documents of each class that are fitted
DIMENSIONS = 48
MIN_COUNT = 20  # of a word in the sample, to have a vector of its own
WINDOW = 2
HIDDEN = 24
EPOCHS = 300
ACCEPTED = 0.3
FEW_WORDS = 10  # added to a document's length, so that few words make a weak case
AGAIN = 1  # number of a word that repeats the one before
LONG = 64  # characters; longer runs without a space are read in pieces
PIECE = 8
_WORDS_KEPT = 200_000
_WORDS_AT_ONCE = 1 << 18

_SHAPES = [(re.compile(p), to) for p, to in (
    (r"[0-9]+", "9"), (r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a"),
    (r"(.)\1{3,}", r"\1\1\1"))]


def word_shape(word: str) -> str:
    """A word with its letters and digits reduced to their kind."""
    for pattern, to in _SHAPES:
        word = pattern.sub(to, word)
    return word[:8]


def words_of(text: str) -> list[str]:
    """Words between spaces. A long run, such as a text in Chinese, counts as words of a few characters each."""
    words = text.split()
    if max(map(len, words), default=0) > LONG:
        words = [p for w in words for p in ([w] if len(w) <= LONG else (w[i: i + PIECE] for i in range(0, len(w), PIECE)))]
    return words


class _Numbers(dict):
    """Words to the numbers of their vectors; words met before are found fast."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__(vocabulary)
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        self[word] = number = self.vocabulary.get("\n" + word_shape(word), 0)
        return number

    def of(self, text: str) -> np.ndarray:
        if len(self) > _WORDS_KEPT:
            self.clear()
            self.update(self.vocabulary)
        words = words_of(text)
        numbers = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        numbers[1:][np.fromiter(map(eq, words, words[1:]), bool, max(len(words) - 1, 0))] = AGAIN
        return numbers


@dataclass
class QualityModel:
    """Vocabulary (shapes start with a line break; 0 is for all else, AGAIN for repeats), vectors and network."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def pooled(self, texts) -> np.ndarray:
        numbers, out = _Numbers(self.vocabulary), np.zeros((len(texts), self.vectors.shape[1]))
        for i, text in enumerate(texts):
            own = numbers.of(text or "")
            for at in range(0, len(own), _WORDS_AT_ONCE):
                out[i] += self.vectors[own[at: at + _WORDS_AT_ONCE]].sum(0)
            out[i] /= len(own) + FEW_WORDS
        return out

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward((pooled - self.centre) / self.spread, self.hidden, self.output)[1] / self.temperature)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _ones(x):
    return np.hstack([x, np.ones((len(x), 1))])


def _forward(x, hidden, output):
    active = np.tanh(_ones(x) @ hidden)
    return active, _ones(active) @ output


def _index_words(texts) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary of the texts and their word vectors."""
    counts: dict[str, int] = {}
    for text in texts:
        for word in words_of(text):
            counts[word] = counts.get(word, 0) + 1
    known, shapes = [w for w, n in counts.items() if n >= MIN_COUNT], {}
    for word, n in counts.items():
        shapes[word_shape(word)] = shapes.get(word_shape(word), 0) + n
    known += ["\n" + s for s, n in shapes.items() if n >= MIN_COUNT]
    vocabulary = {w: i for i, w in enumerate(sorted(known), AGAIN + 1)}
    rng = np.random.default_rng(0)
    index = rng.choice([-1.0, 0, 0, 0, 0, 0, 0, 1.0], (len(vocabulary) + AGAIN + 1, DIMENSIONS)).astype(np.float32)
    numbers, gap = _Numbers(vocabulary), np.zeros(WINDOW, np.int32)
    words = np.concatenate([gap, *(part for text in texts for part in (numbers.of(text), gap))])
    count = np.maximum(np.bincount(words, minlength=len(index)), 1)
    vectors = np.zeros_like(index)
    for d in range(DIMENSIONS):
        own = index[words, d] * (words > 0)
        around = np.zeros_like(own)
        for k in range(1, WINDOW + 1):
            around[k:] += own[:-k]
            around[:-k] += own[k:]
        vectors[:, d] = index[:, d] + np.bincount(words, weights=around, minlength=len(index)) / count
    vectors[0] = 0
    return vocabulary, vectors


def fit_quality(texts: list[str | None], labels: list[int], share_good: float) -> QualityModel:
    """A model from labelled texts, where share_good of all labelled documents are good."""
    texts, y = [t or "" for t in texts], np.array(labels, float)
    vocabulary, vectors = _index_words(texts)
    none = np.zeros(DIMENSIONS)
    model = QualityModel(vocabulary, vectors, none, none + 1, np.zeros((DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    if not len(y):
        return model
    pooled = model.pooled(texts)
    model.centre, model.spread = pooled.mean(0), pooled.std(0) + 1e-6
    x = (pooled - model.centre) / model.spread
    weight = np.where(y == 1, share_good / max(y.mean(), 1e-9), (1 - share_good) / max(1 - y.mean(), 1e-9))
    rng = np.random.default_rng(1)
    calibration = rng.random(len(y)) < 0.2
    fit = ~calibration if (~calibration).any() else calibration
    weights = [rng.standard_normal((DIMENSIONS + 1, HIDDEN)) / DIMENSIONS ** 0.5, np.zeros(HIDDEN + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, EPOCHS + 1):
        active, logit = _forward(x[fit], *weights)
        wrong = (_sigmoid(logit) - y[fit]) * weight[fit] / fit.sum()
        back = wrong[:, None] * weights[1][:-1] * (1 - active ** 2)
        for w, m, g in zip(weights, moments, (_ones(x[fit]).T @ back, _ones(active).T @ wrong)):
            g = g + 1e-4 * w
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            w -= 0.02 * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    model.hidden, model.output = weights
    if calibration.any():
        logit, y, weight = _forward(x[calibration], *weights)[1], y[calibration], weight[calibration]

        def loss(t):
            p = np.clip(_sigmoid(logit / t), 1e-9, 1 - 1e-9)
            return -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum()

        model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from fitting, for a fifth of all."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most per_class documents of each class, chosen by a hash of doc_id."""
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), "quality")
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = None
    for quality in (0, 1):
        own = usable.where(F.col("quality") == quality).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = own if chosen is None else chosen.union(own)
    # At most 2 * per_class rows of two numbers, so they go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).orderBy("doc_id").select(
        "text", "quality").toArrow()
    return fit_quality(rows.column("text").to_pylist(), rows.column("quality").to_pylist(),
                       counts.get(1, 0) / max(sum(counts.values()), 1))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The chance that a document with such a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(model.pooled(texts.to_pylist())), pa.float64())

    return score(text.cast("string"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the chance that a document is good, from its text alone.

    A null text counts as empty and has the score of a document without words;
    an empty table gives an empty result; other columns are ignored.
    """

    return docs.select(F.col("doc_id").cast("long"), quality_score(model, F.col("text")).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was kept from fitting."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
