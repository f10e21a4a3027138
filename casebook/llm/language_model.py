"""How likely each document is under a language model of the corpus.

The model codes a text bit by bit in reading order, each bit given the bytes and
words before it (see `text_coder`), and learns from all documents that it may
learn from:

1. Texts are told apart by the bytes they use: on which side of the average they
   lie along the main directions of their byte shares. That separates languages and
   kinds of text. Frequent bytes get short codes.
2. A pass over the texts counts what followed in each context. Contexts are hashed
   into tables of a fixed size, and the tables of all tasks are added up.
3. A second pass learns the mixing weights; each bit is predicted as if its own
   occurrence had not been counted.
4. A third pass gives each text its probability. It also numbers the words of the
   documents, in blocks, and counts them; the words' counts in the corpus go back to
   the blocks they came from.

Texts are never shuffled. The words' counts grow with the corpus and are never in one
place.

`word_likelihoods` rates the corpus's words by themselves, by their spelling and counts
(see `word_coder`). Words are sorted; chunks of sorted words hold all beginnings of
their words but for the few at their edges. Two passes over the chunks count the
contexts and fit the mixing weights; a third gives each word its probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm import text_coder
from casebook.llm.tables import StageTables, read_table
from casebook.llm.word_coder import BITS, ORDERS, PREFIX, SLOTS_LOG, Evidence, Mixer, Words, context_counts

DIRECTIONS = 3  # main directions of byte shares, so twice to the power of it kinds of text
BLOCK_TOKENS = 4 << 20
TEXT_BYTES = 1 << 18  # of texts that are coded together
PART = 1 << 12  # places of the context tables that are added up together
CHUNK_WORDS = 1 << 16
CHUNK_BYTES = 8 << 20


def _plain_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower changes A-Z only


_TO_SPACES = bytes(32 if bytes([i]).isspace() else i for i in range(256))


def _single_spaced(raw: bytes) -> bytes:
    """Words with one space between them; much faster than to split a text that has few longer gaps."""
    raw = raw.translate(_TO_SPACES).strip(b" ")
    return b" ".join(raw.split()) if b"  " in raw else raw


def _byte_shares(raw: bytes) -> np.ndarray:
    return np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(len(raw), 1))


def _sums(rows: DataFrame, size: int, add) -> np.ndarray:
    """Vectors of one size that `add(batches)` returns in each task, added up."""

    def of(batches):
        total = add(batches)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.float64())], ["i", "v"])

    found = rows.mapInArrow(of, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros(size)
    total[found.column("i").to_numpy()] = found.column("v").to_numpy()
    return total


class TextKinds:
    """Kinds of text by the side of the average on which a text's byte shares lie, and a code for their bytes."""

    def __init__(self, moments: np.ndarray):
        """`moments` adds up the products of all pairs of a one and the 256 shares of each text."""
        moments = moments.reshape(257, 257) / max(moments[0], 1)
        self.mean = moments[0, 1:]
        self.code = text_coder.ByteCode(self.mean)
        axes = np.linalg.eigh(moments[1:, 1:] - np.outer(self.mean, self.mean))[1][:, : -DIRECTIONS - 1: -1]
        self.axes = axes * np.where(axes.sum(0) < 0, -1, 1)

    @classmethod
    def fit(cls, docs: DataFrame) -> TextKinds:
        def add(batches):
            total = np.zeros((257, 257))
            for batch in batches:
                shares = np.ones((len(batch), 257))
                for row, text in zip(shares, batch.column(0).to_pylist()):
                    row[1:] = _byte_shares(_plain_bytes(text))
                total += shares.T @ shares
            return total.reshape(-1)

        return cls(_sums(docs.select("text"), 257 * 257, add))

    def of(self, raw: bytes) -> int:
        return int(((_byte_shares(raw) - self.mean) @ self.axes > 1e-9) @ (1 << np.arange(DIRECTIONS)))


class _Numbers(dict):
    """Numbers of words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _pack(ids: np.ndarray) -> bytes:
    """Numbers with their low bytes first and their high ones, mostly zeros, last, where they take little room."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


@dataclass
class _Texts:
    """Documents that are coded together."""

    doc_ids: list = field(default_factory=list)
    learned: list = field(default_factory=list)
    kinds: list = field(default_factory=list)
    coded: list = field(default_factory=list)

    @classmethod
    def read(cls, batches, kinds: TextKinds) -> Iterator[_Texts]:
        """Texts from batches of doc_id, text and learned."""
        texts, size = cls(), 0
        for batch in batches:
            for doc_id, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                raw = _plain_bytes(text)
                texts.doc_ids.append(doc_id)
                texts.learned.append(learned)
                texts.kinds.append(kinds.of(raw))
                texts.coded.append(text_coder.coded_bytes([_single_spaced(raw)]))
                size += len(raw)
                if size >= TEXT_BYTES:
                    yield texts
                    texts, size = cls(), 0
        if texts.doc_ids:
            yield texts

    def sizes(self) -> np.ndarray:
        """Bytes of each text without what it has before it."""
        return np.array([len(c) for c in self.coded]) - len(text_coder.LEAD)

    def half_bytes(self, code: text_coder.ByteCode) -> np.ndarray:
        """Half bytes that code each text."""
        sizes = self.sizes() + len(text_coder.LEAD)
        every = np.add.reduceat(code.sizes[np.frombuffer(b"".join(self.coded), np.uint8)], np.cumsum(sizes) - sizes)
        return every - code.sizes[np.frombuffer(text_coder.LEAD, np.uint8)].sum()

    def slots(self, code: text_coder.ByteCode) -> Iterator[np.ndarray]:
        sizes = self.sizes() + len(text_coder.LEAD)
        own = np.ones(sizes.sum(), bool)
        for i in range(len(text_coder.LEAD)):
            own[np.cumsum(sizes) - sizes + i] = False
        kinds = np.repeat(np.array(self.kinds, np.uint64), sizes)
        return text_coder.context_slots(np.frombuffer(b"".join(self.coded), np.uint8), own, kinds, code)


def _packed_table(table: np.ndarray) -> bytes:
    """A table of predictions, small enough to keep a copy on every machine's disk."""
    return pa.compress(table.tobytes(), codec="zstd", asbytes=True)


def _unpacked_table(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * text_coder.SLOTS, codec="zstd"), np.uint32)


def _context_tables(docs: DataFrame, kinds: TextKinds) -> tuple[np.ndarray, np.ndarray]:
    """Predictions for all contexts, of a fixed size: with one occurrence left out, and with all."""

    def counted(batches):
        counts = np.zeros(text_coder.SLOTS, np.uint32)
        for texts in _Texts.read(batches, kinds):
            for slots in texts.slots(kinds.code):
                np.add.at(counts, slots.reshape(-1), np.uint32(1))
        parts = counts.reshape(-1, PART)
        for at in np.array_split(np.flatnonzero(parts.any(1)), 16):
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array([_pack(parts[i]) for i in at], pa.binary())], ["part", "counts"])

    def added(found: pa.Table) -> pa.Table:
        counts = np.zeros(PART, np.int64)
        for packed in found.column("counts"):
            counts += _unpack(packed.as_buffer())
        others, every = text_coder.predictions(counts)
        return pa.table({"part": found.column("part")[:1], "others": pa.array([others.tobytes()], pa.binary()), "every": pa.array([every.tobytes()], pa.binary())})

    found = docs.mapInArrow(counted, "part int, counts binary").groupBy("part").applyInArrow(
        added, "part int, others binary, every binary").toArrow()
    tables = np.zeros((2, text_coder.SLOTS // PART, PART), np.uint32)
    for table, column in zip(tables, ("others", "every")):
        for part, packed in zip(found.column("part").to_pylist(), found.column(column)):
            table[part] = np.frombuffer(packed.as_buffer(), np.uint32)
    return tables[0].reshape(-1), tables[1].reshape(-1)


def _text_scorer(docs: DataFrame, kinds: TextKinds) -> Callable[[], Callable[[_Texts], np.ndarray]]:
    """A model of the documents: called once in a task, it returns what gives texts their log10 probabilities."""
    context = docs.sparkSession.sparkContext
    others, every = (context.broadcast(_packed_table(t)) for t in _context_tables(docs, kinds))

    def learned(batches):
        mixer, table = text_coder.Mixer(), _unpacked_table(others.value)
        for texts in _Texts.read(batches, kinds):
            for slots in texts.slots(kinds.code):
                mixer.learn(table, slots)
        return mixer.numbers()

    mixer = text_coder.Mixer.of(_sums(docs, len(text_coder.Mixer().numbers()), learned))
    others.destroy()
    costs = mixer.costs()

    def scorer() -> Callable[[_Texts], np.ndarray]:
        table = _unpacked_table(every.value)

        def score(texts: _Texts) -> np.ndarray:
            sizes = texts.half_bytes(kinds.code)
            found = np.concatenate([mixer.log10_probabilities(table, slots, costs, 1) for slots in texts.slots(kinds.code)])
            return np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=float)

        return score

    return scorer


_BLOCKS = "block long, doc_id long, learned boolean, n_bytes long, score double, ids binary, number int, word binary, count long"


def _blocks(docs: DataFrame, kinds: TextKinds, scorer: Callable[[], Callable[[_Texts], np.ndarray]]) -> DataFrame:
    """Documents as scores and numbers of words, and the words of each block with their counts in documents to learn from."""
    columns = [c.split()[0] for c in _BLOCKS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.binary(), pa.int32(), pa.binary(), pa.int64()]

    def batch_of(n, **given):
        return pa.RecordBatch.from_arrays(
            [pa.array(given[c], t) if c in given else pa.nulls(n, t) for c, t in zip(columns, types)], columns)

    def written(block, numbers, rows):
        words, counts = list(numbers), np.zeros(len(numbers), np.int64)
        for at in range(0, len(rows), 1024):
            doc_id, learned, n_bytes, scores, ids = zip(*rows[at: at + 1024])
            yield batch_of(len(ids), block=[block] * len(ids), doc_id=doc_id, learned=learned, n_bytes=n_bytes, score=scores, ids=[_pack(i) for i in ids])
        for _, learned, _, _, ids in rows:
            if learned:
                np.add.at(counts, ids, 1)
        for at in range(0, len(words), CHUNK_WORDS):
            own = words[at: at + CHUNK_WORDS]
            yield batch_of(len(own), block=[block] * len(own), number=np.arange(at, at + len(own), dtype=np.int32),
                           word=own, count=counts[at: at + len(own)])

    def of(batches):
        block, numbers, rows, tokens, score = TaskContext.get().partitionId() << 32, _Numbers(), [], 0, scorer()
        for texts in _Texts.read(batches, kinds):
            for doc_id, learned, n_bytes, scored, coded in zip(texts.doc_ids, texts.learned, texts.sizes(), score(texts), texts.coded):
                words = [*coded.split(), b""]  # the last is the end
                ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                rows.append((doc_id, learned, n_bytes, scored, ids))
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield from written(block, numbers, rows)
                    block, numbers, rows, tokens = block + 1, _Numbers(), [], 0
        if rows:
            yield from written(block, numbers, rows)

    return docs.mapInArrow(of, _BLOCKS)


_CHUNKS = ("chunk long, first binary, last binary, like_first array<double>, like_last array<double>, "
           "words array<binary>, counts array<long>")


def _chunks(vocabulary: DataFrame) -> DataFrame:
    """Sorted words in chunks, with how many of them begin like the first and the last one."""

    def packed(chunk, words, counts):
        w = Words.of(words, counts)
        row = [chunk, words[0][: PREFIX + 1], words[-1][: PREFIX + 1], w.sharing(words[0]), w.sharing(words[-1]), words, counts]
        lists = [pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.float64())] * 2, pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, lists)], [c.split()[0] for c in _CHUNKS.split(", ")])

    def of(batches):
        chunk, held, size = TaskContext.get().partitionId() << 32, ([], []), 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[0])
                if len(held[0]) == CHUNK_WORDS or size > CHUNK_BYTES:
                    yield packed(chunk, *held)
                    chunk, held, size = chunk + 1, ([], []), 0
        if held[0]:
            yield packed(chunk, *held)

    ordered = vocabulary.select("word", "count").repartitionByRange("word").sortWithinPartitions("word")
    return ordered.mapInArrow(of, _CHUNKS)


def _alike(a: bytes, b: bytes) -> np.ndarray:
    """For each j whether two words share j bits."""
    return Words.of([a], [1]).sharing(b)


def chunk_edges(rows: list[dict]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each chunk how many earlier words begin like its first, and how many later ones like its last."""
    rows = sorted(rows, key=lambda r: r["chunk"])
    before, after = [np.zeros(BITS + 1)], [np.zeros(BITS + 1)]
    for earlier, row in zip(rows, rows[1:]):
        within = np.array(earlier["like_last"]) + before[-1] * _alike(earlier["first"], earlier["last"])
        before.append(within * _alike(earlier["last"], row["first"]))
    for later, row in zip(rows[::-1], rows[-2::-1]):
        within = np.array(later["like_first"]) + after[-1] * _alike(later["first"], later["last"])
        after.append(within * _alike(row["last"], later["first"]))
    return {r["chunk"]: edges for r, edges in zip(rows, zip(before, after[::-1]))}


def _word_scores(chunks: DataFrame) -> DataFrame:
    """word, count and score, its log10 probability."""
    spark = chunks.sparkSession
    edges = spark.sparkContext.broadcast(chunk_edges(  # a few kilobytes for each chunk of 65,536 words
        chunks.select("chunk", "first", "last", "like_first", "like_last").toArrow().to_pylist()))
    chunks = chunks.select("chunk", "words", "counts")

    def read(batches) -> Iterator[tuple[Words, list[bytes], np.ndarray]]:
        for batch in batches:
            for chunk, words, counts in zip(*batch.columns):
                words, counts = words.as_py(), counts.values.to_numpy()
                yield Words.of(words, counts, *edges.value[chunk.as_py()]), words, counts

    shape = (ORDERS, 2, 1 << SLOTS_LOG)

    def contexts(batches):
        total = np.zeros(shape, np.float32)
        for w, *_ in read(batches):
            context_counts(w, total)
        return total.reshape(-1)

    counted = spark.sparkContext.broadcast(_sums(chunks, int(np.prod(shape)), contexts).astype(np.float32).reshape(shape))

    def learned(batches):
        evidence = Evidence()
        mixer = Mixer(counted.value, evidence.weights())
        for w, *_ in read(batches):
            mixer.learn(w, evidence)
        return evidence.numbers()

    evidence = Evidence.of(_sums(chunks, len(Evidence().numbers()), learned))

    def scored(batches):
        mixer = Mixer(counted.value, evidence.weights(), evidence.corrected())
        for w, words, counts in read(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(counts), pa.array(mixer.log10_probabilities(w))], ["word", "count", "score"])

    return chunks.mapInArrow(scored, "word binary, count long, score double")


def word_likelihoods(words: DataFrame) -> DataFrame:
    """Log10 probabilities of words by themselves, from a DataFrame of word (binary, each once) and count.

    Returns word, count and score. Words that count zero are rated, too, by their spelling.
    """
    return _word_scores(StageTables(words.sparkSession, "word-model").keep(_chunks(words)))


_SCORED = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
           "bits_per_byte double")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of all documents under a model of those for which `learn` holds.

    Tokens are the text's words, with A-Z in lower case, and one end. Returns
    doc_id, learned, n_tokens, n_known (tokens that occur in the texts learned
    from), train_tokens (all of these), base_score (by single words' counts, with
    one added), score (the model's) and bits_per_byte. A null text is empty, so it
    has only its end. Rows that share a doc_id are scored each; without documents
    to learn from all words are new; an empty table gives an empty result; other
    columns are ignored.
    """
    stages = StageTables(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learned"))
    to_learn = docs.where("learned")
    kinds = TextKinds.fit(to_learn)
    blocks = stages.keep(_blocks(docs, kinds, _text_scorer(to_learn, kinds)))
    same = Window.partitionBy("word")  # one row for each block
    words = stages.keep(blocks.where("word is not null").select(
        F.col("block").alias("of_block"), "number", F.sum("count").over(same).alias("count"),
        (F.col("block") == F.min("block").over(same)).alias("first")))
    tokens, distinct = words.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    def of(texts: pa.Table, known: pa.Table) -> pa.Table:
        counts = known.column("count").to_numpy()[np.argsort(known.column("number").to_numpy())]
        base = np.log10((counts + 1) / (tokens + distinct + 1))
        rows = []
        for ids in texts.column("ids"):
            ids = _unpack(ids.as_buffer())
            rows.append((len(ids), int((counts[ids] > 0).sum()), base[ids].sum()))
        n_tokens, n_known, base_score = (np.array(c) for c in zip(*rows)) if rows else [np.zeros(0)] * 3
        return pa.table({
            "doc_id": texts.column("doc_id"), "learned": texts.column("learned"), "n_tokens": pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array(np.full(len(rows), tokens), pa.int64()),
            "base_score": base_score, "score": texts.column("score"),
            "bits_per_byte": -texts.column("score").to_numpy() * log2(10) / texts.column("n_bytes").to_numpy()})

    texts = blocks.where("ids is not null").select("block", "doc_id", "learned", "n_bytes", "score", "ids")
    return texts.groupBy("block").cogroup(words.select("of_block", "number", "count").groupBy("of_block")).applyInArrow(of, _SCORED)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
