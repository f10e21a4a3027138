"""Packing of tokenised documents into training sequences of one length.

Documents are tokenised and end with a separator. One longer than a sequence
is cut into whole sequences, its first piece taking what is left over; all
others stay whole. Pieces go into sequences by online best fit in bounded
space: each piece goes to the open sequence with the least free space that
takes it, found in a bitset with a bit for each amount of free space, and when
too many sequences are open, the fullest closes.

Every task packs the documents it reads, so nothing is shuffled. It does so in
portions of a few million tokens with the long pieces first, which leaves short
ones to fill the gaps. A task leaves some last sequences part full; with
partitions of 10 million tokens that is well under one in a hundred.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read_table

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
OPEN_SEQUENCES = 4096
PORTION_TOKENS = 4 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # one token each, also where a text has them
# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ranks, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, in which special tokens count as such."""
    return encoding.encode(text, allowed_special="all")


class BestFit:
    """Open sequences by free space."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.spaces = 0  # bit s is set if an open sequence has s tokens free
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.started
            self.started += 1
        if space > size:
            self.by_space[space - size].append(sequence)
            self.spaces |= 1 << space - size
            self.open += 1
            if self.open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.length - space


def pieces(n: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of a document of n tokens."""
    start, size = 0, n % length or min(n, length)
    while start < n:
        yield start, size
        start, size = start + size, length


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH,
                   most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids (its tokens as little-endian unsigned 32-bit numbers),
    sequence_id and offset. A null or empty text is a lone separator; an empty
    table gives an empty result; rows that share a doc_id are packed each; other
    columns are ignored.
    """

    def placed(rows, first_id, fit):
        rows.sort(key=lambda r: -len(r[3]))
        at = [fit.place(len(r[3]) // 4) for r in rows]
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
            pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) // 4 for r in rows], pa.int64()),
            pa.array([r[3] for r in rows], pa.binary()), pa.array([first_id + s for s, _ in at], pa.int64()),
            pa.array([o for _, o in at], pa.int64()),
        ], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    def of(batches):
        encoding, fit, rows, tokens = load_vocabulary(vocabulary), BestFit(length, most_open), [], 0
        first_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*token_ids(encoding, text or ""), SEPARATOR], "<u4")
                for k, (start, size) in enumerate(pieces(len(ids), length)):
                    rows.append((doc_id, k, start, ids[start: start + size].tobytes()))
                tokens += len(ids)
                if tokens >= PORTION_TOKENS:
                    yield placed(rows, first_id, fit)
                    rows, tokens = [], 0
        if rows:
            yield placed(rows, first_id, fit)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
