"""Which tokens of one tokenizer correspond to which of another, over a corpus.

Both tokenizers split the same bytes. Where tokens of both end at the same byte,
the text is cut into groups, and the two tokens that end there are linked. Most
groups hold one token of each side, which then stand for the same bytes; the
second id follows from the first by a table made once from the vocabularies.
Such groups are only counted, in a vector as long as the first vocabulary. The
links of the other groups are few and are summed as pairs in a shuffle.

Linked tokens end in the same bytes, so one is a suffix of the other. That
bounds the number of different pairs by the bytes of all tokens of both
vocabularies, however large the corpus is, and every task can be given the counts.
"""

from __future__ import annotations

import os
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.packing import SPECIAL_TOKENS, load_vocabulary
from casebook.llm.piece_codec import MODEL, SPACE
from casebook.llm.tables import StageTables, read_table

_COMMA, _SEMICOLON, _BAR = b",;|"
_PORTION = 512  # documents in one record batch


def _lengths(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


class TokenAligner:
    """Two tokenizers and what their ids have in common.

    By default the files are those in TOKENIZER_DIR. Strings of special tokens in a text are plain text.
    """

    def __init__(self, ranks_file: str | None = None, model_file: str | None = None):
        self.first: tiktoken.Encoding = load_vocabulary(ranks_file)
        self.second = sentencepiece.SentencePieceProcessor(
            model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        special = SPECIAL_TOKENS.values()
        self.first_bytes = [b"" if i in special else self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_lengths, self.second_lengths = _lengths(self.first_bytes), _lengths(self.second_bytes)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) else piece.replace(SPACE, " ").encode()

    @cached_property
    def same(self) -> np.ndarray:
        """For each first id the second id of the same bytes, -1 if there is none."""
        by_bytes = {}
        for i, token in enumerate(self.second_bytes):
            if token and (token not in by_bytes or self.second.is_byte(by_bytes[token])):
                by_bytes[token] = i
        return np.array([by_bytes.get(t, -1) if t else -1 for t in self.first_bytes], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides; None for no text, or if either side's bytes are not those of the text."""
        if not text:
            return None
        raw = (" " + text).encode("utf-8", "surrogatepass")
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
        if b"".join(map(self.second_bytes.__getitem__, b)) != raw or b"".join(map(self.first_bytes.__getitem__, a)) != raw:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a and in b of the last tokens of each group."""
        end_a, end_b = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        place = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[place] == end_a)
        return last_a, place[last_a]


def _digits(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """Ids in decimal, each followed by its byte of `ends`."""
    powers = 10 ** np.arange(len(str(int(ids.max()))) - 1, -1, -1)
    out = np.empty((len(ids), len(powers) + 1), np.uint8)
    out[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    out[:, -1] = ends
    shown = np.ones(out.shape, bool)
    shown[:, :-2] = ids[:, None] >= powers[:-1]
    return out[shown].tobytes()


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """The groups as text: `a1,a2|b1;a3|b2,b3`."""
    ends_a, ends_b = np.full(len(a), _COMMA, np.uint8), np.full(len(b), _COMMA, np.uint8)
    ends_a[last_a], ends_b[last_b] = _BAR, _SEMICOLON
    group = np.concatenate([2 * np.searchsorted(last_a, np.arange(len(a))), 2 * np.searchsorted(last_b, np.arange(len(b))) + 1])
    order = np.argsort(group, kind="stable")
    return _digits(np.concatenate([a, b])[order], np.concatenate([ends_a, ends_b])[order])[:-1]


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, same array<int>, same_times array<int>, other array<long>"


def align_documents(docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None,
                    digest: bool = False) -> DataFrame:
    """How the tokens of both tokenizers meet in each document.

    Returns doc_id, n_a and n_b (tokens), n_groups, groups (as text, or its
    SHA-256 if `digest`), and the links: same (first ids that met a token of the
    same bytes) with same_times, and other (first id * 2^32 + second id, repeats
    included). A text that is null or empty, or that a tokenizer changes, has
    neither tokens nor groups. Rows that share a doc_id are aligned each; an
    empty table gives an empty result; other columns are ignored.
    """
    def of(batches):
        aligner = TokenAligner(ranks_file, model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _PORTION):
                part, rows = batch.slice(at, _PORTION), []
                for text in part.column(1).to_pylist():
                    ids = aligner.encode(text)
                    if ids is None:
                        rows.append((0, 0, 0, "", [], [], []))
                        continue
                    last_a, last_b = aligner.ends(*ids)
                    a, b = ids[0][last_a], ids[1][last_b]
                    plain = (aligner.same[a] == b) & (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
                    groups = write_groups(*ids, last_a, last_b)
                    same, times = np.unique(a[plain], return_counts=True)
                    rows.append((len(ids[0]), len(ids[1]), len(a), sha256(groups).hexdigest() if digest else groups.decode(),
                                 same.astype(np.int32), times.astype(np.int32), a[~plain] << 32 | b[~plain]))
                types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, zip(*rows), types)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "same", "same_times", "other"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, _ALIGNED)


def count_links(aligned: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How often each pair of ids is linked in all documents: pair (as in `other`) and links."""

    def of(batches):
        same = TokenAligner(ranks_file, model_file).same
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            ids, times, other = (c.flatten().to_numpy() for c in batch.columns)
            total += np.bincount(ids, times, len(same)).astype(np.int64)
            if len(other):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(other, return_counts=True)], ["pair", "links"])
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met << 32 | same[met]), pa.array(total[met])], ["pair", "links"])

    counted = aligned.select("same", "same_times", "other").mapInArrow(of, "pair long, links long")
    return counted.groupBy("pair").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """The documents with n_links, n_best and count_sum.

    n_best is how many links have the pair that is the most frequent one of its
    second id, ties included; count_sum adds up the counts of all links' pairs.
    """
    found = counts.orderBy("pair").toArrow()  # as many rows at most as the vocabularies have bytes
    pairs, links = (found.column(c).to_numpy() for c in ("pair", "links"))
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, links)
    best = links == most[second]
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, links, best))

    def of(batches):
        (pairs, links, best), same = shared.value, TokenAligner(ranks_file, model_file).same
        for batch in batches:
            sums = []
            for ids, times, other in zip(*(batch.column(c) for c in ("same", "same_times", "other"))):
                ids, times, other = (x.values.to_numpy() for x in (ids, times, other))
                place = np.searchsorted(pairs, np.concatenate([ids.astype(np.int64) << 32 | same[ids], other]))
                times = np.concatenate([times, np.ones(len(other), np.int64)])
                sums.append((times.sum(), times[best[place]].sum(), times @ links[place]) if len(place) else (0, 0, 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "n_a", "n_b", "n_groups", "groups"]).columns, *(pa.array(map(int, s), pa.int64()) for s in zip(*sums))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(of, "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of two public tokenizers correspond in each document."""
    aligned = StageTables(spark, "token-links").keep(align_documents(read_table(spark, tables_dir, "documents"), digest=True))
    return rate_links(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
