"""SentencePiece encoding and decoding with unigram scores.

An Aho-Corasick automaton over the pieces reads a text once. At each place its
output links give all pieces that end there, longest first, and each relaxes
the best score of a split up to that place; the best split follows backwards.

Pieces never reach over the start of a word, so words are split one by one and
each different word of a task only once. Characters without a piece become the
bytes of their UTF-8 form, so any text can be decoded again.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
UNKNOWN_PENALTY = 10.0  # below the worst piece, for a character without one
_WORDS_KEPT = 200_000


class PieceCodec:
    """Pieces, scores and bytes of a model file, by default the one in TOKENIZER_DIR."""

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        self.texts: list[str] = []
        self.bytes: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        self.unknown, self.characters, scores, inner = model.unk_id(), set(), [], False
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece[3:5], 16)
                self.bytes[byte] = i
                self.texts.append(chr(byte if byte < 128 else 0xDC00 + byte))  # as surrogateescape writes them
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append("" if model.is_control(i) else " ⁇ ")
            else:
                self.texts.append(piece.replace(SPACE, " "))
                scores.append(model.get_score(i))
                inner |= SPACE in piece.lstrip(SPACE)
                self.automaton.add_word(piece, (len(piece), scores[-1], i))
                if len(piece) == 1:
                    self.characters.add(piece)
        self.automaton.make_automaton()
        self.worst = min(scores) - UNKNOWN_PENALTY
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if not inner else ".+", re.S)
        self.known: dict[str, list[int]] = {}

    def split(self, word: str) -> list[int]:
        """Ids of the split of a word with the best sum of scores."""
        n = len(word)
        if self.characters.issuperset(word):
            return self._split_known(word, n)
        best, back = [0.0] + [float("-inf")] * n, [(0, -1)] * (n + 1)
        unknown = [i for i, c in enumerate(word) if c not in self.characters]
        at = 0
        for last, (size, score, piece) in self.automaton.iter(word):
            while at < len(unknown) and unknown[at] < last:  # places before this one are settled
                self._relax_unknown(unknown[at], best, back)
                at += 1
            score += best[last + 1 - size]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, (size, piece)
        for place in unknown[at:]:
            self._relax_unknown(place, best, back)
        ids, end = [], n
        while end:
            size, piece = back[end]
            if piece < 0:
                raw = [self.bytes.get(b, self.unknown) for b in word[end - 1].encode("utf-8", "replace")]
                ids += reversed(raw if self.bytes else [self.unknown])
            else:
                ids.append(piece)
            end -= size
        return ids[::-1]

    def _split_known(self, word: str, n: int) -> list[int]:
        """The same where every character has a piece, which is nearly always."""
        best, back = [float("-inf")] * n + [0.0], [None] * n  # by last character; -1 is before the first
        for last, found in self.automaton.iter(word):
            size, score, _ = found
            score += best[last - size]
            if score > best[last]:
                best[last], back[last] = score, found
        ids, last = [], n - 1
        while last >= 0:
            size, _, piece = back[last]
            ids.append(piece)
            last -= size
        return ids[::-1]

    def _relax_unknown(self, place, best, back):
        if best[place] + self.worst > best[place + 1]:
            best[place + 1], back[place + 1] = best[place] + self.worst, (1, -1)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        ids, known = [], self.known
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            own = known.get(word)
            if own is None:
                own = self.split(word)
                if len(word) < 64:
                    known[word] = own
            ids += own
        return ids

    def decode(self, ids: list[int]) -> str:
        text = "".join(map(self.texts.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _portions(batch: pa.RecordBatch, rows: int = 256):
    """A batch in parts, as numbers take far more room in Python than in Arrow."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and ids of each document; a null text has none, like an empty one.

    An empty table gives an empty result; other columns are ignored.
    """

    def of(batches):
        codec = PieceCodec(model_file)
        for batch in batches:
            for part in _portions(batch):
                ids = pa.array([np.array(codec.encode(t or ""), np.int32) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ids and the text that the ids stand for; a null list gives an empty
    text, and a null within a list nothing.

    Texts come back as they were, but for U+2581, which pieces can't tell from
    a space.
    """

    def of(batches):
        codec = PieceCodec(model_file)
        for batch in batches:
            for part in _portions(batch):
                lists = (i.values.drop_null().to_numpy().tolist() if i.is_valid else [] for i in part.column(1))
                texts = pa.array(map(codec.decode, lists), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        of, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text decoded from them."""
    decoded = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))
