import os
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casebook.llm.packing import BestFit, load_vocabulary, pack_documents, pieces, token_ids


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
VOCABULARY = load_vocabulary()


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sté1ß ​́")), max_size=60))
def test_same_tokens_as_the_other_library(text):
    assert token_ids(VOCABULARY, text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_special_tokens_in_a_text():
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n", "<|endoftext| >", "  <|endoftext|>  x"):
        assert token_ids(VOCABULARY, text) == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert token_ids(VOCABULARY, "<|endoftext|>") == [50256]


def test_long_runs_are_tokenised_in_time():
    began = time.time()
    for text in ("a" * 300_000, " " * 300_000, "<|endoftext|>" * 1000, "é^" * 100_000):
        assert VOCABULARY.decode(token_ids(VOCABULARY, text)) == text
    assert time.time() - began < 60


def test_pieces_cover_a_document():
    assert list(pieces(2048, 2048)) == [(0, 2048)]
    assert list(pieces(5000, 2048)) == [(0, 904), (904, 2048), (2952, 2048)]
    assert list(pieces(1, 2048)) == [(0, 1)]


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    fit = BestFit(10, 2)
    assert [fit.place(s) for s in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    fit = BestFit(10, 2)
    assert [fit.place(s) for s in (9, 8, 7, 1, 3)] == [(0, 0), (1, 0), (2, 0), (1, 8), (2, 7)]


def test_documents_come_back_from_their_sequences(spark):
    texts = {1: "word " * 9000, 2: None, 3: "", 4: "<|endoftext|> x", **{i: f"some text {i} " * (i * 13 % 97) for i in range(5, 300)}}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, piece int").repartition(2)
    rows = pack_documents(df).collect()
    docs, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and r.start == len(docs.setdefault(r.doc_id, []))
        docs[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert docs == {i: TOKENIZER.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(map(len, docs.values())) / 2048 + 4
    assert pack_documents(df.limit(0)).count() == 0
