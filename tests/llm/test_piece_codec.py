import os
import time

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm.piece_codec import PieceCodec, decode_pieces, document_pieces, encode_pieces

CODEC = PieceCodec()
with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    # The appended bytes set the model type to unigram, so that the library splits by best score too.
    LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=file.read() + b"\x12\x02\x18\x01")

TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"], exclude_characters="▁\x00"), st.sampled_from("  \n\tthe1éß日")), max_size=50)


@settings(max_examples=600, deadline=None)
@given(TEXT)
def test_same_ids_as_the_library_and_back(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode(text)
    assert CODEC.decode(ids) == text


def test_long_words_take_linear_time():
    began = time.time()
    for text in ("a" * 200_000, " " * 200_000, "日x" * 100_000):
        assert CODEC.decode(CODEC.encode(text)) == text
    assert time.time() - began < 60


def test_documents(spark, sf001):
    df = spark.createDataFrame([(1, "two words", 1), (2, None, 1), (3, "", 1)], "doc_id long, text string, ids int")
    assert {(r.doc_id, r.text) for r in decode_pieces(encode_pieces(df)).collect()} == {(1, "two words"), (2, ""), (3, "")}
    assert encode_pieces(df.limit(0)).count() == 0
    some = CODEC.encode("two words")
    odd = spark.createDataFrame([(1, None), (2, []), (3, [None, *some, None])], "doc_id long, ids array<int>")
    assert {(r.doc_id, r.text) for r in decode_pieces(odd).collect()} == {(1, ""), (2, ""), (3, "two words")}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS digest")
    assert document_pieces(spark, sf001).join(docs, "doc_id").where("digest = decoded_sha256").count() == docs.count()
