import random
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import language_model, text_coder
from casebook.llm.language_model import chunk_edges, score_texts
from casebook.llm.word_coder import ORDERS, PREFIX, SLOTS_LOG, Evidence, Mixer, Words, coded_bits, context_counts


def bits_of(word):
    return "".join("1" + format(b, "08b") for b in word) + "0"


def made_up_words(n, seed=1):
    rng = random.Random(seed)
    words = {bytes(rng.choice(b"ab\0\xff") for _ in range(rng.choice([0, 1, 2, 3, 5, 15, 16, 17, 40]))) for _ in range(n)}
    return sorted(words)


def test_beginnings_are_counted_over_all_chunks():
    words = made_up_words(400)
    counts = [i * 7 % 5 for i in range(len(words))]
    cuts = [0, 1, 2, 60, 61, 200, len(words)]
    rows, parts = [], []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        w = Words.of(words[a:b], counts[a:b])
        rows.append({"chunk": k, "first": words[a][: PREFIX + 1], "last": words[b - 1][: PREFIX + 1],
                     "like_first": w.sharing(words[a]), "like_last": w.sharing(words[b - 1])})
        parts.append((words[a:b], counts[a:b]))
    edges, following = chunk_edges(rows), Counter()
    for word, n in zip(words, counts):
        for i in range(len(bits_of(word))):
            following[bits_of(word)[: i + 1]] += n
    for k, (own, own_counts) in enumerate(parts):
        coded = [""] * len(own)
        for bits in coded_bits(Words.of(own, own_counts, *edges[k])):
            for word, place in zip(bits.words, np.arange(len(bits.bit))[bits.place]):
                if len(coded[word]) < 9 * PREFIX:
                    assert bits.zeros[place] == following[coded[word] + "0"] and bits.ones[place] == following[coded[word] + "1"]
                coded[word] += str(bits.bit[place])
        settle = lambda bits: (bits[: 9 * PREFIX], sorted(bits[9 * PREFIX:]))  # later bits come in another order
        assert [settle(c) for c in coded] == [settle(bits_of(w)) for w in own]


def test_probabilities_of_all_words_stay_below_one():
    words = sorted(bytes(w) for n in range(3) for w in np.ndindex(*[40] * n))
    known = Words.of(words, [3 if i % 9 == 0 else 0 for i in range(len(words))])
    contexts = np.zeros((ORDERS, 2, 1 << SLOTS_LOG), np.float32)
    context_counts(known, contexts)
    evidence = Evidence()
    mixer = Mixer(contexts, evidence.weights())
    mixer.learn(known, evidence)
    mixer.corrected = evidence.corrected()
    scores = 10 ** mixer.log10_probabilities(known)
    assert 0.5 < scores.sum() <= 1 and scores[::9].mean() > 5 * scores[1::9].mean()


def texts(n, seed=2):
    """Made-up documents in two made-up languages."""
    rng = random.Random(seed)
    parts = [["ta", "ri", "mo", "el"], ["ush", "kén", "zor", "ü"]]
    common = [["the", "of"], ["der", "und"]]
    word = lambda k: rng.choice(common[k]) if rng.random() < 0.4 else "".join(rng.choice(parts[k]) for _ in range(rng.randint(1, 4)))
    return [" ".join(word(i % 2) for _ in range(rng.randint(5, 60))) for i in range(n)]


def test_scores_and_word_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", 50)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3000)
    rows = [*texts(600), None, "", " \t\n ", "The THE É é", "x" * 70_000, "new\x00word \x1f", "the of"]
    df = spark.createDataFrame([(i, t, i % 7 == 2, 1.0) for i, t in enumerate(rows)], "doc_id long, text string, word boolean, score double")
    found = {r.doc_id: r for r in score_texts(df.repartition(3), ~F.col("word")).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in rows]
    counts = Counter(w for i, own in enumerate(tokens) if i % 7 != 2 for w in own)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, own in enumerate(tokens):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total) and r.learned == (i % 7 != 2)
        assert abs(r.base_score - sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)) < 1e-6
        assert r.score < 0 and r.bits_per_byte > 0
    held_out = [r for i, r in found.items() if i < 600 and not r.learned]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    again = {r.doc_id: r.score for r in score_texts(df.repartition(7), ~F.col("word")).collect()}
    assert all(abs(again[i] - r.score) < 0.02 * abs(r.score) + 0.1 for i, r in found.items())


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in score_texts(df, F.lit(False)).collect())
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_the_words_before_tell_which_word_follows(spark):
    pairs = [("salt", "pepper"), ("north", "south"), ("black", "white"), ("cat", "dog")]
    rng = random.Random(5)
    rows = [" ".join(w for _ in range(20) for w in rng.choice(pairs)) for _ in range(300)]
    rows += ["salt pepper north south black white cat dog", "salt south north white black dog cat pepper"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    usual, mixed_up = (r for r in score_texts(df, F.col("doc_id") < 300).orderBy("doc_id").collect()[300:])
    assert abs(usual.base_score - mixed_up.base_score) < 1e-9 and usual.score > mixed_up.score + 3


def test_words_by_themselves(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", 50)
    counts = Counter(w for t in texts(300) for w in t.encode().split())
    df = spark.createDataFrame([*((bytearray(w), n) for w, n in counts.items()), (bytearray(b"tarimoq"), 0)], "word binary, count long")
    found = {bytes(r.word): r for r in language_model.word_likelihoods(df).collect()}
    assert {w: r["count"] for w, r in found.items()} == {**counts, b"tarimoq": 0}
    assert 0.5 < sum(10 ** r.score for r in found.values()) <= 1 and found[b"the"].score > found[b"tarimoq"].score + 2


def test_contexts_dont_depend_on_other_texts_nor_on_where_pieces_end():
    own = text_coder.coded_bytes([b"some", b"words", b"x" * 9000, b"and", b"more"] * 2)

    def slots(before):
        data = np.frombuffer(before + own, np.uint8)
        coded = np.arange(len(data)) >= len(before) + len(text_coder.LEAD)
        return np.concatenate([*text_coder.context_slots(data, coded, np.full(len(data), 3, np.uint64))], 1)

    assert (slots(b"") == slots(text_coder.coded_bytes([b"other", b"y" * 1234]))).all()


def test_chances_of_all_half_bytes_add_up_to_one():
    rng = np.random.default_rng(3)
    mixer = text_coder.Mixer()
    tables = text_coder.predictions(rng.poisson(0.3, text_coder.SLOTS))
    rows = rng.integers(0, 1 << text_coder.ROWS_LOG, (text_coder.CONTEXTS, 50, 1, 1)) << 4
    rows = rows | np.arange(text_coder.CONTEXTS)[:, None, None, None] << text_coder.SLOTS_LOG
    nibbles = np.stack(np.broadcast_arrays(np.arange(16)[:, None], np.arange(16)), 2).reshape(1, 1, 256, 2)
    slots = (rows | nibbles).reshape(text_coder.CONTEXTS, -1)  # all bytes, after 50 contexts
    mixer.learn(tables[0], slots)
    found = 10.0 ** mixer.log10_probabilities(tables[1], slots, mixer.costs())
    assert np.allclose(found.reshape(50, 256).sum(1), 1, atol=1e-3)


def test_frequent_bytes_have_short_codes_and_no_code_begins_another():
    shares = np.zeros(256)
    shares[list(b" etaoinshrdl")] = 1
    code = text_coder.ByteCode(shares)
    codes = sorted(code.of.values())
    assert len(codes) == 256 and all(later[: len(earlier)] != earlier for earlier, later in zip(codes, codes[1:]))
    text = np.frombuffer(text_coder.coded_bytes([b"the", b"north"]), np.uint8)
    own = np.arange(len(text)) >= len(text_coder.LEAD)
    found = np.concatenate([*text_coder.context_slots(text, own, np.zeros(len(text), np.uint64), code)], 1)
    assert found.shape == (text_coder.CONTEXTS, len(b"the north") + code.sizes[10])


def test_tables_of_predictions_take_little_room():
    table = text_coder.predictions(np.random.default_rng(4).poisson(0.01, text_coder.SLOTS))[1]
    packed = language_model._packed_table(table)
    assert (language_model._unpacked_table(packed) == table).all() and len(packed) < table.nbytes / 3


def test_any_white_space_parts_words():
    for raw in (b"", b" ", b"a", b" a  b\t", b"a\nb c", b"\x0b\x0c a \r\n b\x00 \x1f c\xc2\xa0d "):
        assert language_model._single_spaced(raw) == b" ".join(raw.split())
