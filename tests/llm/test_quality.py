import random

from casebook.llm.quality import document_quality, fit_quality, score_quality, train_quality, word_shape, words_of


def made_up(n, seed=3):
    """Documents of made-up words; the poor ones shout, repeat themselves or are full of signs."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "el", "é"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 80))]
        poor = i % 4
        if poor == 0:
            words = rng.choice([[w.upper() + "!!" for w in words], [w for w in words for _ in range(5)], [w + "%%%" for w in words]])
        rows.append((i, " ".join(words), int(poor != 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(1200)
    docs = spark.createDataFrame([(i, t, "s", 0.5) for i, t, _ in rows] + [(5000, None, "s", 1.0), (5001, "", "s", 1.0)],
                                 "doc_id long, text string, source string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:800]] + [(5000, None)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 1202 and all(0 <= s <= 1 for s in scores.values()) and scores[5000] == scores[5001]
    assert sum((scores[i] >= 0.3) == bool(q) for i, _, q in rows[800:]) >= 0.97 * 400
    assert score_quality(docs.limit(0), model).count() == 0


def test_labels_of_one_class_or_none():
    for labels in ([], [1, 1, 1], [0]):
        model = fit_quality(["some text"] * len(labels), labels, 0.5)
        assert all(0 <= s <= 1 for s in model.scores(model.pooled(["some text", None, "x" * 10**6, "a " * 10**6])))


def test_long_runs_without_spaces_are_read_whole():
    rows = made_up(1200)
    model = fit_quality([t for _, t, _ in rows], [q for _, _, q in rows], 0.75)
    start = "moelta" * 11
    good, poor, other = model.scores(model.pooled([start + "tarimo" * 40, start + "MO%%%!!" * 40, start + "TA" * 120]))
    assert good > poor and len({good, poor, other}) == 3
    assert words_of("a " + "x" * 64 + " " + "y" * 65) == ["a", "x" * 64, *["y" * 8] * 8, "y"]


def test_word_shapes():
    assert [word_shape(w) for w in ("word", "Word,", "LOUD!!", "x9-42", "&&&&&&&&")] == ["a", "Aa,", "A!!", "a9-9", "&&&"]


def test_every_stored_document_is_scored(spark, sf001):
    found = document_quality(spark, sf001).collect()
    assert len(found) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert {r.predicted for r in found} <= {0, 1} and 0 < sum(r.held_out for r in found) < len(found)
