import random

import corpus_pipeline
from casebook.llm.tables import read_table


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0)], docs.schema)
    docs, counts = docs.union(odd), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf001).checkpoint()
        assert docs.schema.names == before.schema.names, name
        counts.append((docs.count(), docs.selectExpr("sum(length(text))").first()[0], before.selectExpr("sum(length(text))").first()[0]))
    assert counts[0][1] < counts[0][2] and counts[1][0] < counts[0][0] and counts[2][1] < counts[2][2]
    assert docs.where(r"text rlike '[a-z0-9]@mail[0-9]'").isEmpty() and not docs.where(r"text like '%[EMAIL]%'").isEmpty()
    packed = corpus_pipeline.packed_documents(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_a_group_of_copies_and_a_shared_passage(spark, sf001):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n))
    shared = prose(40)
    rows = [(1, prose(50) + " " + shared), (2, shared + " " + prose(50)), (3, prose(90)), (4, prose(90))]
    rows += [(i, rows[2][1]) for i in range(5, 30)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.one_of_each_group(spark, docs, sf001)
    assert {r.doc_id for r in docs.collect()} == {1, 2, 3, 4}
    texts = {r.doc_id: r.text for r in corpus_pipeline.new_passages(spark, docs, sf001).collect()}
    assert {i: texts[i] for i in (1, 3, 4)} == {i: t for i, t in rows[:4] if i != 2} and texts[2] == rows[1][1][len(shared) :].removeprefix(" " * (texts[2][0] != " "))


def test_repeated_rows_and_no_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(40).checkpoint()
    twice = docs.union(docs.where("doc_id % 2 = 0"))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        once, both = (stage(spark, d, sf001).groupBy("doc_id", "text").count().collect() for d in (docs, twice))
        assert {r[:2] for r in once} == {r[:2] for r in both}
        assert all(r["count"] == 2 - r.doc_id % 2 for r in both)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_the_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).where("length > 0").count() > 100
