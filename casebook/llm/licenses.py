"""Licence notices in documents, found by comparing passages with known notices.

Passages are the lines of a text, its paragraphs and sentences, and runs of
words as long as a notice, wherever they start. Passages and notices are reduced to lower-case words, and their likeness is the Dice coefficient of
their word pairs, repeats included: twice the common pairs over all pairs of
both. A coefficient of t needs sizes within a factor of (2 - t) / t, so notices
of other sizes are never compared.

A run that is like a notice lacks few of its pairs, so it has one of any larger
set of them. Such a set is the longest pairs of the notice, as these are rare
elsewhere. Where one of them is found, its place in the notice tells where the run
starts, give or take a few words that were added or left out before it.

All of it is Spark SQL: the passages' word pairs meet those of the notices in a
join that ships the few hundred pairs of the notices to every task, and only
pairs that a notice of fitting size has are counted.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.license_texts import LICENSE_TEXTS
from casebook.llm.tables import read_table

MIN_SIMILARITY = 0.8
SHIFT = 2  # words by which a run may start before or after the place that a pair tells
SENTENCE_END = r"[.!?]+[\"')\]]*\s+"


def _plain(text: Column) -> Column:
    """Lower-case words parted by single spaces, with line breaks kept."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _words() -> Column:
    """The words of a document's text."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(passage: Column) -> Column:
    words = F.split(passage, " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _size(passage: Column) -> Column:
    return F.length(passage) - F.length(F.translate(passage, " ", ""))


def _telling_pairs(notices: list[tuple[int, str]], missing: float) -> list[tuple[str, int, int, list[int], list[str]]]:
    """Pairs of which each passage has one that lacks no more than such a part of a notice's pairs.

    With the notice, its size, their places in it, and all its pairs.
    """
    out = []
    for notice, text in notices:
        words = text.split(" ")
        in_order = [f"{a} {b}" for a, b in zip(words, words[1:])]
        pairs = Counter(in_order)
        spare = missing * pairs.total() + 1e-9
        for pair in sorted(pairs, key=lambda p: (-len(p), p)):
            out.append((pair, notice, pairs.total(), [i for i, p in enumerate(in_order) if p == pair], list(pairs)))
            spare -= pairs[pair]
            if spare < 0:
                break
    return out


def _runs(docs: DataFrame, telling: DataFrame, first_words: list[str]) -> DataFrame:
    """Runs of words as long as a notice that start where a telling pair says and with one of the notice's pairs."""
    pair_at = lambda at: F.concat(F.get("words", at), F.lit(" "), F.get("words", at + 1))
    last = F.size("words") - F.col("size") - 1
    starts = F.flatten(F.transform("places", lambda p: F.sequence(F.col("at") - p - SHIFT, F.col("at") - p + SHIFT)))
    return (
        docs.select(F.col("doc_id").cast("long"), _words().alias("words"))
        # The outer form spares a filter that would clean each text once more.
        .select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
        .where(F.col("word").isin(first_words))
        .withColumn("own", pair_at(F.col("at")))
        .join(F.broadcast(telling), F.col("own") == F.col("telling"))
        .select("doc_id", "words", "like", "size", "pairs", F.explode(F.array_distinct(F.filter(starts, lambda s: (s >= 0) & (s <= last)))).alias("start"))
        .where(F.array_contains("pairs", pair_at(F.col("start"))))
        .select("doc_id", F.array_join(F.slice("words", F.col("start") + 1, F.col("size") + 1), " ").alias("passage"), "size", "like", "start")
        .distinct()
    )


def _likeness(passages: DataFrame, known: DataFrame, comparable: Column, min_similarity: float) -> DataFrame:
    """The passages with each notice that they are like."""
    own = passages.columns
    return (
        passages.select(*own, F.explode(_pairs(F.col("passage"))).alias("own"))
        .join(F.broadcast(known), (F.col("own") == F.col("pair")) & comparable)
        .groupBy(*own, "notice", "license", "notice_size", "pair", "notice_pairs")
        .agg(F.count("*").alias("own_pairs"))
        .groupBy(*own, "notice", "license", "notice_size")
        .agg(F.sum(F.least("own_pairs", "notice_pairs")).alias("common"))
        .withColumn("similarity", 2 * F.col("common") / (F.col("size") + F.col("notice_size")))
        .where(F.col("similarity") >= min_similarity)
    )


def _without_overlaps(found: Column) -> Column:
    """Of passages found in one document, all whole ones, and the likest of runs that overlap.

    A run is left out if a whole passage names its license and holds it or lies in it.
    """
    whole, runs = F.filter(found, lambda f: f.start < 0), F.array_sort(F.filter(found, lambda f: f.start >= 0))
    meet = lambda a, b: (a.start <= b.start - b.shorter) & (b.start <= a.start - a.shorter)
    apart = F.aggregate(runs, F.slice(runs, 1, 0), lambda kept, r: F.when(F.exists(kept, lambda k: meet(k, r)), kept).otherwise(F.concat(kept, F.array(r))))
    spaced = lambda f: F.concat(F.lit(" "), f.passage, F.lit(" "))
    told = lambda r, w: (w.license == r.license) & (F.contains(spaced(w), spaced(r)) | F.contains(spaced(r), spaced(w)))
    return F.concat(whole, F.filter(apart, lambda r: ~F.exists(whole, lambda w: told(r, w))))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = LICENSE_TEXTS,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, passage (its words), license and similarity of each notice found.

    Of several notices like a passage, the likest is named, and of equals the
    first by name. A passage that a document repeats counts once. Null and empty texts have none, an
    empty table gives an empty result, and other columns are ignored. Notices
    need two words at least.
    """
    factor = (2 - min_similarity) / min_similarity
    spark = docs.sparkSession
    texts = spark.createDataFrame(
        [(i, *notice) for i, notice in enumerate(notices)], "notice int, license string, text string"
    ).select("notice", "license", F.trim(F.translate(_plain(F.col("text")), "\n", " ")).alias("text"))
    listed = texts.collect()
    # A passage that is shorter than the notice may lack more of it. Most documents have none of these words.
    needed = _telling_pairs([(r.notice, r.text) for r in listed], 1 - 1 / factor)
    often = Counter(word for r in listed for word in set(r.text.split(" ")))
    rarer = sorted({max(pair.split(" "), key=lambda w: (len(w), -often[w])) for pair, *_ in needed})
    docs = docs.where(F.exists(_words(), lambda w: w.isin(rarer)))
    told = _telling_pairs([(r.notice, r.text) for r in listed], 1 - min_similarity)
    telling = spark.createDataFrame(told, "telling string, like int, size int, places array<int>, pairs array<string>")
    known = texts.select("notice", "license", _size(F.col("text")).alias("notice_size"), F.explode(_pairs(F.col("text"))).alias("pair"))
    known = known.groupBy("notice", "license", "notice_size", "pair").agg(F.count("*").alias("notice_pairs"))
    smallest, largest = known.agg(F.min("notice_size"), F.max("notice_size")).first()
    raw = F.col("text").cast("string")
    text = _plain(raw)
    sentences = F.transform(F.split(raw, SENTENCE_END), lambda s: F.regexp_replace(_plain(s), "[ \n]+", " "))
    passages = F.concat(F.split(text, "\n"), F.transform(F.split(text, "\n ?\n"), lambda p: F.regexp_replace(p, " ?\n ?", " ")), sentences)
    sized = (
        docs.select(F.col("doc_id").cast("long"), F.explode(F.array_distinct(F.transform(passages, lambda p: F.trim(p)))).alias("passage"))
        .withColumn("size", _size(F.col("passage")))
        .where(F.col("size").between(smallest / factor, largest * factor))
    )
    fitting = F.col("size").between(F.col("notice_size") / factor, F.col("notice_size") * factor)
    whole = _likeness(sized, known, fitting, min_similarity).withColumn("start", F.lit(-1))
    best = F.min(F.struct((-F.col("similarity")).alias("unlike"), (-F.col("size")).alias("shorter"), "license", "start", "passage"))
    runs = _likeness(_runs(docs, telling, sorted({pair.split(" ")[0] for pair, *_ in told})), known, F.col("like") == F.col("notice"), min_similarity)
    found = whole.select("doc_id", "passage", "size", "license", "similarity", "start").union(
        runs.select("doc_id", "passage", "size", "license", "similarity", "start"))
    return (
        found.groupBy("doc_id", "passage", "start").agg(best.alias("best"))
        .groupBy("doc_id").agg(F.collect_list("best").alias("found"))
        .select("doc_id", F.explode(_without_overlaps(F.col("found"))).alias("best"))
        .groupBy("doc_id", "best.passage").agg(F.min("best").alias("best"))
        .select("doc_id", "passage", "best.license", (-F.col("best.unlike")).alias("similarity"))
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
