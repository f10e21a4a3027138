"""Operators on hand-made inputs: skewed joins, gap filling, exact rounding."""

import datetime as dt

from pyspark.sql import functions as F

from casebook.functions.numbers import round_ratio
from casebook.operators.graph import connected_components, follow_links
from casebook.operators.joins import join_to_unique
from casebook.operators.series import fill_period_gaps


def test_join_to_unique_with_a_hot_key(spark):
    left = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), "id",
    )
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 10) for i in range(40)], "rkey string, v int")
    got = join_to_unique(left, right, "key", "rkey", salt=True, hot_rows=500, salts=8)
    plain = left.join(right, left["key"] == right["rkey"])
    assert sorted(got.select("id", "v").collect()) == sorted(plain.select("id", "v").collect())
    left_join = join_to_unique(left, right, "key", "rkey", "left", salt=True, hot_rows=500, salts=8)
    assert left_join.count() == 5000
    unmatched = left.join(right, left["key"] == right["rkey"], "left_anti").count()
    assert left_join.where(F.col("v").isNull()).count() == unmatched > 0


def test_star_of_many_merges_into_one_survivor(spark):
    # One survivor that a third of the records merge into, plus a chain.
    links = [(f"r{i:04d}", "s0000") for i in range(300)] + [("s0000", "t0000")]
    links += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(20)]
    df = spark.createDataFrame(links, "node string, next string")
    got = {r["node"]: (r["end"], r["hops"]) for r in follow_links(df).collect()}
    assert got["r0001"] == ("t0000", 2) and got["s0000"] == ("t0000", 1) and got["c000"] == ("c020", 20)
    nodes = spark.createDataFrame([(x,) for x in {n for pair in links for n in pair}], "node string")
    comps = connected_components(nodes, df.select(F.col("node").alias("a"), F.col("next").alias("b")))
    labels = {r["node"]: r["component"] for r in comps.collect()}
    assert labels["t0000"] == "r0000" and labels["c020"] == "c000"


def test_fill_period_gaps_per_series(spark):
    d = dt.date
    agg = spark.createDataFrame(
        [("a", d(2024, 1, 1), 3), ("a", d(2024, 4, 1), 1), ("b", d(2024, 2, 1), 2)], "k string, mon date, n long"
    )
    got = sorted(fill_period_gaps(agg, "mon", ["n"], ["k"]).collect())
    assert [(r.k, r.mon.month, r.n) for r in got] == [("a", 1, 3), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1), ("b", 2, 2)]


def test_round_ratio_is_exact(spark):
    rows = [(201, 20000), (1, 8), (19, 8), (-1, 8), (0, 5), (5, 0), (None, 3), (23, 160)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", multiplier=100)).collect()]
    assert got == [1.01, 12.5, 237.5, -12.5, 0.0, None, None, 14.38]


def test_month_spine_and_breakdown(spark):
    from casebook.operators.series import month_bounds, month_spine, monthly_breakdown

    d = dt.date
    df = spark.createDataFrame(
        [(d(2023, 11, 5), "a"), (d(2024, 2, 1), "b"), (d(2024, 2, 9), "a"), (None, "a")], "day date, k string"
    )
    assert [r.mon for r in month_spine(df, "day").collect()] == [d(2023, 11, 1), d(2023, 12, 1), d(2024, 1, 1),
                                                                d(2024, 2, 1)]
    assert month_bounds(df.where("day is null"), "day").collect()[0] == (None, None)
    assert month_spine(df.where("day is null"), "day").count() == 0
    got = sorted(monthly_breakdown(df, "day", F.col("k"), ["a", "b"]).collect())
    assert [tuple(r) for r in got] == [(d(2023, 11, 1), 1, 0), (d(2023, 12, 1), 0, 0), (d(2024, 1, 1), 0, 0),
                                       (d(2024, 2, 1), 1, 1)]


def test_case_sources_round_trip(spark, sf001):
    import os
    import tempfile

    from casebook.sources.sinks import write_report_json
    from casebook.sources.tables import missing_persons, read_cases

    raw = missing_persons(spark, sf001)
    out = tempfile.mkdtemp(prefix="casebook-io-")
    # Case text keeps its padding, so CSV must not trim it on either side; a
    # null marker keeps blanks apart from nulls; export instants keep microseconds.
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", **micros}
    raw.write.options(header="true", **keep).csv(os.path.join(out, "csv"))
    raw.write.options(**micros).json(os.path.join(out, "json"))
    for fmt, opts in [("csv", keep), ("json", micros)]:
        back = read_cases(spark, os.path.join(out, fmt), fmt, **opts)
        assert back.schema == raw.schema
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    report = spark.createDataFrame([("x", None), ("y", 2)], "k string, v long")
    write_report_json(report, os.path.join(out, "report"))
    text = "".join(open(os.path.join(out, "report", f)).read()
                   for f in os.listdir(os.path.join(out, "report")) if f.endswith(".json"))
    assert '"v":null' in text


def test_join_to_unique_semi_and_anti_with_a_hot_key(spark):
    left = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 30).cast("string")))
        .alias("key"), "id",
    )
    right = spark.createDataFrame([("hot",)] + [(f"k{i}",) for i in range(1, 30, 4)], "rkey string")
    for how in ["left_semi", "left_anti"]:
        got = join_to_unique(left, right, "key", "rkey", how, salt=True, hot_rows=100, salts=4)
        assert got.columns == ["key", "id"]
        plain = left.join(right, left["key"] == right["rkey"], how)
        assert sorted(got.collect()) == sorted(plain.collect())


def test_hub_walks_with_explicit_salting(spark):
    # The same walks with adaptive skew splitting off, so hubs are salted explicitly.
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        from casebook.operators import joins

        old = joins.HOT_KEY_ROWS
        joins.HOT_KEY_ROWS = 50
        test_star_of_many_merges_into_one_survivor(spark)
    finally:
        joins.HOT_KEY_ROWS = old
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
