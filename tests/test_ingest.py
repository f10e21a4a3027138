"""Export-file ingestion, incremental load, year layout and report publication."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from casebook.plans import ingest, reports
from casebook.plans.cases import parsed_cases
from casebook.schema import EXPORT_LINES
from casebook.sources.store import TableStore, source_tag, warehouse_root
from casebook.sources.tables import export_lines, missing_persons
from tests.helpers import assert_same_rows, duck_rows, rows_of

HEADER = "missing_per_rec,incident_num,reported_on,date_last_seen,date_located,ethnicity,race,sex,misstype," \
         "ncic_entered,ncic_cleared,acic_entered,acic_cleared"


@pytest.mark.parametrize("name", ["ingest_export_files", "export_file_audit", "incremental_case_load"])
def test_matches_sql_statement(spark, sf01, name):
    job = getattr(ingest, name)
    sql = getattr(ingest, name.upper() + "_SQL")
    assert_same_rows(rows_of(job(spark, sf01)), duck_rows(sql, sf01))


def test_line_classification(spark):
    # Made-up export lines covering quoting, field counts and damage.
    t = dt.datetime(2024, 7, 2, 10, 0, 0)
    lines = [
        ("a.csv", 1, "﻿" + HEADER.upper(), t),
        ("a.csv", 2, "MP1,24-1,2024-07-01,2024-07-01,,HISPANIC,\"White, Hispanic\",F,Juvenile,Yes,No,YES,no", t),
        ("a.csv", 3, "MP2,24-2,2024-07-01,,,,\"say \"\"hi\"\"\",M,Adult,Y,N,,\r", t),
        ("a.csv", 4, "", t),
        ("a.csv", 5, "MP3,24-3,2024-07-01", t),
        ("a.csv", 6, "MP4,24-4,2024-07-01,,,,\"open,M,Adult,Y,N,,", t),
        ("a.csv", 7, "MP5,24-5,2024-07-01,,,,x\"y,M,Adult,Y,N,,", t),
        ("a.csv", 8, "MP6,24-6,2024-07-01,,,,,,,,,,,", t),
        ("a.csv", 3, "MP2,24-2,2024-07-01,,,,\"say \"\"hi\"\"\",M,Adult,Y,N,,\r", t),
        ("b.csv", 1, "rec,inc", t),
        ("b.csv", 2, "MP7,24-7,2024-07-01,,,,,,,,,,", t),
    ]
    out = ingest.export_line_outcomes(spark.createDataFrame(lines, EXPORT_LINES))
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in out.collect()}
    assert got == {
        ("a.csv", 2): None, ("a.csv", 3): None, ("a.csv", 4): "empty_line", ("a.csv", 5): "wrong_field_count:3",
        ("a.csv", 6): "bad_quoting", ("a.csv", 7): "bad_quoting", ("a.csv", 8): "wrong_field_count:14",
        ("b.csv", 2): None,
    }
    good = {r["line_no"]: r for r in ingest.good_export_rows(out).where("file_name = 'a.csv'").collect()}
    assert good[2]["race"] == "White, Hispanic" and good[2]["date_located"] is None and good[2]["acic_cleared"] == "no"
    assert good[3]["race"] == 'say "hi"' and good[3]["acic_cleared"] is None


def test_incremental_load_in_two_runs_equals_one(spark, sf001):
    lines = export_lines(spark, sf001)
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    root = f"{warehouse_root(spark)}/tests/{uuid.uuid4().hex}"
    once = TableStore(spark, root + "/once")
    twice = TableStore(spark, root + "/twice")
    base = missing_persons(spark, sf001)
    one = rows_of(ingest.load_export_files(spark, once, base, lines))
    ingest.load_export_files(spark, twice, base, lines.where(F.col("received_at") <= cut))
    two = rows_of(ingest.load_export_files(spark, twice, base, lines))
    again = rows_of(ingest.load_export_files(spark, twice, base, lines))
    assert_same_rows(one, two)
    assert_same_rows(one, again)
    state = twice.latest_commit()
    assert len(state["deltas"]) == 2
    assert ingest._loaded_files(spark, state).count() == lines.select("file_name").distinct().count()


def test_files_that_arrive_in_parts(spark, sf001):
    lines, base = export_lines(spark, sf001), missing_persons(spark, sf001)
    root = f"{warehouse_root(spark)}/tests/{uuid.uuid4().hex}"
    whole = rows_of(ingest.load_export_files(spark, TableStore(spark, root + "/whole"), base, lines))
    store = TableStore(spark, root + "/parts")
    ingest.load_export_files(spark, store, base, lines.where("line_no <= 5"))
    assert_same_rows(rows_of(ingest.load_export_files(spark, store, base, lines)), whole)
    store = TableStore(spark, root + "/halves")  # the second delivery has other lines, though about as many
    for half in (0, 1):
        loaded = ingest.load_export_files(spark, store, base, lines.where(f"line_no = 1 or line_no % 2 = {half}"))
    assert_same_rows(rows_of(loaded), whole)


def test_incremental_load_compaction_keeps_the_table(spark, sf001):
    lines = export_lines(spark, sf001)
    root = f"{warehouse_root(spark)}/tests/{uuid.uuid4().hex}"
    base = missing_persons(spark, sf001)
    one = rows_of(ingest.load_export_files(spark, TableStore(spark, root + "/one"), base, lines))
    store = TableStore(spark, root + "/many")
    days = sorted(r[0] for r in lines.select(F.to_date("received_at")).distinct().collect())
    for day in days[::7] + [days[-1]]:
        out = ingest.load_export_files(spark, store, base, lines.where(F.to_date("received_at") <= day),
                                       compact_after=2)
    assert_same_rows(one, rows_of(out))
    assert len(store.latest_commit()["deltas"]) <= 2


def test_case_layout_keeps_every_row(spark, sf001):
    got = ingest.write_case_layout(spark, sf001)
    expected = parsed_cases(spark, sf001).withColumn("report_year", F.year("reported_on"))
    assert_same_rows(rows_of(got), rows_of(expected))
    assert got.where(F.col("report_year").isNull()).count() == expected.where(F.col("reported_on").isNull()).count()


def test_refresh_reports_resumes_after_a_stop(spark, sf001, monkeypatch):
    original = dict(ingest.REPORTS)
    calls = []

    def failing(parsed):
        calls.append(1)
        raise RuntimeError("stopped")

    broken = dict(original)
    broken["demographics_sex"] = failing
    monkeypatch.setattr(ingest, "REPORTS", broken)
    with pytest.raises(RuntimeError):
        ingest.refresh_reports(spark, sf001)
    monkeypatch.setattr(ingest, "REPORTS", original)
    got = dict(rows_of(ingest.refresh_reports(spark, sf001)))
    assert got["kpi"] == 1 and got["ncic_acic_status"] == 4
    parsed = parsed_cases(spark, sf001)
    for name, build in original.items():
        assert got[name] == build(parsed).count()
    hist = TableStore(spark, f"{warehouse_root(spark)}/reports/time_to_located_histogram/{source_tag(sf001)}")
    published = hist.read().select("bucket", "count", "pct_of_total")
    assert_same_rows(rows_of(published), rows_of(reports.time_to_located_histogram(spark, sf001)))
