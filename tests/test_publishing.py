"""Published figures from a catalog table, the public extract and month-end status, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from casebook.plans import publishing, records, reports
from casebook.sources import tables
from tests.helpers import assert_same_rows, rows_of


def test_figures_from_a_catalog_table_equal_those_from_files(spark, sf001):
    cases = tables.missing_persons(spark, sf001)
    for name in ("reported_on", "date_last_seen", "date_located"):
        cases = cases.withColumn(name, F.expr(f"CASE WHEN {name} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN {name} END"))
    cases.createOrReplaceTempView("cases_with_text")
    cases.selectExpr("* EXCEPT (reported_on, date_last_seen, date_located)", *[
        f"try_cast({c} AS date) AS {c}" for c in ("reported_on", "date_last_seen", "date_located")
    ]).createOrReplaceTempView("cases_with_dates")
    figures = publishing.figures_from_source(spark, "cases_with_text")
    assert_same_rows(rows_of(figures), rows_of(publishing.figures_from_source(spark, "cases_with_dates")))
    assert {r.report for r in figures.select("report").distinct().collect()} == set(reports.REPORTS)
    assert figures.where("report = 'kpi' AND measure = 'total_reports' AND item = ''").first().value == cases.count()


def test_rare_combinations_are_masked_or_withheld(spark):
    rows = [
        (2020, "A", "White", "Male", "Adult", "0-1d", 6), (2020, "A", "White", "Male", "Adult", "90+d", 4),
        (2020, "B", "White", "Male", "Adult", "0-1d", 7), (2020, "C", "White", "Male", "Adult", "0-1d", 3),
        (2020, "C", "Black", "Female", "Adult", "0-1d", 5), (2020, "C", "Asian", "Male", "Juvenile", "0-1d", 5),
        (2021, "A", "White", "Male", "Adult", "0-1d", 9),
    ]
    counts = spark.createDataFrame(rows, [*publishing.PUBLIC_TRAITS, "bucket", "records"])
    assert_same_rows(rows_of(publishing.release_in_groups(counts)), [
        (2020, "A", "White", "Male", "Adult", "0-1d", 6), (2020, "A", "White", "Male", "Adult", "90+d", 4),
        (2020, "*", "White", "Male", "Adult", "0-1d", 10), (2020, "*", "*", "*", "*", "0-1d", 10),
    ])


def test_status_is_as_known_at_each_month_end(spark):
    history = spark.createDataFrame([
        ("a", "2024-01-10 00:00:00", "2024-03-01 00:00:00", "2024-01-05", None),
        ("a", "2024-03-01 00:00:00", None, "2024-01-05", "2024-02-20"),
        ("b", "2024-02-01 00:00:00", "2024-02-20 00:00:00", "2024-01-31", None),  # closed before any month end
        ("c", "2024-04-30 23:59:59", None, "2024-05-01", None),
    ], "missing_per_rec string, valid_from string, valid_to string, date_last_seen string, date_located string").selectExpr(
        "missing_per_rec", "timestamp(valid_from) AS valid_from", "timestamp(valid_to) AS valid_to", "date_last_seen", "date_located")
    day = lambda month: dt.date(2024, month, 1)
    assert_same_rows(rows_of(records.month_end_status(history)), [
        ("a", day(1), "open"), ("a", day(2), "open"), ("a", day(3), "closed"), ("a", day(4), "closed"), ("c", day(4), "invalid"),
    ])
