"""The eleven published reports: golden values on a hand-made edge table,
degenerate inputs, and agreement with SQL statements on the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.plans import analysis, reports
from casebook.plans.cases import enrich_case_rows, parse_case_rows
from casebook.schema import MISSING_PERSONS
from tests.helpers import assert_same_rows, duck_rows, rows_of

# Edge rows: every bucket edge, a leap day, a year boundary, an empty month,
# a duplicate row, a negative span, missing dates and the race-rule quirks.
EDGE = [
    ["r01", "i01", "2023-11-01", "2023-11-01", "2023-11-01", "Hispanic", "White", "M", "Adult", "Yes", "Yes", "Yes", "No"],
    ["r02", "i02", "2023-11-15", "2023-11-14", "2023-11-15", " non-hispanic ", "WHITE", " female ", " juvenile ", " yes ", "No", "YES", "no"],
    ["r03", "i03", "2023-11-30", "2023-11-29", "2023-12-01", "Non Hispanic", "white", "f", "JUVENILE", "NO", "no", "yes", None],
    ["r04", "i04", "2023-12-31", "2023-12-28", "2024-01-04", "Hispanic", "Black", "Male", "adult", "Y", "N", "No", "Yes"],
    ["r05", "i05", "2024-02-29", "2024-02-25", "2024-03-04", None, "Caucasian", "X", "A", None, None, None, None],
    ["r06", "i06", "2024-02-01", "2024-02-01", "2024-02-21", None, "Pacific Islander", None, None, "", "", "", ""],
    ["r07", "i07", "2024-02-02", "2024-02-01", "2024-02-22", None, "Asian, Native American", "\tM", "Juvenile", "Yes", "Yes", "Yes", "Yes"],
    ["r08", "i08", "2024-02-03", "2024-01-01", "2024-03-30", None, "Alaska Native", "F", "Juvenile", "Yes", "No", "No", "No"],
    ["r09", "i09", "2024-02-04", "2024-01-01", "2024-03-31", "HISPANIC", "Black/White", "m", "Adult", "Yes", "Yes", "No", "No"],
    ["r10", "i10", "2024-03-05", "2024-03-04", None, None, "American Indian", "F", "Juvenile", "Yes", "No", "Yes", "No"],
    ["r10", "i10", "2024-03-05", "2024-03-04", None, None, "American Indian", "F", "Juvenile", "Yes", "No", "Yes", "No"],
    ["r12", "i12", "2024-03-10", "2024-03-10", "2024-03-08", None, "N/A", "", "", "No", "No", "No", "No"],
    ["r13", "i13", "2024-03-20", None, "2024-03-22", None, None, "M", "Adult", "No", "No", "No", "No"],
    ["r14", "i14", None, None, None, "Hispanic", "Other", "F", "Adult", "Yes", None, "No", None],
    ["r15", "i15", None, "2024-03-01", "2024-03-06", None, "alaskan native", "M", "Juvenile", "Yes", "Yes", "Yes", "Yes"],
]
STAMP = dt.datetime(2024, 4, 1, 12, 0, 0)


def raw_frame(spark, rows):
    data = [tuple(r) + ("PCT-01", STAMP) for r in rows]
    return spark.createDataFrame(data, MISSING_PERSONS)


@pytest.fixture(scope="module")
def edge(spark):
    return parse_case_rows(raw_frame(spark, EDGE)).cache()


def d(s):
    return dt.date.fromisoformat(s)


def test_kpi_edge(edge):
    assert rows_of(reports.kpi_report(edge)) == [(15, 7.5, 13.33)]


def test_monthly_series_edge(edge):
    got = rows_of(reports.monthly_reports_with_anomaly_report(edge))
    assert got == [
        (d("2023-11-01"), 3, 3.0, None, None),
        (d("2023-12-01"), 1, 2.0, 1.41, -0.71),
        (d("2024-01-01"), 0, 1.33, 1.53, -0.87),
        (d("2024-02-01"), 5, 2.25, 2.22, 1.24),
        (d("2024-03-01"), 4, 2.6, 2.07, 0.68),
    ]
    ma = rows_of(reports.monthly_reports_report(edge))
    assert [r[2] for r in ma] == [3.0, 2.0, 1.33, 2.25, 2.6]


def test_histogram_edge_in_label_order(edge):
    assert rows_of(reports.time_to_located_histogram_report(edge)) == [
        ("0-1d", 2, 13.33), ("2-7d", 3, 20.0), ("8-20d", 2, 13.33), ("21-89d", 2, 13.33),
        ("90+d", 1, 6.67), ("Still Missing", 2, 13.33), ("Unknown/Invalid", 3, 20.0),
    ]


def test_demographics_edge(edge):
    assert rows_of(reports.demographics_misstype_report(edge)) == [
        (d("2023-11-01"), 1, 2, 0), (d("2023-12-01"), 1, 0, 0), (d("2024-01-01"), 0, 0, 0),
        (d("2024-02-01"), 1, 2, 2), (d("2024-03-01"), 1, 2, 1),
    ]
    assert rows_of(reports.demographics_sex_report(edge)) == [
        (d("2023-11-01"), 1, 2, 0), (d("2023-12-01"), 1, 0, 0), (d("2024-01-01"), 0, 0, 0),
        (d("2024-02-01"), 1, 1, 3), (d("2024-03-01"), 1, 2, 1),
    ]
    race = reports.demographics_race_report(edge)
    assert race.columns[1:] == [
        "Hispanic White", "Non-Hispanic White", "White (Ethnicity Unknown)", "Black",
        "Asian / Pacific Islander", "American Indian / Alaskan Native", "Unknown",
    ]
    assert rows_of(race) == [
        (d("2023-11-01"), 1, 1, 1, 0, 0, 0, 0), (d("2023-12-01"), 0, 0, 0, 1, 0, 0, 0),
        (d("2024-01-01"), 0, 0, 0, 0, 0, 0, 0), (d("2024-02-01"), 1, 0, 0, 0, 2, 1, 1),
        (d("2024-03-01"), 0, 0, 0, 0, 0, 2, 2),
    ]


def test_bucket_crosses_edge(edge):
    assert rows_of(reports.time_to_located_by_misstype_report(edge)) == [
        ("0-1d", "Adult", 1), ("0-1d", "Juvenile", 1), ("2-7d", "Adult", 1), ("2-7d", "Juvenile", 2),
        ("8-20d", "Unknown", 2), ("21-89d", "Juvenile", 2), ("90+d", "Adult", 1),
        ("Still Missing", "Juvenile", 2), ("Unknown/Invalid", "Adult", 2), ("Unknown/Invalid", "Unknown", 1),
    ]
    race = rows_of(reports.time_to_located_by_race_report(edge))
    assert race[:3] == [("0-1d", "Hispanic White", 1), ("0-1d", "Non-Hispanic White", 1),
                        ("2-7d", "American Indian / Alaskan Native", 1)]
    assert sum(r[2] for r in race) == 15
    assert sum(r[2] for r in rows_of(reports.time_to_located_by_sex_report(edge))) == 15


def test_ncic_acic_edge(edge):
    assert rows_of(reports.ncic_acic_status_report(edge)) == [
        ("ACIC Cleared", 3, 8), ("ACIC Entered", 7, 6), ("NCIC Cleared", 4, 7), ("NCIC Entered", 9, 3),
    ]


def test_empty_input(spark):
    empty = parse_case_rows(raw_frame(spark, []))
    assert rows_of(reports.kpi_report(empty)) == [(0, None, None)]
    assert rows_of(reports.monthly_reports_report(empty)) == []
    assert rows_of(reports.time_to_located_histogram_report(empty)) == []
    assert rows_of(reports.ncic_acic_status_report(empty)) == [
        ("ACIC Cleared", 0, 0), ("ACIC Entered", 0, 0), ("NCIC Cleared", 0, 0), ("NCIC Entered", 0, 0),
    ]


def test_rounding_tie_uses_exact_quotient(spark):
    # 201 open of 20,000 is 1.005%, which must round to 1.01.
    rows = [["x", "i", "2024-01-01", "2024-01-01", None if i < 201 else "2024-01-01"] + [None] * 8
            for i in range(20000)]
    parsed = parse_case_rows(raw_frame(spark, rows))
    assert rows_of(reports.kpi_report(parsed)) == [(20000, 0.0, 1.01)]


def test_series_frames_and_z_bound(spark):
    counts = [5, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 20, 0, 3]
    months = [f"{2022 + i // 12}-{i % 12 + 1:02d}-15" for i in range(len(counts))]
    rows = [["x", "i", m, None, None] + [None] * 8 for m, c in zip(months, counts) for _ in range(c)]
    got = rows_of(reports.monthly_reports_with_anomaly_report(parse_case_rows(raw_frame(spark, rows))))
    assert got[12] == (d("2023-01-01"), 2, 2.0, 0.0, None)
    assert got[13] == (d("2023-02-01"), 20, 3.5, 5.2, 3.18)
    assert got[14][1] == 0
    ma = rows_of(reports.monthly_reports_report(parse_case_rows(raw_frame(spark, rows))))
    assert ma[7][2:] == (2.0, 2.38)  # 19/8 = 2.375 rounds up


def test_date_rule(spark):
    texts = ["2024-02-29", " 2024-02-29 ", "2/29/2024", "01/02/2024", "2024-02-30", "2024", "N/A", "",
             None, "2024-02-03 10:00", "2024-02-03T10:00:00.000", "20240203", "13/01/2024", "\t2024-02-29",
             "1919-05-01", "0000-01-01", "2/29/2023", "2/29/2024", "12/31/0000", "9999-12-31"]
    from casebook.functions.dates import parse_case_date

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_case_date("t")).collect()]
    assert got == [d("2024-02-29"), d("2024-02-29"), d("2024-02-29"), d("2024-01-02")] + [None] * 10 + [
        d("1919-05-01"), None, None, d("2024-02-29"), None, d("9999-12-31")]


REPORT_NAMES = [
    "kpi", "monthly_reports", "monthly_reports_with_anomaly", "time_to_located_histogram",
    "demographics_misstype", "demographics_sex", "demographics_race", "time_to_located_by_race",
    "time_to_located_by_sex", "time_to_located_by_misstype", "ncic_acic_status",
]


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_sql_statement(spark, sf01, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(rows_of(job(spark, sf01)), duck_rows(sql, sf01))


def test_reports_add_up(spark, sf01):
    total = rows_of(reports.kpi(spark, sf01))[0][0]
    hist = rows_of(reports.time_to_located_histogram(spark, sf01))
    assert sum(r[1] for r in hist) == total
    for name in ["time_to_located_by_race", "time_to_located_by_sex", "time_to_located_by_misstype"]:
        assert sum(r[2] for r in rows_of(getattr(reports, name)(spark, sf01))) == total
    monthly = {r[0]: r[1] for r in rows_of(reports.monthly_reports(spark, sf01))}
    for r in rows_of(reports.demographics_sex(spark, sf01)):
        assert sum(r[1:]) == monthly[r[0]]


def test_repartitioning_changes_nothing(spark, sf01):
    from casebook.plans.cases import parsed_cases

    base = parsed_cases(spark, sf01)
    a = rows_of(reports.monthly_reports_with_anomaly_report(base))
    b = rows_of(reports.monthly_reports_with_anomaly_report(base.repartition(13, F.rand(7))))
    assert a == b


def test_rows_without_dates_or_labels(spark):
    rows = [[f"r{i}", f"i{i}"] + [None] * 11 for i in range(3)]
    parsed = parse_case_rows(raw_frame(spark, rows))
    assert rows_of(reports.kpi_report(parsed)) == [(3, None, 0.0)]
    assert rows_of(reports.monthly_reports_report(parsed)) == []
    assert rows_of(reports.demographics_race_report(parsed)) == []
    assert rows_of(reports.time_to_located_histogram_report(parsed)) == [("Unknown/Invalid", 3, 100.0)]
    for build, label in [(reports.time_to_located_by_race_report, "Unknown"),
                         (reports.time_to_located_by_sex_report, "Unknown"),
                         (reports.time_to_located_by_misstype_report, "Unknown")]:
        assert rows_of(build(parsed)) == [("Unknown/Invalid", label, 3)]
    assert [r[1:] for r in rows_of(reports.ncic_acic_status_report(parsed))] == [(0, 0)] * 4


def test_a_text_that_ends_in_a_line_break_is_no_date(spark):
    from casebook.functions.dates import parse_case_date

    texts = ["2024-02-29\n", "2/29/2024\n", "2024-02-29\r\n", "2024-02-29 "]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_case_date("t")).collect()]
    assert [d is not None for d in found] == [False, False, False, True]


def test_enriched_rows_edge(edge):
    got = {r[0]: r[5:] for r in rows_of(enrich_case_rows(edge))}
    assert enrich_case_rows(edge).count() == len(EDGE)
    yes_no = (True, False, True, False)
    assert {k: got[k] for k in ("r02", "r05", "r10", "r12", "r13")} == {
        "r02": (1, "0-1d", "resolved", "Juvenile", "Female", "Non-Hispanic White", *yes_no),
        "r05": (8, "8-20d", "resolved", "Unknown", "Unknown", "Asian / Pacific Islander", None, None, None, None),
        "r10": (None, "Still Missing", "open", "Juvenile", "Female", "American Indian / Alaskan Native", *yes_no),
        "r12": (-2, "Unknown/Invalid", "invalid", "Unknown", "Unknown", "Unknown", *[False] * 4),
        "r13": (None, "Unknown/Invalid", "invalid", "Adult", "Male", "Unknown", *[False] * 4),
    }


def test_open_backlog_edge(spark, tmp_path):
    raw_frame(spark, EDGE).write.parquet(f"{tmp_path}/missing_persons.parquet")
    assert sorted(rows_of(analysis.monthly_open_backlog(spark, str(tmp_path)))) == [
        (d("2023-11-01"), 1, 3, 2),
        (d("2023-12-01"), 1, 1, 1),
        (d("2024-01-01"), 2, 2, 1),
        (d("2024-02-01"), 3, 3, 2),
        (d("2024-03-01"), 1, 3, 4),  # one located before last seen, and one located on the month's last day
    ]
