"""Wider reporting, precinct, registry and quality jobs against SQL statements,
plus the accuracy promises of the approximate jobs."""

import os

import pandas as pd
import pytest

from casebook.plans import analysis, approx, precincts, quality, registry
from tests.helpers import assert_same_rows, duck_rows, rows_of

CHECKED = [
    (analysis, n) for n in [
        "reporting_lag_histogram", "open_case_aging", "monthly_open_backlog", "resolution_cohorts",
        "median_days_by_category", "days_missing_quantiles", "monthly_median_days_missing",
        "time_to_located_survival", "time_to_located_cube", "sex_by_race_crosstab", "race_mix_by_year",
        "kpi_by_year", "anomalous_months", "weekly_reports", "reports_by_weekday", "year_over_year_monthly",
        "monthly_seasonality", "reporting_gaps", "juvenile_share_trend", "late_arriving_reports",
        "multi_person_incidents",
    ]
] + [
    (precincts, n) for n in [
        "kpi_by_precinct", "monthly_reports_by_precinct", "monthly_reports_by_district", "precinct_anomaly_scores",
        "top_precincts_by_reports",
        "district_summary", "reports_outside_precinct_life",
    ]
] + [
    (registry, n) for n in [
        "monthly_registry_status", "registry_entered_cleared_crosstab", "registry_flag_audit",
        "registry_clearance_by_bucket", "ncic_acic_status_by_precinct",
    ]
] + [
    (quality, n) for n in [
        "column_quality_profile", "date_parse_failures", "raw_category_values", "unmapped_category_values",
    ]
]


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_matches_sql_statement(spark, sf01, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(rows_of(job(spark, sf01)), duck_rows(sql, sf01))


def test_odd_tables_match_sql_statements(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for module, name in CHECKED[:8]:
        sql = getattr(module, name.upper() + "_SQL")
        assert_same_rows(rows_of(getattr(module, name)(spark, odd)), duck_rows(sql, odd))


def _exact_spans(tables_dir):
    rows = duck_rows(
        "WITH p AS (" + analysis.PARSED_CASES_SQL + ") SELECT d_located - d_last_seen AS days, "
        "nullif(upper(trim(precinct, ' ')), '') AS precinct FROM p WHERE d_located >= d_last_seen",
        tables_dir,
    )
    return pd.DataFrame(rows, columns=["days", "precinct"])


def _rank_ok(values, est, target_rank, tol):
    below = (values < est).sum()
    upto = (values <= est).sum()
    return est in set(values) and below - tol <= target_rank <= upto + tol


def test_approx_quantiles_within_rank_error(spark, sf01):
    spans = _exact_spans(sf01)
    vals = spans.days.to_numpy()
    n = len(vals)
    for q, est in rows_of(approx.approx_days_missing_quantiles(spark, sf01)):
        assert _rank_ok(vals, est, q * n, 0.01 * n)


def test_approx_median_by_precinct_within_rank_error(spark, sf01):
    spans = _exact_spans(sf01)
    got = rows_of(approx.approx_median_days_by_precinct(spark, sf01))
    for precinct, resolved, est in got:
        g = spans[spans.precinct.isna()] if precinct is None else spans[spans.precinct == precinct]
        vals = g.days.to_numpy()
        assert resolved == len(vals)
        assert _rank_ok(vals, est, 0.5 * len(vals), max(1.0, 0.01 * len(vals)))


def test_approx_distinct_incidents_error(spark, sf01):
    exact = dict(duck_rows(
        "WITH p AS (" + analysis.PARSED_CASES_SQL + ") SELECT CAST(date_trunc('month', reported_on) AS DATE), "
        "count(DISTINCT incident_num) FROM p WHERE reported_on IS NOT NULL AND incident_num IS NOT NULL GROUP BY 1",
        sf01,
    ))
    got = dict(rows_of(approx.approx_distinct_incidents_by_month(spark, sf01)))
    assert got.keys() == exact.keys()
    errs = [abs(got[m] - exact[m]) / exact[m] for m in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_frequent_race_values(spark, sf01):
    exact = duck_rows("SELECT race, count(*) FROM missing_persons GROUP BY race", sf01)
    n = sum(c for _, c in exact)
    got = dict(rows_of(approx.approx_frequent_race_values(spark, sf01)))
    for value, count in exact:
        if count >= 0.01 * n:
            assert value in got
        if count < 0.005 * n:
            assert value not in got
        if value in got:
            assert abs(got[value] - count) <= 0.001 * n
