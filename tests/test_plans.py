"""Physical plans of the published reports: one scan of the case table, only
the columns each report reads, and no Python evaluation on the data path."""

import contextlib
import io
import re

import pytest

from casebook.plans import reports

# Raw columns each report needs (everything else must be pruned from the scan).
READS = {
    "kpi": {"date_last_seen", "date_located"},
    "monthly_reports": {"reported_on"},
    "monthly_reports_with_anomaly": {"reported_on"},
    "time_to_located_histogram": {"date_last_seen", "date_located"},
    "demographics_misstype": {"reported_on", "misstype"},
    "demographics_sex": {"reported_on", "sex"},
    "demographics_race": {"reported_on", "race", "ethnicity"},
    "time_to_located_by_race": {"date_last_seen", "date_located", "race", "ethnicity"},
    "time_to_located_by_sex": {"date_last_seen", "date_located", "sex"},
    "time_to_located_by_misstype": {"date_last_seen", "date_located", "misstype"},
    "ncic_acic_status": {"ncic_entered", "ncic_cleared", "acic_entered", "acic_cleared"},
}


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue().split("== Physical Plan ==")[1]


@pytest.mark.parametrize("name", sorted(READS))
def test_report_plan(spark, sf001, name):
    plan = physical_plan(getattr(reports, name)(spark, sf001))
    scans = re.findall(r"FileScan parquet .*?ReadSchema: struct<([^>]*)>", plan)
    assert len(scans) == 1, plan
    read = {field.split(":")[0] for field in scans[0].split(",")}
    assert read == READS[name]
    assert "EvalPython" not in plan and "PythonUDF" not in plan
