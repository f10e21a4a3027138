"""Jobs that keep tables of their own, on input tables without rows."""

import os

import pyarrow.parquet as pq
import pytest

from casebook.plans import ingest, models, nightly
from casebook.streaming import jobs as streaming

JOBS = [
    ingest.ingest_export_files, ingest.incremental_case_load, ingest.write_case_layout, nightly.nightly_case_refresh,
    models.located_within_30d_model, models.located_within_30d_model_evaluation, streaming.streaming_monthly_counts,
    streaming.streaming_kpi, streaming.streaming_case_upserts, streaming.streaming_export_ingest, streaming.streaming_daily_intake,
    streaming.streaming_anomaly_alerts,
]


@pytest.fixture(scope="module")
def empty_tables(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("missing_persons", "case_updates", "export_lines", "person_sheets", "precincts"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")).slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_rows_give_the_usual_columns(spark, sf001, empty_tables, job):
    out = job(spark, empty_tables)
    assert out.columns == job(spark, sf001).columns
    rows = out.collect()
    # Headline figures and published reports have their rows in any case.
    assert not rows or job in (streaming.streaming_kpi, nightly.nightly_case_refresh)
