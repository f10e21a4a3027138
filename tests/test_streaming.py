"""Streaming jobs: after everything has arrived they equal the batch results,
whatever the arrival order, with repeated files, and across a restart."""

import os
import shutil
import tempfile

import pandas as pd
import pytest

from casebook.plans import ingest
from casebook.streaming import jobs
from tests.helpers import assert_same_rows, duck_rows, rows_of

STREAMED = {
    "streaming_monthly_counts": "missing_persons",
    "streaming_kpi": "missing_persons",
    "streaming_anomaly_alerts": "missing_persons",
    "streaming_daily_intake": "missing_persons",
    "streaming_case_upserts": "case_updates",
    "streaming_export_ingest": "export_lines",
}


def _split_tables(src: str, dst: str, table: str, parts: int, upto: int | None = None, repeat: bool = True):
    """Copy the fixed tables and write `table` as a folder of part files, last
    rows first (late arrivals), with one part written twice when `repeat`."""
    for name in ["missing_persons", "case_updates", "export_lines", "precincts"]:
        if name != table and not os.path.exists(os.path.join(dst, f"{name}.parquet")):
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    df = pd.read_parquet(os.path.join(src, f"{table}.parquet"))
    chunks = [df.iloc[i::parts] for i in range(parts)][::-1]  # lines of one export file land apart
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks[:upto]):
        chunk.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)
    if repeat and table == "export_lines" and upto is None:
        chunks[0].to_parquet(os.path.join(folder, "part-again.parquet"), index=False)


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_stream_equals_batch_with_restart(spark, sf001, name):
    table = STREAMED[name]
    work = tempfile.mkdtemp(prefix="casebook-stream-")
    spark.conf.set("casebook.stream.maxFilesPerTrigger", "2")
    try:
        _split_tables(sf001, work, table, parts=6, upto=3)
        getattr(jobs, name)(spark, work)  # first half arrives, then the job stops
        _split_tables(sf001, work, table, parts=6)
        got = rows_of(getattr(jobs, name)(spark, work))  # restart from the checkpoint
    finally:
        spark.conf.unset("casebook.stream.maxFilesPerTrigger")
    expected = duck_rows(getattr(jobs, name.upper() + "_SQL"), sf001)
    assert_same_rows(got, expected)


def test_streaming_jobs_on_plain_tables(spark, sf01):
    for name in ["streaming_monthly_counts", "streaming_kpi"]:
        assert_same_rows(rows_of(getattr(jobs, name)(spark, sf01)), duck_rows(getattr(jobs, name.upper() + "_SQL"), sf01))


def test_upserts_ignore_sets_without_a_known_field(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(rows_of(jobs.streaming_case_upserts(spark, odd)), duck_rows(jobs.STREAMING_CASE_UPSERTS_SQL, odd))


@pytest.mark.parametrize("job, sql", [
    (jobs.streaming_case_upserts, jobs.STREAMING_CASE_UPSERTS_SQL),
    (ingest.incremental_case_load, ingest.INCREMENTAL_CASE_LOAD_SQL),
])
def test_rows_exported_between_runs_count(spark, sf001, job, sql):
    work = tempfile.mkdtemp(prefix="casebook-exports-")
    _split_tables(sf001, work, "missing_persons", parts=2, upto=1)
    before = job(spark, work).count()
    _split_tables(sf001, work, "missing_persons", parts=2)
    after = rows_of(job(spark, work))
    assert before < len(after)
    assert_same_rows(after, duck_rows(sql, sf001))
