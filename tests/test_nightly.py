"""The nightly refresh: one run, several runs and repeated runs give the same table."""

import uuid

import pytest
from pyspark.sql import functions as F

from casebook.operators.versions import apply_updates
from casebook.plans import nightly
from casebook.plans.ingest import incremental_case_load
from casebook.sources import tables
from casebook.sources.store import store_for
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def expected(spark, sf001):
    loaded = incremental_case_load(spark, sf001)
    return rows_of(apply_updates(loaded, tables.case_updates(spark, sf001)))


def test_one_run_then_nothing_new(spark, sf001, expected):
    assert_same_rows(rows_of(nightly.nightly_case_refresh(spark, sf001)), expected)
    store = store_for(spark, "nightly_cases", sf001)
    version = store.current()
    assert_same_rows(rows_of(nightly.nightly_case_refresh(spark, sf001)), expected)
    assert store.current() == version
    kpi = store_for(spark, "nightly_reports/kpi", sf001)
    assert kpi.read().first()["total_reports"] == len(expected) and kpi.latest_commit()["run_id"] == version


def test_split_into_runs(spark, sf001, expected):
    """Amendments come before their records, later ones before earlier ones, case rows and files in two parts."""
    cases, lines, updates = (f(spark, sf001) for f in (tables.missing_persons, tables.export_lines, tables.case_updates))
    store = store_for(spark, "nightly_split", uuid.uuid4().hex)
    nightly.merge_arrivals(store, cases.limit(100), lines.where("line_no < 4"), updates.where("update_id % 3 = 2"))
    nightly.merge_arrivals(store, cases, lines.where("line_no < 4"), updates.where("update_id % 3 > 0"))
    version = nightly.merge_arrivals(store, cases, lines, updates)
    stored = spark.read.parquet(f"{version}/cases")
    assert_same_rows(rows_of(nightly.current_cases(stored).select(*nightly.CASE_COLUMNS, "last_update_at")), expected)
    assert spark.read.parquet(f"{version}/amendments").count() == updates.select(F.count_distinct("update_id")).first()[0]


def test_case_rows_and_lines_replaced_by_as_many_others(spark, sf001, expected):
    cases, lines, updates = (f(spark, sf001) for f in (tables.missing_persons, tables.export_lines, tables.case_updates))
    half = F.pmod(F.xxhash64("missing_per_rec", "extracted_at"), F.lit(2))
    halves = [cases.distinct().where(half == k) for k in (0, 1)]
    fewer = min(h.count() for h in halves)
    first = halves[0].orderBy("missing_per_rec", "extracted_at").limit(fewer)
    store = store_for(spark, "nightly_replaced", uuid.uuid4().hex)
    nightly.merge_arrivals(store, first, lines.where("line_no % 2 = 0"), updates)
    nightly.merge_arrivals(store, halves[1], lines.where("line_no % 2 = 1"), updates)
    version = nightly.merge_arrivals(store, halves[0], lines.where("line_no % 2 = 0"), updates)
    stored = spark.read.parquet(f"{version}/cases")
    assert_same_rows(rows_of(nightly.current_cases(stored).select(*nightly.CASE_COLUMNS, "last_update_at")), expected)
