"""Forecast and case model, judged on held-out data."""

import datetime as dt
import math

from pyspark.sql import functions as F

from casebook.operators.versions import latest_versions
from casebook.plans import models
from casebook.plans.cases import parse_case_rows, parsed_cases
from casebook.sources import tables


def test_forecast_backtest_beats_flat_mean(spark, sf01):
    series = models.plausible_monthly_series(parsed_cases(spark, sf01)).cache()
    last = series.agg(F.max("mon")).first()[0]
    cut = F.add_months(F.lit(last), -12)
    train = series.where(F.col("mon") <= cut)
    test = series.where(F.col("mon") > cut)
    joined = models.forecast_series(train).join(test, "mon").toPandas()
    assert len(joined) == 12
    mape = (abs(joined.forecast - joined.reports) / joined.reports).mean()
    flat = train.where(F.col("mon") > F.add_months(cut, -12)).agg(F.avg("reports")).first()[0]
    flat_mape = (abs(flat - joined.reports) / joined.reports).mean()
    assert mape < 0.15
    assert mape <= flat_mape
    inside = ((joined.lower <= joined.reports) & (joined.reports <= joined.upper)).mean()
    assert inside >= 0.6


def test_forecast_job_shape(spark, sf001):
    out = models.report_volume_forecast(spark, sf001).collect()
    assert len(out) == 12
    assert all(r.lower <= r.forecast <= r.upper for r in out)
    months = [r.mon for r in out]
    assert months == sorted(months)


def test_case_model_beats_the_best_constant_on_later_months(spark, sf01):
    bands = models.located_within_30d_model_evaluation(spark, sf01).toPandas()
    cases, located = bands.cases.sum(), bands.located.sum()
    base = located / cases
    constant = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert (bands.log_loss * bands.cases).sum() / cases <= 0.9 * constant
    assert abs((bands.mean_predicted * bands.cases).sum() / cases - base) < 0.01


def test_outcomes_count_cases_open_at_month_starts(spark):
    rows = [  # reported, last seen, located
        ("2024-01-01", "2024-01-01", "2024-02-01"),  # open on 1 January, located 31 days later
        ("2024-01-02", "2024-01-01", "2024-03-02"),  # open on 1 February (30 days) and 1 March
        ("2024-02-20", "2024-02-10", None),  # open on 1 March
        (None, "2024-01-01", None), ("2024-01-01", None, None),
    ]
    parsed = spark.createDataFrame(rows, "reported_on string, d_last_seen string, d_located string").selectExpr(
        "date(reported_on) AS reported_on", "date(d_last_seen) AS d_last_seen", "date(d_located) AS d_located",
        "'' AS misstype", "'' AS sex", "'' AS race", "'' AS ethnicity")
    found = models.open_case_outcomes(parsed, dt.date(2024, 3, 1)).groupBy("label").agg(F.sum("cases")).collect()
    assert dict(map(tuple, found)) == {0.0: 2.0, 1.0: 2.0}


def test_case_model_scores_every_open_record(spark, sf001):
    out = models.located_within_30d_model(spark, sf001)
    current = parse_case_rows(latest_versions(tables.missing_persons(spark, sf001)))
    open_count = current.where(F.col("d_last_seen").isNotNull() & F.col("d_located").isNull()).count()
    rows = out.collect()
    assert len(rows) == open_count
    assert all(0.0 <= r.p_located_within_30d <= 1.0 for r in rows)
