"""When the reporting of a precinct moved to a lasting new level."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import month_start, utc_date
from casebook.functions.labels import precinct_key
from casebook.plans.cases import current_case_rows
from casebook.sources import tables
from casebook.sources.store import RoundTables

SHORTEST = 6  # months of a period
_EQUAL = 1e-9  # costs closer than this, relative to their size, are ties


def best_division(counts: np.ndarray, days: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First months of the periods that describe a series of counts best.

    Each period has one rate per day, and the counts are taken as Poisson. A
    division costs 2 ln(n) per period and twice the log likelihood lost against
    a rate of its own for each month. The cheapest of all divisions is found from
    the best ones of all shorter series; ties go to fewer periods, then to the
    earlier start where two first differ.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    reports, length = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, days))
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * n
    price = np.full(n + 1, np.inf)
    price[0] = 0.0
    for end in range(shortest, n + 1):
        total, span = reports[end] - reports[: end - shortest + 1], length[end] - length[: end - shortest + 1]
        cost = price[: end - shortest + 1] + 2 * log(n) - 2 * total * np.log(np.maximum(total, 1) / span)
        least = cost.min()
        near = np.flatnonzero(cost <= least + _EQUAL * max(1.0, abs(least)))
        periods, starts = min((best[s][1] + 1, best[s][2] + [int(s)]) for s in near)
        best[end], price[end] = (least, periods, starts), least
    return best[n][2]


def level_periods(monthly: DataFrame) -> DataFrame:
    """Periods of lasting levels from counts per precinct and month.

    `monthly` has precinct, mon and reports for the months that have any. All
    series run from the first to the last month of any precinct, so one group
    holds a number for each of these months at most.
    """
    first, last = monthly.agg(F.min("mon"), F.max("mon")).first()
    months = pd.period_range(first, last, freq="M") if first else pd.PeriodIndex([], freq="M")
    days = months.days_in_month.to_numpy()

    def divided(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(months), np.int64)
        counts[pd.PeriodIndex(pd.to_datetime(series.mon), freq="M").astype("int64") - months[0].ordinal] = series.reports
        starts = best_division(counts, days)
        reports, span = np.add.reduceat(counts, starts), np.add.reduceat(days, starts)
        rate = reports / span
        before = np.concatenate([[0.0], rate[:-1]])
        change = [100 * (new - old) / old if old else None for new, old in zip(rate, before)]
        ends = [*starts[1:], len(months)]
        return pd.DataFrame({
            "precinct": series.precinct.iloc[0], "from_mon": [months[s].start_time.date() for s in starts],
            "to_mon": [months[e - 1].start_time.date() for e in ends], "reports": reports, "reports_per_day": rate,
            "change_pct": pd.Series(change, dtype="float64")})

    return monthly.groupBy("precinct").applyInPandas(
        divided, "precinct string, from_mon date, to_mon date, reports long, reports_per_day double, change_pct double")


def plausible_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each record whose report date is at most ten years before its export, with its precinct key."""
    current = current_case_rows(tables.missing_persons(spark, tables_dir), ["reported_on", "precinct"])
    exported = utc_date("extracted_at")
    return current.where(F.col("reported_on").between(F.add_months(exported, -120), exported)).withColumn(
        "precinct", precinct_key("precinct"))


def precinct_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: periods of lasting levels of reporting for each precinct, and the change from one to the next."""
    monthly = plausible_reports(spark, tables_dir).groupBy("precinct", month_start("reported_on").alias("mon")).agg(
        F.count(F.lit(1)).alias("reports"))
    return level_periods(RoundTables(spark, "precinct-months").cut(monthly))
