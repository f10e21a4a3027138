"""Calendar series: count by period, fill empty periods, trailing statistics.

Gap filling works on the aggregate, never on detail rows: after counting per
period, each observed period is paired with the next observed one (``lead``)
and the periods in between are generated with ``sequence``. That scans the
source once and needs no spine join. The windows that do this and the trailing
statistics run on one row per period (a few thousand at most), optionally
partitioned by series keys, so many series are computed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numbers import round_ratio

_STEPS = {"month": "INTERVAL 1 MONTH", "week": "INTERVAL 7 DAYS"}


def fill_period_gaps(
    agg: DataFrame,
    period_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    step: str = "month",
) -> DataFrame:
    """Add a zero row for every missing period between the first and last
    observed period of each series (series identified by `keys`). A row with
    a null period generates no rows, so it drops out here."""
    obs = "_observed_period"
    w = Window.partitionBy(*keys).orderBy(obs) if keys else Window.orderBy(obs)
    nxt = F.lead(obs).over(w)
    last = (
        F.coalesce(F.add_months(nxt, -1), F.col(obs))
        if step == "month"
        else F.coalesce(F.date_sub(nxt, 7), F.col(obs))
    )
    spread = agg.withColumnRenamed(period_col, obs).withColumn("_last_period", last)
    exploded = spread.withColumn(
        period_col, F.explode(F.sequence(F.col(obs), F.col("_last_period"), F.expr(_STEPS[step])))
    )
    on_obs = F.col(period_col) == F.col(obs)
    return exploded.select(
        *keys,
        period_col,
        *[F.when(on_obs, F.col(v)).otherwise(F.lit(0)).cast("long").alias(v) for v in value_cols],
    )


def period_counts(
    df: DataFrame,
    period: Column,
    period_col: str = "mon",
    keys: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Rows per (keys, period) as `reports`, plus optional extra aggregates.

    Rows whose period is null form one null-period group per series, which is
    kept: gap filling drops it for free, and callers that report the groups
    directly drop it themselves. A filter on the derived period placed before
    grouping would evaluate the period expression (a parsed date) a second
    time on every row, and Catalyst pushes a filter on a grouping key below
    the aggregate, so the cheap place to drop it is after the gap fill.
    """
    return (
        df.withColumn(period_col, period)
        .groupBy(*keys, period_col)
        .agg(F.count(F.lit(1)).alias("reports"), *extra)
    )


def trailing_window(order_col: str, n: int, keys: Sequence[str] = ()) -> Window:
    """This row and the n - 1 rows before it, in order, within each series."""
    base = Window.partitionBy(*keys) if keys else Window
    return base.orderBy(order_col).rowsBetween(1 - n, 0)


def trailing_mean(value: str, order_col: str, n: int, keys: Sequence[str] = ()) -> Column:
    """Mean of a whole-number column over a trailing frame, rounded half away
    from zero to 2 places from the exact quotient."""
    w = trailing_window(order_col, n, keys)
    return round_ratio(F.sum(value).over(w), F.count(value).over(w))


def trailing_stats(value: str, order_col: str, n: int, keys: Sequence[str] = ()) -> list[Column]:
    """[mean, sample deviation, z-score] over a trailing frame, rounded to 2 places.

    z uses the unrounded mean and deviation and is null when the deviation is
    null (one-row frame) or zero. The row lies in its own frame.
    """
    w = trailing_window(order_col, n, keys)
    mean = F.avg(F.col(value).cast("double")).over(w)
    sd = F.stddev_samp(F.col(value).cast("double")).over(w)
    z = F.when(sd != 0, (F.col(value) - mean) / sd)
    return [
        round_ratio(F.sum(value).over(w), F.count(value).over(w)),
        F.round(sd, 2),
        F.round(z, 2) + F.lit(0.0),
    ]


def monthly_series(cases: DataFrame, keys: Sequence[str] = (), date_col: str = "reported_on") -> DataFrame:
    """Gap-filled monthly report counts per series: (keys..., mon, reports)."""
    agg = period_counts(cases, F.trunc(F.col(date_col), "month"), "mon", keys)
    return fill_period_gaps(agg, "mon", ["reports"], keys)


def month_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """One row: the months of the earliest and latest non-null date (nulls when none)."""
    return df.agg(
        F.trunc(F.min(date_col), "month").alias("min_mon"),
        F.trunc(F.max(date_col), "month").alias("max_mon"),
    )


def month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """One row per month from the earliest to the latest date's month (no rows
    when there is no date). The bounds are one aggregated row, expanded with
    `sequence`, so the spine costs one pass over the date column."""
    return month_bounds(df, date_col).select(
        F.explode(F.sequence("min_mon", "max_mon", F.expr("INTERVAL 1 MONTH"))).alias("mon")
    )


def monthly_breakdown(df: DataFrame, date_col: str, label: Column, labels: Sequence[str],
                      names: Sequence[str] | None = None) -> DataFrame:
    """Per month (every month from first to last, zeros filled) one count column
    per fixed label. Counts are aggregated per month before any gap is filled,
    so detail rows never meet the month spine."""
    names = list(names or labels)
    counts = df.groupBy(F.trunc(F.col(date_col), "month").alias("mon")).agg(
        *[F.count_if(label == F.lit(v)).alias(n) for v, n in zip(labels, names)]
    )
    return fill_period_gaps(counts, "mon", names)
