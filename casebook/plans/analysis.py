"""Wider reporting over the parsed case view: lags, backlog, cohorts, medians
and quantiles, survival, cubes, crosstabs, per-year figures and calendar series.

Like the published reports, each is one scan with partial aggregation; any
window runs on aggregated rows (one per period, label or distinct day value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.dates import utc_date
from casebook.functions.labels import (
    BUCKET_LABELS,
    RACE_LABELS,
    UNKNOWN_INVALID,
    days_bucket,
    duration_bucket,
    misstype_category,
    race_category,
    sex_category,
    span_days,
)
from casebook.functions.numbers import round_ratio
from casebook.operators.aggregates import headline_figures, resolved_days, sort_by_labels, with_share
from casebook.operators.series import (
    fill_period_gaps,
    monthly_series,
    period_counts,
    trailing_mean,
)
from casebook.plans.cases import (
    BUCKET_SQL,
    current_case_rows,
    LATEST_PARSED_SQL,
    MISSTYPE_SQL,
    MONTHLY_SERIES_SQL,
    PARSED_CASES_SQL,
    RACE_SQL,
    SEX_SQL,
    days_bucket_sql,
    mean_sql,
    parsed_cases,
    pct_sql,
    signed_pct_sql,
)
from casebook.plans.reports import MONTHLY_REPORTS_WITH_ANOMALY_SQL, monthly_reports_with_anomaly_report
from casebook.sources import tables

# Quantiles reported by the quantile jobs.
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def _latest_parsed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return current_case_rows(tables.missing_persons(spark, tables_dir), columns)


# ---------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------


def reporting_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: days from last seen to reported, in the duration buckets, with shares of all rows."""
    p = parsed_cases(spark, tables_dir)
    lag = span_days("d_last_seen", "reported_on")
    counts = (
        p.select(F.coalesce(days_bucket(lag), F.lit(UNKNOWN_INVALID)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return sort_by_labels(with_share(counts, "count", "pct_of_total"), "bucket", BUCKET_LABELS)


# Default date for open_case_aging.
AGING_DATE = dt.date(2025, 1, 1)


def open_case_aging(spark: SparkSession, tables_dir: str, at: dt.date = AGING_DATE) -> DataFrame:
    """Job: records open at a date, by how long they have been open."""
    p = _latest_parsed(spark, tables_dir, "date_last_seen", "date_located")
    d = F.lit(at)
    open_at = (F.col("d_last_seen") <= d) & (F.col("d_located").isNull() | (F.col("d_located") > d))
    # Records not open get a null bucket, dropped after aggregation.
    return (
        p.groupBy(F.when(open_at, days_bucket(F.datediff(d, F.col("d_last_seen")))).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("open_cases"),
             F.min(F.when(open_at, F.col("d_last_seen"))).alias("oldest_last_seen"))
        .where(F.col("oldest_last_seen").isNotNull())
        .transform(lambda df: sort_by_labels(df, "bucket", BUCKET_LABELS))
    )


def monthly_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: records open at each month end, opened and closed in the month.

    One pass over the current records: each record yields up to three monthly
    events (reported, last seen, located), summed per month. Open counts are
    then a running sum of the monthly flows (+1 in the month last seen, -1 in
    the month located) instead of a months x records comparison; flows from
    before the first reported month are carried in. Only the per-month rows
    reach the windows.
    """
    p = _latest_parsed(spark, tables_dir, "reported_on", "date_last_seen", "date_located")
    seen, loc = F.col("d_last_seen"), F.col("d_located")
    valid = seen.isNotNull() & F.coalesce(loc >= seen, F.lit(True))

    def event(mon, reports=0, opened=0, in_flow=None, closed=0):
        return F.struct(
            mon.alias("mon"), F.lit(reports).alias("reports"), F.lit(opened).alias("opened"),
            (F.lit(0) if in_flow is None else in_flow.cast("int")).alias("in_flow"), F.lit(closed).alias("closed"),
        )

    events = F.array(
        event(F.trunc("reported_on", "month"), reports=1),
        event(F.trunc(seen, "month"), opened=1, in_flow=valid),
        F.when(loc >= seen, event(F.trunc(loc, "month"), closed=1)),
    )
    months = (
        p.select(F.explode(F.array_compact(events)).alias("e"))
        .where(F.col("e.mon").isNotNull())
        .groupBy(F.col("e.mon").alias("mon"))
        .agg(*[F.sum(f"e.{c}").alias(c) for c in ("reports", "opened", "in_flow", "closed")])
    )
    filled = fill_period_gaps(months, "mon", ["reports", "opened", "in_flow", "closed"])
    whole = Window.partitionBy()
    reported = F.when(F.col("reports") > 0, F.col("mon"))
    running = Window.orderBy("mon").rowsBetween(Window.unboundedPreceding, 0)
    return (
        filled.select(
            "mon", "opened", "closed",
            F.sum(F.col("in_flow") - F.col("closed")).over(running).alias("open_at_month_end"),
            F.min(reported).over(whole).alias("_first"),
            F.max(reported).over(whole).alias("_last"),
        )
        .where(F.col("mon").between(F.col("_first"), F.col("_last")))
        .select("mon", F.col("open_at_month_end").cast("long"), F.col("opened").cast("long"),
                F.col("closed").cast("long"))
        .orderBy("mon")
    )


def resolution_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per reported month, cases located within 1, 7, 30 and 90 days."""
    p = parsed_cases(spark, tables_dir)
    days = span_days("d_last_seen", "d_located")
    within = {n: F.count_if((days >= 0) & (days <= n)).alias(f"within_{n}d") for n in (1, 7, 30, 90)}
    agg = period_counts(
        p, F.trunc("reported_on", "month"), "mon",
        extra=[*within.values(),
               F.count_if(F.col("d_last_seen").isNotNull() & F.col("d_located").isNull()).alias("still_missing"),
               F.count("mon").alias("dated")],
    ).where(F.col("dated") > 0)  # a filter on mon would parse the dates again before grouping
    return agg.select(
        "mon", "reports", "within_1d", "within_7d", "within_30d", "within_90d", "still_missing",
        round_ratio("within_30d", "reports", multiplier=100).alias("pct_within_30d"),
    ).orderBy("mon")


def median_days_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: rows, resolved rows and median days to located per label of each dimension.

    Each row is expanded to its three (dimension, label) pairs inside the scan
    stage and aggregated once, instead of three scans.
    """
    p = parsed_cases(spark, tables_dir)
    pairs = F.array(
        F.struct(F.lit("misstype").alias("dimension"), misstype_category("misstype").alias("category")),
        F.struct(F.lit("sex").alias("dimension"), sex_category("sex").alias("category")),
        F.struct(F.lit("race").alias("dimension"), race_category("race", "ethnicity").alias("category")),
    )
    days = resolved_days()
    return (
        p.select(days.alias("days"), F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.dimension").alias("dimension"), F.col("pair.category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("days").alias("resolved"),
            F.percentile("days", F.lit(0.5)).cast("double").alias("median_days"),
        )
    )


def days_missing_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: exact interpolated quantiles of days to located over resolved rows."""
    p = parsed_cases(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    one = p.agg(F.percentile(resolved_days(), qs).alias("v"))
    return one.where(F.col("v").isNotNull()).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").cast("array<double>").alias("value")))
    )


def monthly_median_days_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: median and maximum days to located for resolved cases reported each month."""
    p = parsed_cases(spark, tables_dir)
    days = resolved_days()
    return (
        p.where(F.col("reported_on").isNotNull() & days.isNotNull())
        .groupBy(F.trunc("reported_on", "month").alias("mon"))
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.percentile(days, F.lit(0.5)).cast("double").alias("median_days"),
            F.max(days).alias("max_days"),
        )
        .orderBy("mon")
    )


# Censoring date for open records in the survival estimate.
SURVIVAL_CUTOFF = dt.date(2025, 6, 30)


def time_to_located_survival(spark: SparkSession, tables_dir: str, cutoff: dt.date = SURVIVAL_CUTOFF) -> DataFrame:
    """Job: product-limit (Kaplan-Meier) estimate of the share still missing after each day count.

    Records are reduced to one row per distinct time (events, censored), so
    the risk sets and the running product are windows over at most a few
    thousand rows.
    """
    p = _latest_parsed(spark, tables_dir, "date_last_seen", "date_located")
    seen, loc = F.col("d_last_seen"), F.col("d_located")
    # Excluded records (no last-seen date, located before last seen) get a null
    # time and are dropped after aggregation.
    timed = p.select(
        F.when(seen.isNotNull() & loc.isNull(), F.datediff(F.lit(cutoff), seen))
        .when(loc >= seen, F.datediff(loc, seen)).alias("t"),
        loc.isNotNull().alias("event"),
    )
    per_t = (
        timed.groupBy("t").agg(F.count_if("event").alias("events"), F.count(F.lit(1)).alias("n"), F.max("t").alias("timed"))
        .where(F.col("timed").isNotNull())
    )
    from_t = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up_to_t = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    risk = per_t.withColumn("at_risk", F.sum("n").over(from_t)).where(F.col("events") > 0)
    return risk.select(
        F.col("t").cast("int").alias("days"),
        F.col("at_risk").cast("long"),
        F.col("events").cast("long"),
        F.product(1 - F.col("events") / F.col("at_risk")).over(up_to_t).alias("survival"),
    ).orderBy("days")


def time_to_located_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: counts by bucket, sex label and missing-type label with every subtotal."""
    p = parsed_cases(spark, tables_dir)
    return (
        p.select(
            duration_bucket("d_last_seen", "d_located").alias("bucket"),
            sex_category("sex").alias("sex_category"),
            misstype_category("misstype").alias("misstype_category"),
        )
        .cube("bucket", "sex_category", "misstype_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sex_by_race_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: counts per (race label, sex label) with the share within the race label."""
    p = parsed_cases(spark, tables_dir)
    counts = (
        p.groupBy(race_category("race", "ethnicity").alias("race_category"), sex_category("sex").alias("sex_category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return with_share(counts, "count", "pct_of_race", ["race_category"]).transform(
        lambda df: sort_by_labels(df, "race_category", RACE_LABELS, "sex_category")
    )


def race_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: yearly share of reports per race label."""
    p = parsed_cases(spark, tables_dir).where(F.col("reported_on").isNotNull())
    counts = p.groupBy(
        F.year("reported_on").alias("report_year"), race_category("race", "ethnicity").alias("race_category")
    ).agg(F.count(F.lit(1)).alias("reports"))
    return with_share(counts, "reports", "pct_of_year", ["report_year"]).orderBy("report_year", "race_category")


def kpi_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: headline figures per report year (rows without a report date form one group)."""
    p = parsed_cases(spark, tables_dir).withColumn("report_year", F.year("reported_on"))
    return headline_figures(p, ["report_year"]).orderBy("report_year")


# ---------------------------------------------------------------------------
# Calendar series
# ---------------------------------------------------------------------------


def anomalous_months(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Job: months whose rounded z-score against the trailing 12 months reaches the threshold."""
    return anomalous_months_report(parsed_cases(spark, tables_dir), threshold)


def anomalous_months_report(parsed: DataFrame, threshold: float = 2.0) -> DataFrame:
    scores = monthly_reports_with_anomaly_report(parsed)
    z = F.col("zscore_12mo")
    return scores.where(z.isNotNull() & (F.abs(z) >= threshold)).select(
        "mon", "reports", "mean_12mo", "zscore_12mo",
        F.when(z > 0, "high").otherwise("low").alias("direction"),
    ).orderBy("mon")


def _week_start(d) -> F.Column:
    # Monday on or before the date: dayofweek is 1 for Sunday ... 7 for Saturday.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: gap-filled weekly counts (weeks start Monday) with trailing 4- and 13-week means."""
    p = parsed_cases(spark, tables_dir)
    agg = period_counts(p, _week_start(F.col("reported_on")), "week")
    series = fill_period_gaps(agg, "week", ["reports"], step="week")
    return series.select(
        "week", "reports",
        trailing_mean("reports", "week", 4).alias("ma_4wk"),
        trailing_mean("reports", "week", 13).alias("ma_13wk"),
    ).orderBy("week")


def reports_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: reports per weekday (1 = Monday ... 7 = Sunday) with shares."""
    p = parsed_cases(spark, tables_dir).where(F.col("reported_on").isNotNull())
    counts = p.groupBy(((F.dayofweek("reported_on") + 5) % 7 + 1).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("reports")
    )
    return with_share(counts, "reports", "pct_of_reports").orderBy("day_of_week")


def year_over_year_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: each month's reports against the same month a year before."""
    series = monthly_series(parsed_cases(spark, tables_dir))
    prev = F.lag("reports", 12).over(Window.orderBy("mon"))
    return series.withColumn("prev_year_reports", prev).select(
        "mon", "reports", "prev_year_reports",
        round_ratio(F.col("reports") - F.col("prev_year_reports"), "prev_year_reports", multiplier=100)
        .alias("yoy_pct"),
    ).orderBy("mon")


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: mean, max and min reports per calendar month across the series."""
    series = monthly_series(parsed_cases(spark, tables_dir))
    return (
        series.groupBy(F.month("mon").alias("month_of_year"))
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("reports").alias("_sum"),
            F.max("reports").alias("max_reports"),
            F.min("reports").alias("min_reports"),
        )
        .select("month_of_year", "months", round_ratio("_sum", "months").alias("mean_reports"),
                "max_reports", "min_reports")
        .orderBy("month_of_year")
    )


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: runs of consecutive months without reports inside the reported period."""
    series = monthly_series(parsed_cases(spark, tables_dir))
    idx = F.year("mon") * 12 + F.month("mon")
    zeros = series.where(F.col("reports") == 0).withColumn("_idx", idx)
    run = F.col("_idx") - F.row_number().over(Window.orderBy("mon"))
    return (
        zeros.withColumn("_run", run)
        .groupBy("_run")
        .agg(F.min("mon").alias("gap_start"), F.max("mon").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("months"))
        .select("gap_start", "gap_end", "months")
        .orderBy("gap_start")
    )


def juvenile_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: monthly share of juvenile reports, alone and over a trailing 12 months."""
    p = parsed_cases(spark, tables_dir)
    agg = p.groupBy(F.trunc("reported_on", "month").alias("mon")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(misstype_category("misstype") == "Juvenile").alias("juvenile"),
    )  # the null month (no report date) is dropped by the gap fill
    series = fill_period_gaps(agg, "mon", ["reports", "juvenile"])
    w = Window.orderBy("mon").rowsBetween(-11, 0)
    return series.select(
        "mon", "reports", "juvenile",
        round_ratio("juvenile", "reports", multiplier=100).alias("juvenile_pct"),
        round_ratio(F.sum("juvenile").over(w), F.sum("reports").over(w), multiplier=100).alias("juvenile_pct_12mo"),
    ).orderBy("mon")


# Days after the report date beyond which an export counts as late.
LATE_EXPORT_DAYS = 30


def late_arriving_reports(spark: SparkSession, tables_dir: str, threshold: int = LATE_EXPORT_DAYS) -> DataFrame:
    """Job: per reported month, reports exported more than `threshold` days after the report date."""
    p = parsed_cases(spark, tables_dir)
    lateness = F.datediff(utc_date("extracted_at"), F.col("reported_on"))
    return period_counts(
        p, F.trunc("reported_on", "month"), "mon",
        extra=[F.count_if(lateness > threshold).alias("late_reports"),
               F.max(lateness).alias("max_lateness_days"), F.count("mon").alias("dated")],
    ).where(F.col("dated") > 0).drop("dated").orderBy("mon")


def multi_person_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: incidents with two or more current records, their size, located count and juveniles."""
    p = _latest_parsed(spark, tables_dir, "incident_num", "reported_on", "date_located", "misstype").where(
        F.col("incident_num").isNotNull()
    )
    return (
        p.groupBy("incident_num")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count("d_located").alias("located"),
            F.min("reported_on").alias("first_reported"),
            F.count_if(misstype_category("misstype") == "Juvenile").alias("juveniles"),
        )
        .where(F.col("persons") >= 2)
    )




# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------


# Reporting-lag buckets with shares.
REPORTING_LAG_HISTOGRAM_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}),
b AS (SELECT coalesce({days_bucket_sql("reported_on - d_last_seen")}, 'Unknown/Invalid') AS bucket,
             count(*) AS count FROM p GROUP BY 1)
SELECT bucket, count, {pct_sql("count", "sum(count) OVER ()")} AS pct_of_total FROM b
"""

# Records open on 2025-01-01 by age bucket.
OPEN_CASE_AGING_SQL = f"""
WITH p AS ({LATEST_PARSED_SQL})
SELECT {days_bucket_sql("DATE '2025-01-01' - d_last_seen")} AS bucket, count(*) AS open_cases,
       min(d_last_seen) AS oldest_last_seen
FROM p WHERE d_last_seen <= DATE '2025-01-01' AND (d_located IS NULL OR d_located > DATE '2025-01-01')
GROUP BY 1
"""

# Month-end backlog by direct comparison of every month with every record.
MONTHLY_OPEN_BACKLOG_SQL = f"""
WITH p AS ({LATEST_PARSED_SQL}), {MONTHLY_SERIES_SQL}
SELECT s.mon,
  (SELECT count(*) FROM p WHERE p.d_last_seen <= last_day(s.mon)
     AND (p.d_located IS NULL OR p.d_located > last_day(s.mon))) AS open_at_month_end,
  (SELECT count(*) FROM p WHERE date_trunc('month', p.d_last_seen) = s.mon) AS opened,
  (SELECT count(*) FROM p WHERE date_trunc('month', p.d_located) = s.mon AND p.d_located >= p.d_last_seen) AS closed
FROM series AS s ORDER BY s.mon
"""

# Located-within counts per reported month.
RESOLUTION_COHORTS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), d AS (SELECT reported_on, d_located - d_last_seen AS days, d_last_seen, d_located FROM p
  WHERE reported_on IS NOT NULL)
SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports,
  count(*) FILTER (WHERE days BETWEEN 0 AND 1) AS within_1d, count(*) FILTER (WHERE days BETWEEN 0 AND 7) AS within_7d,
  count(*) FILTER (WHERE days BETWEEN 0 AND 30) AS within_30d, count(*) FILTER (WHERE days BETWEEN 0 AND 90) AS within_90d,
  count(*) FILTER (WHERE d_last_seen IS NOT NULL AND d_located IS NULL) AS still_missing,
  {pct_sql("count(*) FILTER (WHERE days BETWEEN 0 AND 30)", "count(*)")} AS pct_within_30d
FROM d GROUP BY 1
"""

_RESOLVED_DAYS_SQL = "CASE WHEN d_located >= d_last_seen THEN d_located - d_last_seen END"

# Median days to located per label of each dimension.
MEDIAN_DAYS_BY_CATEGORY_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), x AS (
  SELECT 'misstype' AS dimension, {MISSTYPE_SQL} AS category, {_RESOLVED_DAYS_SQL} AS days FROM p
  UNION ALL SELECT 'sex', {SEX_SQL}, {_RESOLVED_DAYS_SQL} FROM p
  UNION ALL SELECT 'race', {RACE_SQL}, {_RESOLVED_DAYS_SQL} FROM p)
SELECT dimension, category, count(*) AS rows, count(days) AS resolved,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM x GROUP BY 1, 2
"""

# Exact quantiles of resolved spans.
DAYS_MISSING_QUANTILES_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), d AS (SELECT {_RESOLVED_DAYS_SQL} AS days FROM p)
""" + " UNION ALL ".join(
    f"SELECT CAST({q} AS DOUBLE) AS q, CAST(quantile_cont(days, {q}) AS DOUBLE) AS value FROM d "
    "WHERE days IS NOT NULL HAVING count(*) > 0"
    for q in QUANTILES
)

# Median and max days per reported month.
MONTHLY_MEDIAN_DAYS_MISSING_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), d AS (SELECT reported_on, {_RESOLVED_DAYS_SQL} AS days FROM p)
SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS resolved,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM d WHERE reported_on IS NOT NULL AND days IS NOT NULL GROUP BY 1
"""

# Product-limit survival over current records, censored at 2025-06-30.
TIME_TO_LOCATED_SURVIVAL_SQL = f"""
WITH p AS ({LATEST_PARSED_SQL}),
t AS (SELECT CASE WHEN d_located IS NULL THEN DATE '2025-06-30' - d_last_seen ELSE d_located - d_last_seen END AS t,
             d_located IS NOT NULL AS ev
      FROM p WHERE d_last_seen IS NOT NULL AND (d_located IS NULL OR d_located >= d_last_seen)),
g AS (SELECT t, count(*) FILTER (WHERE ev) AS events, count(*) AS n FROM t GROUP BY t),
r AS (SELECT t, events, sum(n) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM g)
SELECT CAST(t AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, events,
       product(1 - events / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r WHERE events > 0
"""

# Bucket x sex x missing type with all subtotals.
TIME_TO_LOCATED_CUBE_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), x AS (SELECT {BUCKET_SQL} AS bucket, {SEX_SQL} AS sex_category,
  {MISSTYPE_SQL} AS misstype_category FROM p)
SELECT bucket, sex_category, misstype_category, count(*) AS count FROM x
GROUP BY CUBE (bucket, sex_category, misstype_category)
"""

# Race x sex counts with shares within the race label.
SEX_BY_RACE_CROSSTAB_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), c AS (SELECT {RACE_SQL} AS race_category, {SEX_SQL} AS sex_category, count(*) AS count
  FROM p GROUP BY 1, 2)
SELECT race_category, sex_category, count, {pct_sql("count", "sum(count) OVER (PARTITION BY race_category)")} AS pct_of_race
FROM c
"""

# Yearly race-label shares.
RACE_MIX_BY_YEAR_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), c AS (SELECT CAST(year(reported_on) AS INTEGER) AS report_year, {RACE_SQL} AS race_category,
  count(*) AS reports FROM p WHERE reported_on IS NOT NULL GROUP BY 1, 2)
SELECT report_year, race_category, reports, {pct_sql("reports", "sum(reports) OVER (PARTITION BY report_year)")} AS pct_of_year
FROM c
"""

# Headline figures per report year.
KPI_BY_YEAR_SQL = f"""
WITH p AS ({PARSED_CASES_SQL})
SELECT CAST(year(reported_on) AS INTEGER) AS report_year, count(*) AS total_reports,
       CAST(quantile_cont({_RESOLVED_DAYS_SQL}, 0.5) AS DOUBLE) AS median_days_missing,
       {pct_sql("count(*) FILTER (WHERE d_last_seen IS NOT NULL AND d_located IS NULL)", "count(*)")} AS pct_still_missing
FROM p GROUP BY 1
"""

# Months at or beyond |z| = 2.
ANOMALOUS_MONTHS_SQL = f"""
SELECT mon, reports, mean_12mo, zscore_12mo, CASE WHEN zscore_12mo > 0 THEN 'high' ELSE 'low' END AS direction
FROM ({MONTHLY_REPORTS_WITH_ANOMALY_SQL}) WHERE zscore_12mo IS NOT NULL AND abs(zscore_12mo) >= 2.0
"""

# Gap-filled weekly counts with trailing means.
WEEKLY_REPORTS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}),
w AS (SELECT CAST(date_trunc('week', reported_on) AS DATE) AS week, count(*) AS reports FROM p
      WHERE reported_on IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP), CAST(max(week) AS TIMESTAMP), INTERVAL 7 DAY))
      AS DATE) AS week FROM w),
f AS (SELECT s.week, coalesce(w.reports, 0) AS reports FROM s LEFT JOIN w USING (week))
SELECT week, reports, {mean_sql("sum(reports) OVER w4", "count(*) OVER w4")} AS ma_4wk,
       {mean_sql("sum(reports) OVER w13", "count(*) OVER w13")} AS ma_13wk
FROM f WINDOW w4 AS (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
              w13 AS (ORDER BY week ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
"""

# Reports per ISO weekday.
REPORTS_BY_WEEKDAY_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), c AS (SELECT CAST(isodow(reported_on) AS INTEGER) AS day_of_week, count(*) AS reports
  FROM p WHERE reported_on IS NOT NULL GROUP BY 1)
SELECT day_of_week, reports, {pct_sql("reports", "sum(reports) OVER ()")} AS pct_of_reports FROM c
"""

# Month against the same month a year before.
YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
y AS (SELECT mon, reports, lag(reports, 12) OVER (ORDER BY mon) AS prev FROM series)
SELECT mon, reports, prev AS prev_year_reports, {signed_pct_sql("(reports - prev)", "prev")} AS yoy_pct FROM y
"""

# Calendar-month averages across the series.
MONTHLY_SEASONALITY_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL}
SELECT CAST(month(mon) AS INTEGER) AS month_of_year, count(*) AS months,
       {mean_sql("sum(reports)", "count(*)")} AS mean_reports, max(reports) AS max_reports, min(reports) AS min_reports
FROM series GROUP BY 1
"""

# Runs of zero months.
REPORTING_GAPS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
z AS (SELECT mon, year(mon) * 12 + month(mon) - row_number() OVER (ORDER BY mon) AS run FROM series WHERE reports = 0)
SELECT min(mon) AS gap_start, max(mon) AS gap_end, CAST(count(*) AS INTEGER) AS months FROM z GROUP BY run
"""

# Juvenile share per month and over trailing 12 months.
JUVENILE_SHARE_TREND_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
j AS (SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) FILTER (WHERE ({MISSTYPE_SQL}) = 'Juvenile')
      AS juvenile FROM p WHERE reported_on IS NOT NULL GROUP BY 1),
x AS (SELECT series.mon, series.reports, coalesce(j.juvenile, 0) AS juvenile FROM series LEFT JOIN j USING (mon))
SELECT mon, reports, juvenile, {pct_sql("juvenile", "reports")} AS juvenile_pct,
       {pct_sql("sum(juvenile) OVER w", "sum(reports) OVER w")} AS juvenile_pct_12mo
FROM x WINDOW w AS (ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

# Reports exported more than 30 days after the report date, per month.
LATE_ARRIVING_REPORTS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), d AS (SELECT reported_on, CAST(extracted_at AS DATE) - reported_on AS lateness FROM p
  WHERE reported_on IS NOT NULL)
SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports,
       count(*) FILTER (WHERE lateness > 30) AS late_reports, CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM d GROUP BY 1
"""

# Incidents with two or more current records.
MULTI_PERSON_INCIDENTS_SQL = f"""
WITH p AS ({LATEST_PARSED_SQL})
SELECT incident_num, count(*) AS persons, count(d_located) AS located, min(reported_on) AS first_reported,
       count(*) FILTER (WHERE ({MISSTYPE_SQL}) = 'Juvenile') AS juveniles
FROM p WHERE incident_num IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
