"""Per-precinct and per-district reporting.

Precinct keys are the stored text trimmed (spaces) and upper-cased, blank as
null, so ' pct-14' counts as PCT-14 and unknown codes stay their own groups.
A precinct may hold a large share of all rows; every aggregation here is
partial before the shuffle, and the 48-row precinct list is joined with a
size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.labels import precinct_key
from casebook.functions.numbers import round_ratio
from casebook.operators.aggregates import headline_figures
from casebook.operators.series import monthly_series, trailing_mean, trailing_stats
from casebook.plans.cases import (
    LATEST_PARSED_SQL,
    PARSED_CASES_SQL,
    PRECINCT_KEY_SQL,
    mean_sql,
    current_case_rows,
    parsed_cases,
    pct_sql,
)
from casebook.sources import tables


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_cases(spark, tables_dir).withColumn("precinct", precinct_key("precinct"))


def kpi_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: headline figures per precinct key (null key its own group)."""
    return headline_figures(_keyed(spark, tables_dir), ["precinct"]).orderBy("precinct")


def monthly_reports_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: a gap-filled monthly series with trailing means per precinct key."""
    keys = ["precinct"]
    series = monthly_series(_keyed(spark, tables_dir), keys)
    return series.select(
        "precinct", "mon", "reports",
        trailing_mean("reports", "mon", 6, keys).alias("ma_6mo"),
        trailing_mean("reports", "mon", 12, keys).alias("ma_12mo"),
    ).orderBy("precinct", "mon")


def monthly_reports_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: a gap-filled monthly series with trailing 6- and 12-month means per
    district. Rows whose precinct key matches no precinct, or a precinct with
    no district, form the series of district null."""
    dims = tables.precincts(spark, tables_dir).select(F.col("precinct").alias("_code"), "district")
    rows = _keyed(spark, tables_dir).join(dims, F.col("precinct") == F.col("_code"), "left")
    keys = ["district"]
    series = monthly_series(rows, keys)
    return series.select(
        "district", "mon", "reports",
        trailing_mean("reports", "mon", 6, keys).alias("ma_6mo"),
        trailing_mean("reports", "mon", 12, keys).alias("ma_12mo"),
    ).orderBy("district", "mon")


def precinct_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: trailing 12-month mean, deviation and z-score per precinct series."""
    keys = ["precinct"]
    series = monthly_series(_keyed(spark, tables_dir), keys)
    mean, sd, z = trailing_stats("reports", "mon", 12, keys)
    return series.select(
        "precinct", "mon", "reports", mean.alias("mean_12mo"), sd.alias("sd_12mo"), z.alias("zscore_12mo")
    ).orderBy("precinct", "mon")


def top_precincts_by_reports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Job: the k precincts with most reports (ties share a rank), with shares of all rows.

    Ranks come from the different report counts, which are far fewer than the
    precinct texts, so no task sorts all of those.
    """
    counts = _keyed(spark, tables_dir).groupBy("precinct").agg(F.count(F.lit(1)).alias("reports"))
    levels = counts.groupBy(F.col("reports").alias("_level")).agg(F.count("precinct").alias("_ties"), F.sum("reports").alias("_rows"))
    above = Window.orderBy(F.col("_level").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(
        "_level", F.sum("_rows").over(Window.partitionBy()).alias("_total"),
        (F.coalesce(F.sum("_ties").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return (
        counts.join(ranked, F.col("reports") == F.col("_level"))
        .where(F.col("precinct").isNotNull())
        .select("precinct", "reports", round_ratio("reports", "_total", multiplier=100).alias("pct_of_reports"), "rank")
        .orderBy("rank", "precinct")
    )


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: headline figures per district, joining case rows to the precinct list."""
    dims = tables.precincts(spark, tables_dir).select(
        F.col("precinct").alias("_code"), "district"
    )
    rows = _keyed(spark, tables_dir).join(dims, F.col("precinct") == F.col("_code"), "left")
    figures = headline_figures(rows, ["district"], extra=[F.count_distinct("_code").alias("_codes")])
    return figures.select(
        "district",
        F.when(F.col("district").isNull(), F.lit(0)).otherwise(F.col("_codes")).cast("long").alias("precincts"),
        "total_reports", "median_days_missing", "pct_still_missing",
    ).orderBy("district")


def reports_outside_precinct_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: current records filed to an unknown precinct, or before it opened / after it closed."""
    current = current_case_rows(tables.missing_persons(spark, tables_dir), ["precinct", "reported_on"])
    keyed = current.select("missing_per_rec", precinct_key("precinct").alias("precinct"), "reported_on").where(
        F.col("precinct").isNotNull()
    )
    dims = tables.precincts(spark, tables_dir).select(
        F.col("precinct").alias("_code"), "opened_on", "closed_on"
    )
    rows = keyed.join(dims, F.col("precinct") == F.col("_code"), "left")
    issue = (
        F.when(F.col("_code").isNull(), "unknown_precinct")
        .when(F.col("reported_on") < F.col("opened_on"), "before_opening")
        .when(F.col("reported_on") > F.col("closed_on"), "after_closing")
    )
    return rows.select("missing_per_rec", "precinct", "reported_on", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------

_KEYED = f"SELECT * REPLACE ({PRECINCT_KEY_SQL} AS precinct) FROM ({PARSED_CASES_SQL})"
_RESOLVED = "CASE WHEN d_located >= d_last_seen THEN d_located - d_last_seen END"
_OPEN = "count(*) FILTER (WHERE d_last_seen IS NOT NULL AND d_located IS NULL)"

# Headline figures per precinct key.
KPI_BY_PRECINCT_SQL = f"""
WITH p AS ({_KEYED})
SELECT precinct, count(*) AS total_reports, CAST(quantile_cont({_RESOLVED}, 0.5) AS DOUBLE) AS median_days_missing,
       {pct_sql(_OPEN, "count(*)")} AS pct_still_missing
FROM p GROUP BY precinct
"""

_PRECINCT_SERIES = f"""
p AS ({_KEYED}),
m AS (SELECT precinct, CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports FROM p
      WHERE reported_on IS NOT NULL GROUP BY 1, 2),
b AS (SELECT precinct, min(mon) AS lo, max(mon) AS hi FROM m GROUP BY 1),
s AS (SELECT precinct, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH))
      AS DATE) AS mon FROM b),
series AS (SELECT s.precinct, s.mon, coalesce(m.reports, 0) AS reports FROM s
           LEFT JOIN m ON m.precinct IS NOT DISTINCT FROM s.precinct AND m.mon = s.mon)
"""

# Gap-filled monthly series with trailing means per precinct key.
MONTHLY_REPORTS_BY_PRECINCT_SQL = f"""
WITH {_PRECINCT_SERIES}
SELECT precinct, mon, reports, {mean_sql("sum(reports) OVER w6", "count(*) OVER w6")} AS ma_6mo,
       {mean_sql("sum(reports) OVER w12", "count(*) OVER w12")} AS ma_12mo
FROM series WINDOW w6 AS (PARTITION BY precinct ORDER BY mon ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
                   w12 AS (PARTITION BY precinct ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_DISTRICT_SERIES = f"""
p AS (SELECT k.*, pr.district FROM ({_KEYED}) AS k LEFT JOIN precincts AS pr ON pr.precinct = k.precinct),
m AS (SELECT district, CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports FROM p
      WHERE reported_on IS NOT NULL GROUP BY 1, 2),
b AS (SELECT district, min(mon) AS lo, max(mon) AS hi FROM m GROUP BY 1),
s AS (SELECT district, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH))
      AS DATE) AS mon FROM b),
series AS (SELECT s.district, s.mon, coalesce(m.reports, 0) AS reports FROM s
           LEFT JOIN m ON m.district IS NOT DISTINCT FROM s.district AND m.mon = s.mon)
"""

# Gap-filled monthly series with trailing means per district.
MONTHLY_REPORTS_BY_DISTRICT_SQL = f"""
WITH {_DISTRICT_SERIES}
SELECT district, mon, reports, {mean_sql("sum(reports) OVER w6", "count(*) OVER w6")} AS ma_6mo,
       {mean_sql("sum(reports) OVER w12", "count(*) OVER w12")} AS ma_12mo
FROM series WINDOW w6 AS (PARTITION BY district ORDER BY mon ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
                   w12 AS (PARTITION BY district ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

# Trailing 12-month statistics per precinct series.
PRECINCT_ANOMALY_SCORES_SQL = f"""
WITH {_PRECINCT_SERIES},
st AS (SELECT precinct, mon, reports, sum(reports) OVER w AS s, count(*) OVER w AS n, avg(reports) OVER w AS mean,
              stddev_samp(reports) OVER w AS sd FROM series
       WINDOW w AS (PARTITION BY precinct ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT precinct, mon, reports, {mean_sql("s", "n")} AS mean_12mo, round(sd, 2) AS sd_12mo,
       round((reports - mean) / nullif(sd, 0), 2) + 0.0 AS zscore_12mo
FROM st
"""

# Ten precincts with most reports, ties sharing a rank.
TOP_PRECINCTS_BY_REPORTS_SQL = f"""
WITH p AS ({_KEYED}), c AS (SELECT precinct, count(*) AS reports FROM p GROUP BY 1),
r AS (SELECT precinct, reports, {pct_sql("reports", "(SELECT count(*) FROM p)")} AS pct_of_reports,
             CAST(rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank FROM c WHERE precinct IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

# Headline figures per district.
DISTRICT_SUMMARY_SQL = f"""
WITH p AS ({_KEYED}), j AS (SELECT p.*, pr.precinct AS code, pr.district FROM p LEFT JOIN precincts pr
  ON pr.precinct = p.precinct)
SELECT district, CASE WHEN district IS NULL THEN 0 ELSE count(DISTINCT code) END AS precincts, count(*) AS total_reports,
       CAST(quantile_cont({_RESOLVED}, 0.5) AS DOUBLE) AS median_days_missing,
       {pct_sql(_OPEN, "count(*)")} AS pct_still_missing
FROM j GROUP BY district
"""

# Current records filed outside a precinct's life or to unknown precincts.
REPORTS_OUTSIDE_PRECINCT_LIFE_SQL = f"""
WITH p AS (SELECT missing_per_rec, {PRECINCT_KEY_SQL} AS precinct, reported_on FROM ({LATEST_PARSED_SQL})),
j AS (SELECT p.*, pr.precinct AS code, pr.opened_on, pr.closed_on FROM p LEFT JOIN precincts pr ON pr.precinct = p.precinct
      WHERE p.precinct IS NOT NULL),
i AS (SELECT missing_per_rec, precinct, reported_on, CASE WHEN code IS NULL THEN 'unknown_precinct'
        WHEN reported_on < opened_on THEN 'before_opening' WHEN reported_on > closed_on THEN 'after_closing' END AS issue
      FROM j)
SELECT * FROM i WHERE issue IS NOT NULL
"""
