"""The eleven published case reports.

Each report has a DataFrame form (`*_report(parsed)`, over the parsed case
view) and a job form (`name(spark, tables_dir)`). Plans are single scans:
per-row labels fuse into the scan stage, aggregation is partial before the
shuffle, and everything after the shuffle (gap fill, windows, ordering) runs
on at most a few thousand aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.labels import (
    BUCKET_LABELS,
    MISSTYPE_LABELS,
    RACE_LABELS,
    SEX_LABELS,
    duration_bucket,
    misstype_category,
    norm_text,
    race_category,
    sex_category,
)
from casebook.operators.aggregates import (
    headline_figures,
    pivot_counts,
    sort_by_labels,
    unpivot_pairs,
    with_share,
)
from casebook.operators.series import (
    fill_period_gaps,
    monthly_series,
    trailing_mean,
    trailing_stats,
)
from casebook.plans.cases import (
    BUCKET_SQL,
    MISSTYPE_SQL,
    MONTHLY_SERIES_SQL,
    PARSED_CASES_SQL,
    RACE_SQL,
    SEX_SQL,
    mean_sql,
    parsed_cases,
    pct_sql,
)
from casebook.schema import REGISTRY_FLAGS

# ---------------------------------------------------------------------------
# DataFrame forms
# ---------------------------------------------------------------------------


def kpi_report(parsed: DataFrame) -> DataFrame:
    """One row: total_reports, median_days_missing, pct_still_missing."""
    return headline_figures(parsed)


def monthly_reports_report(parsed: DataFrame) -> DataFrame:
    """Gap-filled monthly counts with trailing 6- and 12-month means."""
    series = monthly_series(parsed)
    return series.select(
        "mon",
        "reports",
        trailing_mean("reports", "mon", 6).alias("ma_6mo"),
        trailing_mean("reports", "mon", 12).alias("ma_12mo"),
    ).orderBy("mon")


def monthly_reports_with_anomaly_report(parsed: DataFrame) -> DataFrame:
    """Gap-filled monthly counts with trailing 12-month mean, deviation and z-score."""
    series = monthly_series(parsed)
    mean, sd, z = trailing_stats("reports", "mon", 12)
    return series.select(
        "mon", "reports", mean.alias("mean_12mo"), sd.alias("sd_12mo"), z.alias("zscore_12mo")
    ).orderBy("mon")


def time_to_located_histogram_report(parsed: DataFrame) -> DataFrame:
    """Rows per time-to-located bucket with the bucket's share of all rows."""
    counts = (
        parsed.select(duration_bucket("d_last_seen", "d_located").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return sort_by_labels(with_share(counts, "count", "pct_of_total"), "bucket", BUCKET_LABELS)


def _monthly_breakdown(parsed: DataFrame, label, labels, names) -> DataFrame:
    # Rows without a report date form a null month, which the gap fill drops.
    dated = parsed.withColumn("mon", F.trunc("reported_on", "month"))
    counts = pivot_counts(dated, ["mon"], label, labels, names)
    return fill_period_gaps(counts, "mon", list(names)).orderBy("mon")


def demographics_misstype_report(parsed: DataFrame) -> DataFrame:
    """Monthly counts of Adult, Juvenile and Unknown missing type, every month present."""
    return _monthly_breakdown(parsed, misstype_category("misstype"), MISSTYPE_LABELS,
                              ["adult", "juvenile", "unknown"])


def demographics_sex_report(parsed: DataFrame) -> DataFrame:
    """Monthly counts of Male, Female and Unknown sex, every month present."""
    return _monthly_breakdown(parsed, sex_category("sex"), SEX_LABELS, ["male", "female", "unknown"])


def demographics_race_report(parsed: DataFrame) -> DataFrame:
    """Monthly counts per race label (one column per label), every month present."""
    return _monthly_breakdown(parsed, race_category("race", "ethnicity"), RACE_LABELS, RACE_LABELS)


def _bucket_cross(parsed: DataFrame, label, name: str) -> DataFrame:
    counts = (
        parsed.select(duration_bucket("d_last_seen", "d_located").alias("bucket"), label.alias(name))
        .groupBy("bucket", name)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return sort_by_labels(counts, "bucket", BUCKET_LABELS, name)


def time_to_located_by_race_report(parsed: DataFrame) -> DataFrame:
    """Rows per (bucket, race label) present."""
    return _bucket_cross(parsed, race_category("race", "ethnicity"), "race_category")


def time_to_located_by_sex_report(parsed: DataFrame) -> DataFrame:
    """Rows per (bucket, sex label) present."""
    return _bucket_cross(parsed, sex_category("sex"), "sex_category")


def time_to_located_by_misstype_report(parsed: DataFrame) -> DataFrame:
    """Rows per (bucket, missing-type label) present."""
    return _bucket_cross(parsed, misstype_category("misstype"), "misstype_category")


def ncic_acic_status_report(cases: DataFrame) -> DataFrame:
    """Four rows, one per registry flag, with yes and no counts (raw text, trimmed and upper-cased)."""
    aggs = []
    for _, col in REGISTRY_FLAGS:
        n = norm_text(col)
        aggs += [F.count_if(n == "YES").alias(f"{col}_yes"), F.count_if(n == "NO").alias(f"{col}_no")]
    wide = cases.agg(*aggs)
    out = unpivot_pairs(wide, [(label, f"{col}_yes", f"{col}_no") for label, col in REGISTRY_FLAGS])
    return out.orderBy("category")


# Report name -> DataFrame form, in publication order.
REPORTS = {
    "kpi": kpi_report,
    "monthly_reports": monthly_reports_report,
    "monthly_reports_with_anomaly": monthly_reports_with_anomaly_report,
    "time_to_located_histogram": time_to_located_histogram_report,
    "demographics_misstype": demographics_misstype_report,
    "demographics_sex": demographics_sex_report,
    "demographics_race": demographics_race_report,
    "time_to_located_by_race": time_to_located_by_race_report,
    "time_to_located_by_sex": time_to_located_by_sex_report,
    "time_to_located_by_misstype": time_to_located_by_misstype_report,
    "ncic_acic_status": ncic_acic_status_report,
}

# ---------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------


def kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_report(parsed_cases(spark, tables_dir))


def monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_reports_report(parsed_cases(spark, tables_dir))


def monthly_reports_with_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_reports_with_anomaly_report(parsed_cases(spark, tables_dir))


def time_to_located_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_located_histogram_report(parsed_cases(spark, tables_dir))


def demographics_misstype(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_misstype_report(parsed_cases(spark, tables_dir))


def demographics_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_sex_report(parsed_cases(spark, tables_dir))


def demographics_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_race_report(parsed_cases(spark, tables_dir))


def time_to_located_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_located_by_race_report(parsed_cases(spark, tables_dir))


def time_to_located_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_located_by_sex_report(parsed_cases(spark, tables_dir))


def time_to_located_by_misstype(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_located_by_misstype_report(parsed_cases(spark, tables_dir))


def ncic_acic_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casebook.sources.tables import missing_persons

    return ncic_acic_status_report(missing_persons(spark, tables_dir))


# Report name -> job, in publication order.
REPORTS_JOBS = {
    "kpi": kpi,
    "monthly_reports": monthly_reports,
    "monthly_reports_with_anomaly": monthly_reports_with_anomaly,
    "time_to_located_histogram": time_to_located_histogram,
    "demographics_misstype": demographics_misstype,
    "demographics_sex": demographics_sex,
    "demographics_race": demographics_race,
    "time_to_located_by_race": time_to_located_by_race,
    "time_to_located_by_sex": time_to_located_by_sex,
    "time_to_located_by_misstype": time_to_located_by_misstype,
    "ncic_acic_status": ncic_acic_status,
}

# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------

# Headline figures over all rows.
KPI_SQL = f"""
WITH p AS ({PARSED_CASES_SQL})
SELECT count(*) AS total_reports,
       CAST(quantile_cont(CASE WHEN d_located >= d_last_seen THEN d_located - d_last_seen END, 0.5) AS DOUBLE)
         AS median_days_missing,
       {pct_sql("count(*) FILTER (WHERE d_last_seen IS NOT NULL AND d_located IS NULL)", "count(*)")}
         AS pct_still_missing
FROM p
"""

# Gap-filled monthly counts with trailing means.
MONTHLY_REPORTS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL}
SELECT mon, reports,
       {mean_sql("sum(reports) OVER w6", "count(*) OVER w6")} AS ma_6mo,
       {mean_sql("sum(reports) OVER w12", "count(*) OVER w12")} AS ma_12mo
FROM series
WINDOW w6 AS (ORDER BY mon ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
ORDER BY mon
"""

# Gap-filled monthly counts with trailing 12-month mean, deviation and z-score.
MONTHLY_REPORTS_WITH_ANOMALY_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
st AS (SELECT mon, reports, sum(reports) OVER w AS s, count(*) OVER w AS n,
              avg(reports) OVER w AS mean, stddev_samp(reports) OVER w AS sd
       FROM series WINDOW w AS (ORDER BY mon ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT mon, reports, {mean_sql("s", "n")} AS mean_12mo, round(sd, 2) AS sd_12mo,
       round((reports - mean) / nullif(sd, 0), 2) + 0.0 AS zscore_12mo
FROM st ORDER BY mon
"""

# Rows and share per time-to-located bucket.
TIME_TO_LOCATED_HISTOGRAM_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}),
b AS (SELECT {BUCKET_SQL} AS bucket, count(*) AS count FROM p GROUP BY 1)
SELECT bucket, count, {pct_sql("count", "sum(count) OVER ()")} AS pct_of_total FROM b
"""


def _breakdown_sql(label_sql: str, labels: list[str], names: list[str]) -> str:
    cols = ", ".join(
        f"count(*) FILTER (WHERE lbl = '{v}') AS \"{n}\"" for v, n in zip(labels, names)
    )
    fills = ", ".join(f"coalesce(c.\"{n}\", 0) AS \"{n}\"" for n in names)
    return f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
c AS (SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, {cols}
      FROM (SELECT reported_on, {label_sql} AS lbl FROM p WHERE reported_on IS NOT NULL) GROUP BY 1)
SELECT series.mon, {fills} FROM series LEFT JOIN c USING (mon) ORDER BY mon
"""


# Monthly counts per missing-type label.
DEMOGRAPHICS_MISSTYPE_SQL = _breakdown_sql(MISSTYPE_SQL, MISSTYPE_LABELS, ["adult", "juvenile", "unknown"])
# Monthly counts per sex label.
DEMOGRAPHICS_SEX_SQL = _breakdown_sql(SEX_SQL, SEX_LABELS, ["male", "female", "unknown"])
# Monthly counts per race label.
DEMOGRAPHICS_RACE_SQL = _breakdown_sql(RACE_SQL, RACE_LABELS, RACE_LABELS)


def _cross_sql(label_sql: str, name: str) -> str:
    return f"""
WITH p AS ({PARSED_CASES_SQL})
SELECT {BUCKET_SQL} AS bucket, {label_sql} AS {name}, count(*) AS count FROM p GROUP BY 1, 2
"""


# Rows per (bucket, race label).
TIME_TO_LOCATED_BY_RACE_SQL = _cross_sql(RACE_SQL, "race_category")
# Rows per (bucket, sex label).
TIME_TO_LOCATED_BY_SEX_SQL = _cross_sql(SEX_SQL, "sex_category")
# Rows per (bucket, missing-type label).
TIME_TO_LOCATED_BY_MISSTYPE_SQL = _cross_sql(MISSTYPE_SQL, "misstype_category")

# Yes/no tallies of the four registry flags.
NCIC_ACIC_STATUS_SQL = """
SELECT category, yes_count, no_count FROM (
  SELECT 'ACIC Cleared' AS category,
         count(*) FILTER (WHERE upper(trim(acic_cleared, ' ')) = 'YES') AS yes_count,
         count(*) FILTER (WHERE upper(trim(acic_cleared, ' ')) = 'NO') AS no_count FROM missing_persons
  UNION ALL
  SELECT 'ACIC Entered', count(*) FILTER (WHERE upper(trim(acic_entered, ' ')) = 'YES'),
         count(*) FILTER (WHERE upper(trim(acic_entered, ' ')) = 'NO') FROM missing_persons
  UNION ALL
  SELECT 'NCIC Cleared', count(*) FILTER (WHERE upper(trim(ncic_cleared, ' ')) = 'YES'),
         count(*) FILTER (WHERE upper(trim(ncic_cleared, ' ')) = 'NO') FROM missing_persons
  UNION ALL
  SELECT 'NCIC Entered', count(*) FILTER (WHERE upper(trim(ncic_entered, ' ')) = 'YES'),
         count(*) FILTER (WHERE upper(trim(ncic_entered, ' ')) = 'NO') FROM missing_persons
) ORDER BY category
"""
