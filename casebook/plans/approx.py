"""Approximate figures for dashboards over very large tables.

Sketches with a fixed memory bound per group replace exact distinct counts
and sorts: HyperLogLog++ for distinct incidents and Greenwald-Khanna
quantile summaries (`percentile_approx`) for day spans. Frequent spellings
use an exact per-value count, since the number of distinct spellings is small
and partial aggregation collapses them map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.labels import precinct_key
from casebook.operators.aggregates import resolved_days
from casebook.plans.analysis import QUANTILES
from casebook.plans.cases import parsed_cases
from casebook.sources import tables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_incidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: estimated distinct incident numbers per reported month."""
    p = parsed_cases(spark, tables_dir).where(F.col("reported_on").isNotNull() & F.col("incident_num").isNotNull())
    return p.groupBy(F.trunc("reported_on", "month").alias("mon")).agg(
        F.approx_count_distinct("incident_num", DISTINCT_RSD).alias("incidents_est")
    ).orderBy("mon")


def approx_days_missing_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: approximate quantiles of days to located over resolved spans."""
    p = parsed_cases(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    one = p.agg(F.percentile_approx(resolved_days(), qs, QUANTILE_ACCURACY).alias("v"))
    return one.where(F.col("v").isNotNull()).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").cast("array<int>").alias("value_est")))
    )


def approx_median_days_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: resolved rows and approximate median days to located per precinct key."""
    p = parsed_cases(spark, tables_dir)
    days = resolved_days()
    return (
        p.where(days.isNotNull())
        .groupBy(precinct_key("precinct").alias("precinct"))
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.percentile_approx(days, 0.5, QUANTILE_ACCURACY).cast("int").alias("median_est"),
        )
        .orderBy("precinct")
    )


def approx_frequent_race_values(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Job: raw race spellings making up at least `support` of all rows, with counts.

    The row total is one number (read from file footers for Parquet), so the
    threshold needs no window over the possibly many distinct spellings.
    """
    mp = tables.missing_persons(spark, tables_dir)
    n = mp.count()
    counts = mp.groupBy(F.col("race").alias("raw_value")).agg(F.count(F.lit(1)).alias("count_est"))
    return counts.where(F.col("count_est") >= F.lit(n * support))
