"""Aggregates shared by the reports: headline figures, label pivots, shares,
label ordering and the flag unpivot.

All are single-pass built-in aggregates with map-side partial aggregation,
so a hot group (one precinct or month holding a third of the rows) is
combined inside each task before the shuffle. The exact median uses
``percentile``, whose state is a value -> count map: day spans take a few
thousand distinct values, so the state stays small however many rows a
group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.labels import label_rank, span_days
from casebook.functions.numbers import round_ratio


def resolved_days(start: str = "d_last_seen", end: str = "d_located") -> Column:
    """Located minus last seen in days for resolved spans (both dates, end >= start), else null."""
    days = span_days(start, end)
    return F.when(days >= 0, days)


def headline_figures(cases: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """total_reports, median_days_missing, pct_still_missing per group of `keys`
    (one row overall when there are no keys, also on empty input). `extra`
    aggregates are computed in the same pass and returned after the keys."""
    open_case = F.col("d_last_seen").isNotNull() & F.col("d_located").isNull()
    grouped = cases.groupBy(*keys) if keys else cases
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.percentile(resolved_days(), F.lit(0.5)).alias("median_days_missing"),
        F.count_if(open_case).alias("_open"),
        *extra,
    )
    extra_names = [c for c in agg.columns if c not in (*keys, "total_reports", "median_days_missing", "_open")]
    return agg.select(
        *keys,
        *extra_names,
        "total_reports",
        F.col("median_days_missing").cast("double").alias("median_days_missing"),
        round_ratio("_open", "total_reports", multiplier=100).alias("pct_still_missing"),
    )


def pivot_counts(df: DataFrame, keys: Sequence[str], label: Column, labels: Sequence[str],
                 names: Sequence[str] | None = None) -> DataFrame:
    """One count column per fixed label (0 when none), grouped by keys."""
    names = list(names or labels)
    return df.groupBy(*keys).agg(
        *[F.count_if(label == F.lit(v)).alias(n) for v, n in zip(labels, names)]
    )


def with_share(counts: DataFrame, count_col: str, share_col: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add count as a percentage of the total over `partition` (all rows when empty),
    rounded half away from zero to 2 places. Runs on aggregated rows only."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return counts.withColumn(share_col, round_ratio(F.col(count_col), F.sum(count_col).over(w), multiplier=100))


def sort_by_labels(df: DataFrame, col: str, labels: Sequence[str], *then: str) -> DataFrame:
    """Fixed label order for `col`, unlisted labels last, then the given columns."""
    return df.orderBy(label_rank(col, labels), *then)


def unpivot_pairs(row: DataFrame, pairs: Sequence[tuple[str, str, str]],
                  names: tuple[str, str, str] = ("category", "yes_count", "no_count")) -> DataFrame:
    """Turn one wide row into one row per (label, first, second) triple."""
    label_n, a_n, b_n = names
    structs = [
        F.struct(F.lit(label).alias(label_n), F.col(a).alias(a_n), F.col(b).alias(b_n))
        for label, a, b in pairs
    ]
    return row.select(F.inline(F.array(*structs)))


def count_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Rows per value of one computed key: (name, count)."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("count"))


def cross_count(df: DataFrame, a: Column, a_name: str, b: Column, b_name: str) -> DataFrame:
    """Sparse two-key contingency table: (a_name, b_name, count) for pairs present."""
    return df.groupBy(a.alias(a_name), b.alias(b_name)).agg(F.count(F.lit(1)).alias("count"))


def percent_where(cond: Column) -> Column:
    """Aggregate: 100 x rows matching `cond` / all rows, rounded half away from
    zero to 2 places from the exact quotient; null on empty input."""
    return round_ratio(F.count_if(cond), F.count(F.lit(1)), multiplier=100)
