"""Registry flag reporting: monthly yes counts, entered/cleared crosstabs,
contradiction audits, clearance by duration bucket and per-precinct tallies.

Flags are YES or NO after trimming spaces and upper-casing; anything else
(Y, N, blank, Pending, null) is neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.labels import BUCKET_LABELS, duration_bucket, flag_state, norm_text, precinct_key
from casebook.functions.numbers import round_ratio
from casebook.operators.aggregates import sort_by_labels
from casebook.operators.series import fill_period_gaps
from casebook.plans.cases import (
    BUCKET_SQL,
    LATEST_PARSED_SQL,
    MONTHLY_SERIES_SQL,
    PARSED_CASES_SQL,
    PRECINCT_KEY_SQL,
    current_case_rows,
    parsed_cases,
    pct_sql,
)
from casebook.schema import REGISTRY_FLAGS
from casebook.sources import tables

# Registries and their (entered, cleared) flag columns.
REGISTRIES = [("NCIC", "ncic_entered", "ncic_cleared"), ("ACIC", "acic_entered", "acic_cleared")]


def _yes(c) -> F.Column:
    return norm_text(c) == "YES"


def _no(c) -> F.Column:
    return norm_text(c) == "NO"


def monthly_registry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per reported month (every month present), reports and yes counts of each flag."""
    p = parsed_cases(spark, tables_dir)  # the null month (no report date) is dropped by the gap fill
    flags = ["ncic_entered", "ncic_cleared", "acic_entered", "acic_cleared"]
    agg = p.groupBy(F.trunc("reported_on", "month").alias("mon")).agg(
        F.count(F.lit(1)).alias("reports"), *[F.count_if(_yes(c)).alias(f"{c}_yes") for c in flags]
    )
    return fill_period_gaps(agg, "mon", ["reports"] + [f"{c}_yes" for c in flags]).orderBy("mon")


def registry_entered_cleared_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per registry, rows by entered state against cleared state."""
    mp = tables.missing_persons(spark, tables_dir)
    pairs = F.array(*[
        F.struct(F.lit(name).alias("registry"), flag_state(e).alias("entered"), flag_state(c).alias("cleared"))
        for name, e, c in REGISTRIES
    ])
    return (
        mp.select(F.explode(pairs).alias("p"))
        .groupBy("p.registry", "p.entered", "p.cleared")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("registry", "entered", "cleared")
    )


def registry_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: current records whose registry flags contradict each other or the case status."""
    p = current_case_rows(
        tables.missing_persons(spark, tables_dir),
        ["ncic_entered", "ncic_cleared", "acic_entered", "acic_cleared", "date_last_seen", "date_located", "precinct"],
    )
    open_case = F.col("d_last_seen").isNotNull() & F.col("d_located").isNull()
    located = F.col("d_located").isNotNull()
    checks = []
    for name, entered, cleared in REGISTRIES:
        checks += [
            F.when(_yes(cleared) & ~F.coalesce(_yes(entered), F.lit(False)),
                   F.struct(F.lit(name).alias("registry"), F.lit("cleared_not_entered").alias("problem"))),
            F.when(open_case & _yes(cleared),
                   F.struct(F.lit(name).alias("registry"), F.lit("open_but_cleared").alias("problem"))),
            F.when(located & _no(cleared),
                   F.struct(F.lit(name).alias("registry"), F.lit("located_not_cleared").alias("problem"))),
        ]
    return p.select(
        "missing_per_rec", "precinct", F.explode(F.array_compact(F.array(*checks))).alias("x")
    ).select("missing_per_rec", "x.registry", "x.problem", "precinct")


def registry_clearance_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per time-to-located bucket, rows cleared from each registry and the shares."""
    p = parsed_cases(spark, tables_dir)
    agg = p.groupBy(duration_bucket("d_last_seen", "d_located").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_yes("ncic_cleared")).alias("ncic_cleared_yes"),
        F.count_if(_yes("acic_cleared")).alias("acic_cleared_yes"),
    )
    out = agg.select(
        "bucket", "rows", "ncic_cleared_yes", "acic_cleared_yes",
        round_ratio("ncic_cleared_yes", "rows", multiplier=100).alias("ncic_cleared_pct"),
        round_ratio("acic_cleared_yes", "rows", multiplier=100).alias("acic_cleared_pct"),
    )
    return sort_by_labels(out, "bucket", BUCKET_LABELS)


def ncic_acic_status_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the four registry yes/no tallies for each precinct key (four rows per key)."""
    mp = tables.missing_persons(spark, tables_dir)
    aggs = []
    for _, col in REGISTRY_FLAGS:
        aggs += [F.count_if(_yes(col)).alias(f"{col}_yes"), F.count_if(_no(col)).alias(f"{col}_no")]
    wide = mp.groupBy(precinct_key("precinct").alias("precinct")).agg(*aggs)
    structs = [
        F.struct(F.lit(label).alias("category"), F.col(f"{col}_yes").alias("yes_count"),
                 F.col(f"{col}_no").alias("no_count"))
        for label, col in REGISTRY_FLAGS
    ]
    return wide.select("precinct", F.inline(F.array(*structs))).orderBy("precinct", "category")


# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------


def _is(col: str, word: str) -> str:
    return f"upper(trim({col}, ' ')) = '{word}'"


def _state(col: str) -> str:
    return f"CASE WHEN {_is(col, 'YES')} THEN 'yes' WHEN {_is(col, 'NO')} THEN 'no' ELSE 'neither' END"


_FLAGS = ["ncic_entered", "ncic_cleared", "acic_entered", "acic_cleared"]

# Monthly yes counts of each flag, every month present.
MONTHLY_REGISTRY_STATUS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}), {MONTHLY_SERIES_SQL},
c AS (SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon,
             {", ".join(f"count(*) FILTER (WHERE {_is(c, 'YES')}) AS {c}_yes" for c in _FLAGS)}
      FROM p WHERE reported_on IS NOT NULL GROUP BY 1)
SELECT series.mon, series.reports, {", ".join(f"coalesce(c.{c}_yes, 0) AS {c}_yes" for c in _FLAGS)}
FROM series LEFT JOIN c USING (mon)
"""

# Entered against cleared state per registry.
REGISTRY_ENTERED_CLEARED_CROSSTAB_SQL = f"""
SELECT 'NCIC' AS registry, {_state('ncic_entered')} AS entered, {_state('ncic_cleared')} AS cleared, count(*) AS count
FROM missing_persons GROUP BY 1, 2, 3
UNION ALL
SELECT 'ACIC', {_state('acic_entered')}, {_state('acic_cleared')}, count(*) FROM missing_persons GROUP BY 1, 2, 3
"""


def _audit_sql() -> str:
    parts = []
    for name, e, c in REGISTRIES:
        parts += [
            f"SELECT missing_per_rec, '{name}' AS registry, 'cleared_not_entered' AS problem, precinct FROM p "
            f"WHERE {_is(c, 'YES')} AND NOT coalesce({_is(e, 'YES')}, false)",
            f"SELECT missing_per_rec, '{name}', 'open_but_cleared', precinct FROM p "
            f"WHERE d_last_seen IS NOT NULL AND d_located IS NULL AND {_is(c, 'YES')}",
            f"SELECT missing_per_rec, '{name}', 'located_not_cleared', precinct FROM p "
            f"WHERE d_located IS NOT NULL AND {_is(c, 'NO')}",
        ]
    return f"WITH p AS ({LATEST_PARSED_SQL}) " + " UNION ALL ".join(parts)


# Contradicting registry flags on current records.
REGISTRY_FLAG_AUDIT_SQL = _audit_sql()

# Cleared shares per time-to-located bucket.
REGISTRY_CLEARANCE_BY_BUCKET_SQL = f"""
WITH p AS ({PARSED_CASES_SQL}),
c AS (SELECT {BUCKET_SQL} AS bucket, count(*) AS rows, count(*) FILTER (WHERE {_is('ncic_cleared', 'YES')}) AS ncic_cleared_yes,
             count(*) FILTER (WHERE {_is('acic_cleared', 'YES')}) AS acic_cleared_yes FROM p GROUP BY 1)
SELECT bucket, rows, ncic_cleared_yes, acic_cleared_yes, {pct_sql("ncic_cleared_yes", "rows")} AS ncic_cleared_pct,
       {pct_sql("acic_cleared_yes", "rows")} AS acic_cleared_pct FROM c
"""


def _by_precinct_sql() -> str:
    parts = [
        f"SELECT {PRECINCT_KEY_SQL} AS precinct, '{label}' AS category, "
        f"count(*) FILTER (WHERE {_is(col, 'YES')}) AS yes_count, count(*) FILTER (WHERE {_is(col, 'NO')}) AS no_count "
        f"FROM missing_persons GROUP BY 1"
        for label, col in REGISTRY_FLAGS
    ]
    return " UNION ALL ".join(parts)


# Four registry tallies per precinct key.
NCIC_ACIC_STATUS_BY_PRECINCT_SQL = _by_precinct_sql()
