"""Data-quality audits of the raw case table: column profiles, unreadable
dates and the raw spellings behind each category label.

Profiles unpivot the row into (column, value) pairs inside the scan stage and
first aggregate per distinct pair, so repeated values collapse map-side; the
per-column figures are then sums over distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import parse_case_date
from casebook.functions.labels import ethnicity_label, misstype_category, race_category, sex_category
from casebook.plans.cases import MISSTYPE_SQL, RACE_SQL, SEX_SQL, _date_sql
from casebook.schema import CASE_TEXT_COLUMNS, DATE_TEXT_COLUMNS
from casebook.sources import tables

PROFILED_COLUMNS = CASE_TEXT_COLUMNS + ["precinct"]
CATEGORY_COLUMNS = ["misstype", "sex", "race", "ethnicity"]

# Spellings that say "no information" (compared with white space removed, upper case).
NO_INFORMATION = ["", "UNKNOWN", "N/A", "NA", "NOTAVAILABLE"]


def _pairs(df: DataFrame, columns, extra=()) -> DataFrame:
    arr = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), *extra) for c in columns
    ])
    return df.select(F.explode(arr).alias("p")).select("p.*")


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per text column, rows, nulls, blanks, distinct values, unreadable dates and longest value."""
    mp = tables.missing_persons(spark, tables_dir)
    per_value = _pairs(mp, PROFILED_COLUMNS).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    v = F.col("raw_value")
    blank = v.isNotNull() & (F.trim(v) == "")
    bad = v.isNotNull() & ~blank & parse_case_date(v).isNull() & F.col("column_name").isin(*DATE_TEXT_COLUMNS)
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
            F.count(v).alias("distinct_values"),
            F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("_bad"),
            F.max(F.char_length(v)).alias("max_length"),
        )
        .select(
            "column_name", "rows", "nulls", "blanks", "distinct_values",
            F.when(F.col("column_name").isin(*DATE_TEXT_COLUMNS), F.col("_bad")).alias("bad_dates"),
            F.col("max_length").cast("int"),
        )
    )


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: date texts the date rule cannot read, per column, with counts and first export."""
    mp = tables.missing_persons(spark, tables_dir)
    pairs = _pairs(mp, DATE_TEXT_COLUMNS, [F.col("extracted_at")])
    return (
        pairs.where(F.col("raw_value").isNotNull() & parse_case_date("raw_value").isNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("extracted_at").alias("first_extracted_at"))
    )


def _label_of(column: F.Column, value: F.Column) -> F.Column:
    return (
        F.when(column == "misstype", misstype_category(value))
        .when(column == "sex", sex_category(value))
        .when(column == "race", race_category(value, F.lit(None).cast("string")))
        .otherwise(ethnicity_label(value))
    )


def raw_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: every raw spelling of the category columns with its rows and report label."""
    mp = tables.missing_persons(spark, tables_dir)
    counts = _pairs(mp, CATEGORY_COLUMNS).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("label", _label_of(F.col("column_name"), F.col("raw_value")))


def unmapped_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: spellings labelled Unknown although they carry information (rule maintenance)."""
    raw = raw_category_values(spark, tables_dir)
    squeezed = F.upper(F.regexp_replace(F.col("raw_value"), r"[\s\p{Z}]", ""))
    return raw.where(
        F.col("column_name").isin("misstype", "sex", "race")
        & (F.col("label") == "Unknown")
        & F.col("raw_value").isNotNull()
        & ~squeezed.isin(*NO_INFORMATION)
    ).select("column_name", "raw_value", "rows")


# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------


def _profile_sql() -> str:
    parts = []
    for c in PROFILED_COLUMNS:
        bad = (
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND ({_date_sql(c)}) IS NULL)"
            if c in DATE_TEXT_COLUMNS else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, {bad} AS bad_dates, "
            f"CAST(max(length({c})) AS INTEGER) AS max_length FROM missing_persons"
        )
    return " UNION ALL ".join(parts)


# Per-column profile of the raw case table.
COLUMN_QUALITY_PROFILE_SQL = _profile_sql()

# Unreadable date texts per date column.
DATE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS occurrences, min(extracted_at) AS first_extracted_at "
    f"FROM missing_persons WHERE {c} IS NOT NULL AND ({_date_sql(c)}) IS NULL GROUP BY {c}"
    for c in DATE_TEXT_COLUMNS
)

_LABEL_SQL = {
    "misstype": MISSTYPE_SQL,
    "sex": SEX_SQL,
    "race": RACE_SQL.replace("ethnicity", "CAST(NULL AS VARCHAR)"),
    "ethnicity": "CASE WHEN upper(trim(ethnicity, ' ')) IN ('HISPANIC', 'NON-HISPANIC') THEN upper(trim(ethnicity, ' ')) END",
}

# Raw spellings of the category columns with their labels.
RAW_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows, {_LABEL_SQL[c]} AS label "
    f"FROM missing_persons GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)

# Spellings labelled Unknown that still carry information.
UNMAPPED_CATEGORY_VALUES_SQL = f"""
SELECT column_name, raw_value, rows FROM ({RAW_CATEGORY_VALUES_SQL})
WHERE column_name IN ('misstype', 'sex', 'race') AND label = 'Unknown' AND raw_value IS NOT NULL
  AND upper(regexp_replace(raw_value, '[\\s\\p{{Z}}]', '', 'g')) NOT IN ({", ".join(f"'{v}'" for v in NO_INFORMATION)})
"""
