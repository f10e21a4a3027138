"""The parsed case view and the enriched case table.

`parse_cases` is the one place dates are read from text; every report reads
its output. It is a narrow projection (no shuffle), so it fuses into each
report's scan stage, and Catalyst prunes it to the columns a report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import parse_case_date
from casebook.operators.versions import latest_versions
from casebook.functions.labels import (
    duration_bucket,
    misstype_category,
    race_category,
    sex_category,
    span_days,
    span_status,
    yes_no_flag,
)
from casebook.schema import CASE_COLUMNS
from casebook.sources import tables
from casebook.sources.store import store_for

PARSED_COLUMNS = [
    "missing_per_rec", "incident_num", "reported_on", "date_last_seen", "date_located",
    "ethnicity", "race", "sex", "misstype", "ncic_entered", "ncic_cleared",
    "acic_entered", "acic_cleared", "precinct", "extracted_at", "d_last_seen", "d_located",
]


def parse_case_rows(raw: DataFrame) -> DataFrame:
    """Raw case rows -> parsed view: reported_on becomes a date; d_last_seen and
    d_located are added; every other case column passes through; every row is
    kept. A frame carrying only some case columns gives the parsed view of
    those columns."""
    present = set(raw.columns)
    return raw.select(
        *[parse_case_date("reported_on").alias("reported_on") if c == "reported_on" else F.col(c)
          for c in CASE_COLUMNS if c in present],
        *([parse_case_date("date_last_seen").alias("d_last_seen")] if "date_last_seen" in present else []),
        *([parse_case_date("date_located").alias("d_located")] if "date_located" in present else []),
    )


def current_case_rows(cases: DataFrame, columns) -> DataFrame:
    """Parsed view of the newest export of each record, carrying only the given
    raw columns (plus the record number and export instant). Picking versions
    moves every carried column through a shuffle, so carrying only what a job
    reads keeps that shuffle narrow."""
    keep = ["missing_per_rec"] + [c for c in CASE_COLUMNS if c in columns and c not in ("missing_per_rec", "extracted_at")]
    keep.append("extracted_at")
    return parse_case_rows(latest_versions(cases.select(*keep), columns=keep))


def parsed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed view over missing_persons of a tables folder (lazy, not stored)."""
    return parse_case_rows(tables.missing_persons(spark, tables_dir))


def parse_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: read the raw case table with its explicit schema, parse its dates,
    store the parsed table as a new version and return it as stored."""
    parsed = parsed_cases(spark, tables_dir)
    store = store_for(spark, "parsed_cases", tables_dir)
    store.write(parsed, job="parse_cases")
    return store.read().select(*PARSED_COLUMNS)


def enrich_case_rows(parsed: DataFrame) -> DataFrame:
    """Per-row derived fields used across the reports, one row per input row."""
    return parsed.select(
        "missing_per_rec",
        "extracted_at",
        "reported_on",
        "d_last_seen",
        "d_located",
        span_days("d_last_seen", "d_located").alias("days_missing"),
        duration_bucket("d_last_seen", "d_located").alias("bucket"),
        span_status("d_last_seen", "d_located").alias("span_status"),
        misstype_category("misstype").alias("misstype_category"),
        sex_category("sex").alias("sex_category"),
        race_category("race", "ethnicity").alias("race_category"),
        yes_no_flag("ncic_entered").alias("ncic_entered"),
        yes_no_flag("ncic_cleared").alias("ncic_cleared"),
        yes_no_flag("acic_entered").alias("acic_entered"),
        yes_no_flag("acic_cleared").alias("acic_cleared"),
    )


def case_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: write the enriched case table (derived fields per case row) and return it."""
    enriched = enrich_case_rows(parsed_cases(spark, tables_dir))
    store = store_for(spark, "enriched_cases", tables_dir)
    store.write(enriched, job="case_enrichment")
    return store.read()


# ---------------------------------------------------------------------------
# The same view in DuckDB SQL, used by tests as an independent statement of
# the date rule and labels. Fragments are composed into per-report SQL.
# ---------------------------------------------------------------------------


def _date_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({t}, '0000') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT ends_with({t}, '/0000') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


def parsed_sql(source: str) -> str:
    """The parsed view over any relation with the raw case columns."""
    return (
        "SELECT missing_per_rec, incident_num, "
        + _date_sql("reported_on")
        + " AS reported_on, date_last_seen, date_located, ethnicity, race, sex, misstype, "
        "ncic_entered, ncic_cleared, acic_entered, acic_cleared, precinct, extracted_at, "
        + _date_sql("date_last_seen")
        + " AS d_last_seen, "
        + _date_sql("date_located")
        + f" AS d_located FROM {source}"
    )


# missing_persons with parsed reported_on, d_last_seen and d_located.
PARSED_CASES_SQL = parsed_sql("missing_persons")

# Newest export row of each record (raw columns).
LATEST_VERSIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY missing_per_rec ORDER BY extracted_at DESC) AS rn FROM missing_persons) WHERE rn = 1"
)

# The parsed view over the newest export row of each record.
LATEST_PARSED_SQL = parsed_sql(f"({LATEST_VERSIONS_SQL})")

# Precinct key: spaces trimmed, upper-cased, blank as null.
PRECINCT_KEY_SQL = "nullif(upper(trim(precinct, ' ')), '')"


def days_bucket_sql(days: str) -> str:
    """Bucket label of a non-negative day count (null otherwise)."""
    return (
        f"CASE WHEN ({days}) IS NULL OR ({days}) < 0 THEN NULL WHEN ({days}) <= 1 THEN '0-1d' "
        f"WHEN ({days}) <= 7 THEN '2-7d' WHEN ({days}) <= 20 THEN '8-20d' "
        f"WHEN ({days}) <= 89 THEN '21-89d' ELSE '90+d' END"
    )


def signed_pct_sql(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to 2 places, exactly (any sign of num)."""
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({num}) * ((20000 * abs({num}) + ({den})) // (2 * ({den}))) / 100.0 + 0.0 END"
    )


# Time-to-located bucket of a parsed row.
BUCKET_SQL = (
    "CASE WHEN d_last_seen IS NULL THEN 'Unknown/Invalid' "
    "WHEN d_located IS NULL THEN 'Still Missing' "
    "WHEN d_located - d_last_seen < 0 THEN 'Unknown/Invalid' "
    "WHEN d_located - d_last_seen <= 1 THEN '0-1d' "
    "WHEN d_located - d_last_seen <= 7 THEN '2-7d' "
    "WHEN d_located - d_last_seen <= 20 THEN '8-20d' "
    "WHEN d_located - d_last_seen <= 89 THEN '21-89d' ELSE '90+d' END"
)

# Missing-type, sex and race labels of a row.
MISSTYPE_SQL = (
    "CASE upper(trim(misstype, ' ')) WHEN 'ADULT' THEN 'Adult' "
    "WHEN 'JUVENILE' THEN 'Juvenile' ELSE 'Unknown' END"
)
SEX_SQL = (
    "CASE WHEN upper(trim(sex, ' ')) IN ('MALE', 'M') THEN 'Male' "
    "WHEN upper(trim(sex, ' ')) IN ('FEMALE', 'F') THEN 'Female' ELSE 'Unknown' END"
)
RACE_SQL = (
    "CASE WHEN lower(race) LIKE '%american indian%' OR lower(race) LIKE '%alaskan native%' "
    "OR lower(race) LIKE '%native american%' THEN 'American Indian / Alaskan Native' "
    "WHEN lower(race) LIKE '%asian%' OR lower(race) LIKE '%pacific islander%' THEN 'Asian / Pacific Islander' "
    "WHEN lower(race) LIKE '%white%' AND upper(trim(ethnicity, ' ')) = 'HISPANIC' THEN 'Hispanic White' "
    "WHEN lower(race) LIKE '%white%' AND upper(trim(ethnicity, ' ')) = 'NON-HISPANIC' THEN 'Non-Hispanic White' "
    "WHEN lower(race) LIKE '%white%' THEN 'White (Ethnicity Unknown)' "
    "WHEN lower(race) LIKE '%black%' THEN 'Black' ELSE 'Unknown' END"
)


def pct_sql(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to 2 places, exactly (num >= 0)."""
    return f"CASE WHEN ({den}) > 0 THEN ((20000 * ({num}) + ({den})) // (2 * ({den}))) / 100.0 END"


def mean_sql(total: str, n: str) -> str:
    """total / n rounded half away from zero to 2 places, exactly (total >= 0)."""
    return f"CASE WHEN ({n}) > 0 THEN ((200 * ({total}) + ({n})) // (2 * ({n}))) / 100.0 END"


# Gap-filled monthly report counts over the parsed view (needs CTE p).
MONTHLY_SERIES_SQL = (
    "m AS (SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports "
    "FROM p WHERE reported_on IS NOT NULL GROUP BY 1), "
    "s AS (SELECT CAST(unnest(generate_series(CAST(min(mon) AS TIMESTAMP), CAST(max(mon) AS TIMESTAMP), "
    "INTERVAL 1 MONTH)) AS DATE) AS mon FROM m), "
    "series AS (SELECT s.mon, coalesce(m.reports, 0) AS reports FROM s LEFT JOIN m USING (mon))"
)
