"""Ingestion and storage jobs: raw export files into case rows (with a
quarantine), an audit of received files, the restartable incremental load,
the year-partitioned case layout and the publication of the eleven reports.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.versions import latest_versions
from casebook.plans.cases import PARSED_COLUMNS, parsed_cases
from casebook.plans.reports import REPORTS
from casebook.schema import CASE_COLUMNS, CASE_TEXT_COLUMNS
from casebook.sources import tables
from casebook.sources.export_csv import classify_lines, field_columns, header_ok, line_reason
from casebook.sources.store import RoundTables, TableStore, store_for, warehouse_root, source_tag

GOOD_COLUMNS = ["file_name", "line_no", *CASE_TEXT_COLUMNS, "received_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason", "received_at"]


def export_line_outcomes(lines: DataFrame) -> DataFrame:
    """Every data line once, with its fields or quarantine reason.

    Repeated deliveries (identical (file_name, line_no) rows) count once. Each
    line is judged by itself, so a file may arrive in parts; a header that does
    not name the 13 columns shows in the file audit.
    """
    return classify_lines(lines.distinct())


def good_export_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *field_columns(), "received_at"
    )


def quarantined_lines(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: parse all received export lines; store good rows and the quarantine.

    Both outputs are recomputed from the deduplicated lines and stored as new
    versions, so a file delivered again adds no rows.
    """
    outcomes = RoundTables(spark, "export-lines").cut(export_line_outcomes(tables.export_lines(spark, tables_dir)))
    good = store_for(spark, "export_rows", tables_dir)
    bad = store_for(spark, "export_quarantine", tables_dir)
    good.write(good_export_rows(outcomes), job="ingest_export_files")
    bad.write(quarantined_lines(outcomes), job="ingest_export_files")
    return good.read().select(*GOOD_COLUMNS)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per received file, lines, deliveries, header check, good and bad rows."""
    copies = (
        tables.export_lines(spark, tables_dir)
        .groupBy("file_name", "line_no", "line", "received_at").agg(F.count("*").alias("copies"))
    )
    first, reason = F.col("line_no") == 1, line_reason(F.col("line"))
    return copies.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count_distinct("line_no").alias("lines"),
        F.sum(F.when(first, F.col("copies")).otherwise(0)).alias("delivered_times"),
        F.coalesce(F.bool_and(F.when(first, header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
        F.count_if(~first & reason.isNull()).alias("good_rows"),
        F.count_if(~first & reason.isNotNull()).alias("bad_rows"),
    )


# ---------------------------------------------------------------------------
# Incremental load
# ---------------------------------------------------------------------------

_ORDER_COLUMNS = ["_src", "_file", "_line"]


def _newest(rows: DataFrame) -> DataFrame:
    """One row per record: greatest extracted_at, then export-file rows over
    case-table rows, then the greatest (file_name, line_no)."""
    order = F.struct("extracted_at", "_src", "_file", "_line")
    others = [c for c in CASE_COLUMNS + _ORDER_COLUMNS if c != "missing_per_rec"]
    return (
        rows.groupBy("missing_per_rec")
        .agg(F.max_by(F.struct(*others), order).alias("_v"))
        .select("missing_per_rec", *[F.col(f"_v.{c}").alias(c) for c in others])
    )


def file_contents(lines: DataFrame) -> DataFrame:
    """file_name and contents, which differs whenever other lines of a file are there; repeats don't count."""
    return lines.select("file_name", "line_no").distinct().groupBy("file_name").agg(contents_of("line_no").alias("contents"))


def contents_of(*keys: str) -> Column:
    """A short text that tells sets of rows apart by their keys: their number and the sum of their hashes."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*keys).cast("decimal(38,0)")))


# Deltas kept before a load folds them into a new base.
COMPACT_AFTER = 16


def _case_view(spark: SparkSession, state: dict) -> DataFrame:
    """Newest row per record over the base and every delta of a commit."""
    rows = spark.read.parquet(f"{state['version']}/cases")
    deltas = state.get("deltas", [])
    if deltas:
        rows = rows.unionByName(spark.read.parquet(*[f"{d}/cases" for d in deltas]))
    return _newest(rows) if deltas else rows


def _loaded_files(spark: SparkSession, state: dict) -> DataFrame:
    paths = [f"{state['version']}/files"] + [f"{d}/files" for d in state.get("deltas", [])]
    return spark.read.parquet(*paths)


def load_export_files(spark: SparkSession, store: TableStore, base_cases: DataFrame,
                      lines: DataFrame, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Add export files not loaded yet to the stored case table; return the table.

    A file counts as loaded with the lines that were there. One that has other
    lines now, as it arrives in parts, is loaded again.

    `base_cases` is read as it is now on every run, so rows exported since the
    last load count as well.

    Merge on read: a commit names a base (one row per record, plus the file
    names already folded into it) and a list of deltas, each holding one
    load's new rows, the files it loaded and its quarantined lines. A load
    writes only its delta and commits it, so its cost follows the files
    loaded, not the table size; readers take the newest row per record over
    base and deltas. Every `compact_after` loads the deltas are folded into a
    new base. The commit is the single atomic step: a stopped load leaves the
    previous commit current, and the rerun loads the same files again.
    """
    exported = latest_versions(base_cases).select(
        *CASE_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("long").alias("_line"),
    )
    state = store.latest_commit()
    if state is None:
        first = store.new_version()
        exported.write.parquet(f"{first}/cases")
        spark.createDataFrame([], "file_name string, contents string").write.parquet(f"{first}/files")
        store.commit(first, deltas=[], job="incremental_case_load")
        state = store.latest_commit()
    files = file_contents(lines).join(_loaded_files(spark, state), ["file_name", "contents"], "left_anti")
    pending = lines.join(files, "file_name", "left_semi")
    if pending.isEmpty():
        return _newest(_case_view(spark, state).unionByName(exported)).select(*CASE_COLUMNS)
    outcomes = export_line_outcomes(pending)
    delta = store.new_version()
    good_export_rows(outcomes).select(
        *[F.lit(None).cast("string").alias(c) if c == "precinct"
          else F.col("received_at").alias(c) if c == "extracted_at" else F.col(c) for c in CASE_COLUMNS],
        F.lit(1).alias("_src"), F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
    ).write.parquet(f"{delta}/cases")
    files.write.parquet(f"{delta}/files")
    quarantined_lines(outcomes).write.parquet(f"{delta}/quarantine")
    deltas = state.get("deltas", []) + [delta]
    if len(deltas) > compact_after:
        folded = store.new_version()
        _case_view(spark, dict(state, deltas=deltas)).write.parquet(f"{folded}/cases")
        _loaded_files(spark, dict(state, deltas=deltas)).distinct().write.parquet(f"{folded}/files")
        store.commit(folded, deltas=[], job="incremental_case_load", folded=deltas)
    else:
        store.commit(state["version"], deltas=deltas, job="incremental_case_load")
    return _newest(_case_view(spark, store.latest_commit()).unionByName(exported)).select(*CASE_COLUMNS)


def incremental_case_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: load every export file received and not yet loaded into the stored case table."""
    store = store_for(spark, "incremental_cases", tables_dir)
    return load_export_files(
        spark, store, tables.missing_persons(spark, tables_dir), tables.export_lines(spark, tables_dir)
    )


# ---------------------------------------------------------------------------
# Layout and publication
# ---------------------------------------------------------------------------


def write_case_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: store the parsed case table partitioned by report year, sorted by
    report date within each partition; rows without a date keep a partition.

    Rows are range-partitioned on (report_year, reported_on, missing_per_rec)
    before writing, so a busy year, or even one busy day, is split over
    several tasks instead of landing in one.
    """
    parsed = parsed_cases(spark, tables_dir).withColumn("report_year", F.year("reported_on"))
    laid_out = parsed.repartitionByRange("report_year", "reported_on", "missing_per_rec").sortWithinPartitions(
        "report_year", "reported_on"
    )
    store = store_for(spark, "case_layout", tables_dir)
    store.write(laid_out, partition_by=["report_year"], job="write_case_layout")
    back = store.read(schema=laid_out.schema)
    return back.select(*PARSED_COLUMNS, F.col("report_year").cast("int").alias("report_year"))


def publish_reports(spark: SparkSession, folder: str, source: str, parsed: DataFrame, run_id: str) -> list[tuple[str, int]]:
    """Publish each report as JSON records in its own store, with its row count.

    Reports already committed for this run are left as they are, so a stopped run can be called again.
    """
    counts = []
    for name, build in REPORTS.items():
        store = store_for(spark, f"{folder}/{name}", source)
        done = store.latest_commit()
        if done is None or done.get("run_id") != run_id:
            version = store.new_version()
            build(parsed).coalesce(1).write.option("ignoreNullFields", "false").json(version)
            n = spark.read.json(version).count()
            store.commit(version, format="json", run_id=run_id, row_count=n)
            done = store.latest_commit()
        counts.append((name, int(done["row_count"])))
    return counts


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: recompute the eleven reports from one parsed snapshot and publish
    each as JSON records; returns (report, row_count).

    The case table is parsed once into a snapshot for the run. Each report is
    written whole as a new version of its own store and committed with the run
    id, so readers never see a half-written report. If a run stops, the next
    call resumes it: reports already committed for that run are skipped and
    the rest are computed from the same snapshot. A manifest with the run
    time and row counts closes the run.
    """
    runs = store_for(spark, "refresh_runs", tables_dir)
    last = runs.latest_commit()
    if last is not None and last.get("status") == "started":
        run_id, snapshot = last["run_id"], last["snapshot"]
    else:
        run_id = uuid.uuid4().hex
        snap_store = TableStore(spark, f"{warehouse_root(spark)}/refresh_snapshots/{source_tag(tables_dir)}")
        snapshot = snap_store.write(parsed_cases(spark, tables_dir), job="refresh_reports", run_id=run_id)
        runs.commit(snapshot, run_id=run_id, snapshot=snapshot, status="started", started_at=time.time())
    counts = publish_reports(spark, "reports", tables_dir, spark.read.parquet(snapshot), run_id)
    manifest = spark.createDataFrame(counts, "report string, row_count long")
    manifests = store_for(spark, "refresh_manifests", tables_dir)
    manifests.write(
        manifest.withColumn("run_id", F.lit(run_id)).withColumn("finished_at", F.current_timestamp()),
        fmt="json", run_id=run_id,
    )
    runs.commit(snapshot, run_id=run_id, snapshot=snapshot, status="finished", finished_at=time.time())
    return manifest


# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------

_F = '(?:"(?:[^"]|"")*"|[^",]*)'
_GROUPS = ",".join(f'("(?:[^"]|"")*"|[^",]*)' for _ in CASE_TEXT_COLUMNS)
_NAMES = ", ".join(f"'{c}'" for c in CASE_TEXT_COLUMNS)
_UNQUOTED = ", ".join(
    f"nullif(CASE WHEN starts_with(x.{c}, '\"') THEN replace(substring(x.{c}, 2, length(x.{c}) - 2), '\"\"', '\"') "
    f"ELSE x.{c} END, '') AS {c}"
    for c in CASE_TEXT_COLUMNS
)
_CLASSIFIED_SQL = f"""
l AS (SELECT DISTINCT * FROM export_lines),
h AS (SELECT file_name, bool_and(lower(CASE WHEN starts_with(line, chr(65279)) THEN substring(line, 2) ELSE line END)
        = '{",".join(CASE_TEXT_COLUMNS)}') AS header_ok FROM l WHERE line_no = 1 GROUP BY 1),
d AS (SELECT l.file_name, l.line_no, l.received_at, regexp_replace(l.line, '\\r$', '') AS t
      FROM l WHERE l.line_no > 1),
c AS (SELECT *, regexp_full_match(t, '{_F}(?:,{_F}){{12}}') AS good FROM d)
"""

# Good export rows, one per (file_name, line_no).
INGEST_EXPORT_FILES_SQL = f"""
WITH {_CLASSIFIED_SQL},
x AS (SELECT file_name, line_no, received_at, unnest(regexp_extract(t, '^{_GROUPS}$', [{_NAMES}])) FROM c WHERE good)
SELECT x.file_name, x.line_no, {_UNQUOTED}, x.received_at FROM x
"""

# Per-file audit of received export files.
EXPORT_FILE_AUDIT_SQL = f"""
WITH {_CLASSIFIED_SQL},
r AS (SELECT file_name, min(received_at) AS received_at, count(*) FILTER (WHERE line_no = 1) AS delivered_times,
             count(DISTINCT line_no) AS lines FROM export_lines GROUP BY 1),
g AS (SELECT file_name, count(*) FILTER (WHERE good) AS good_rows, count(*) FILTER (WHERE NOT good) AS bad_rows
      FROM c GROUP BY 1)
SELECT r.file_name, r.received_at, r.lines, r.delivered_times, coalesce(h.header_ok, false) AS header_ok,
       coalesce(g.good_rows, 0) AS good_rows, coalesce(g.bad_rows, 0) AS bad_rows
FROM r LEFT JOIN h USING (file_name) LEFT JOIN g USING (file_name)
"""

# Case table after loading every export file: newest row per record.
INCREMENTAL_CASE_LOAD_SQL = f"""
WITH e AS ({INGEST_EXPORT_FILES_SQL}),
u AS (SELECT {", ".join(CASE_COLUMNS)}, 0 AS src, CAST(NULL AS VARCHAR) AS f, CAST(NULL AS BIGINT) AS n FROM missing_persons
      UNION ALL
      SELECT {", ".join("CAST(NULL AS VARCHAR) AS precinct" if c == "precinct" else "received_at AS extracted_at"
                        if c == "extracted_at" else c for c in CASE_COLUMNS)}, 1, file_name, line_no FROM e)
SELECT {", ".join(CASE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY missing_per_rec ORDER BY extracted_at DESC, src DESC, f DESC NULLS LAST,
                                n DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
"""
