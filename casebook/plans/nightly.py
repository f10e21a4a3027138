"""The nightly refresh: new export files and amendments are merged into the
stored case table, and the reports are published from it.

The stored table keeps, per record, the newest exported row and the latest SET
of each field, with the instants that decide between them. Each of these is a
maximum, so merging is one grouping of old and new rows, and the result depends
neither on their order nor on how they were split into runs, nor on repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.versions import CHANGE_DELETE, CHANGE_MERGE, CHANGE_SET
from casebook.plans.cases import parse_case_rows
from casebook.plans.ingest import (
    contents_of, export_line_outcomes, file_contents, good_export_rows, publish_reports, quarantined_lines,
)
from casebook.schema import CASE_COLUMNS, SETTABLE_FIELDS
from casebook.sources import tables
from casebook.sources.store import RoundTables, TableStore, store_for

_EXPORTED = [c for c in CASE_COLUMNS if c not in ("missing_per_rec", "extracted_at")]


def _exported(rows: DataFrame, at: str, from_file: bool) -> DataFrame:
    """Exported rows as parts of the stored table; of two rows of one instant the one from a file, then the later line, is newer."""
    place = [F.col(c) if from_file else F.lit(None).cast(t).alias(c) for c, t in (("file_name", "string"), ("line_no", "long"))]
    return rows.select("missing_per_rec", F.struct(
        F.col(at).alias("extracted_at"), F.lit(from_file).alias("from_file"), *place,
        *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in _EXPORTED],
    ).alias("exported"))


def _amended(updates: DataFrame) -> DataFrame:
    """Amendments as parts of the stored table."""
    change = F.upper(F.trim("change_type"))
    value = F.struct("updated_at", "update_id", F.col("new_value").alias("value"))
    return updates.select(
        "missing_per_rec", change.isin(CHANGE_DELETE, CHANGE_MERGE).alias("removed"),
        *[F.when((change == CHANGE_SET) & (F.col("field") == f), value).alias(f"set_{f}") for f in SETTABLE_FIELDS],
    )


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per record from any number of parts."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("missing_per_rec").agg(
        F.max("exported").alias("exported"), F.bool_or("removed").alias("removed"),
        *[F.max(f"set_{f}").alias(f"set_{f}") for f in SETTABLE_FIELDS],
    )


def current_cases(stored: DataFrame) -> DataFrame:
    """Remaining records of the stored table with their amendments, and last_update_at."""
    kept = stored.where(F.col("exported").isNotNull() & ~F.coalesce("removed", F.lit(False)))
    columns = {c: F.col(f"exported.{c}") for c in CASE_COLUMNS if c != "missing_per_rec"}
    for f in SETTABLE_FIELDS:
        columns[f] = F.when(F.col(f"set_{f}").isNotNull(), F.col(f"set_{f}.value")).otherwise(columns[f])
    return kept.select(
        "missing_per_rec", *[value.alias(c) for c, value in columns.items()],
        F.greatest(*[F.col(f"set_{f}.updated_at") for f in SETTABLE_FIELDS]).alias("last_update_at"),
    )


def merge_arrivals(store: TableStore, cases: DataFrame, lines: DataFrame, updates: DataFrame) -> str:
    """Merge what has arrived since the last run into the stored table; return its version.

    A version holds the table, the files (with their contents, so a file
    that has other lines now is read again) and amendments taken in so far, and the lines that
    the run could not read. It counts from its commit on: a run stopped before
    that leaves the last version current, and the next run takes in the same input.
    When nothing has arrived, nothing is written. Case rows are all merged again
    when there are others than at the last run, as a repeat alters nothing.
    """
    spark, last, case_rows = store.spark, store.current(), cases.agg(contents_of("missing_per_rec", "extracted_at")).first()[0]
    exported = [_exported(cases, "extracted_at", from_file=False)]
    files = file_contents(lines)
    ids = updates.select("update_id").distinct()
    parts = exported
    if last:
        others = store.latest_commit().get("case_rows") != case_rows
        parts = [spark.read.parquet(f"{last}/cases"), *(exported if others else [])]
        new_files = files.join(spark.read.parquet(f"{last}/files"), ["file_name", "contents"], "left_anti")
        lines = lines.join(new_files.select("file_name"), "file_name", "left_semi")
        taken = spark.read.parquet(f"{last}/amendments")
        updates = updates.join(taken, "update_id", "left_anti")
        if not others and lines.isEmpty() and updates.isEmpty():
            return last
        ids = ids.unionByName(taken).distinct()
        files = files.unionByName(spark.read.parquet(f"{last}/files")).distinct()
    outcomes = RoundTables(spark, "nightly-lines").cut(export_line_outcomes(lines))
    version = store.new_version()
    parts += [_exported(good_export_rows(outcomes), "received_at", from_file=True), _amended(updates)]
    _merged(parts).write.parquet(f"{version}/cases")
    quarantined_lines(outcomes).write.parquet(f"{version}/quarantine")
    files.write.parquet(f"{version}/files")
    ids.write.parquet(f"{version}/amendments")
    store.commit(version, job="nightly_case_refresh", case_rows=case_rows)
    return version


def nightly_case_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: merge new export files and amendments into the stored case table, publish
    the reports from it and return it.

    A run that stopped while publishing is completed by the next one.
    """
    version = merge_arrivals(
        store_for(spark, "nightly_cases", tables_dir), tables.missing_persons(spark, tables_dir),
        tables.export_lines(spark, tables_dir), tables.case_updates(spark, tables_dir),
    )
    current = current_cases(spark.read.parquet(f"{version}/cases"))
    parsed = RoundTables(spark, "nightly-reports").cut(parse_case_rows(current))
    publish_reports(spark, "nightly_reports", tables_dir, parsed, run_id=version)
    return current.select(*CASE_COLUMNS, "last_update_at")
