"""Record-level jobs: current versions, amendments, history, merges, groups
and the audits of exports and amendments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.dates import parse_case_date, utc_date
from casebook.functions.numbers import round_ratio
from casebook.operators.graph import connected_components, follow_links
from casebook.operators.joins import join_to_unique
from casebook.operators.versions import (
    CHANGE_DELETE,
    CHANGE_MERGE,
    CHANGE_SET,
    apply_updates,
    distinct_updates,
    flagged_versions,
    latest_versions,
)
from casebook.schema import CASE_COLUMNS, CASE_TEXT_COLUMNS, SETTABLE_FIELDS
from casebook.sources import tables
from casebook.sources.store import RoundTables, store_for

# ---------------------------------------------------------------------------
# Current versions and amendments
# ---------------------------------------------------------------------------


def latest_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: one current row per record (newest export, double loads dropped),
    stored as the current-version table and returned as stored."""
    current = latest_versions(tables.missing_persons(spark, tables_dir))
    store = store_for(spark, "current_versions", tables_dir)
    store.write(current, job="latest_record_versions")
    return store.read().select(*CASE_COLUMNS)


def amended_cases(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest version of every record with all amendments applied; deleted and
    merged-away records removed; last_update_at added."""
    return apply_updates(latest_versions(cases), updates)


def apply_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: merge all amendments into the stored current case table.

    The amended table is a pure function of the export versions and the
    amendments (last writer wins on updated_at, then update_id), so it is
    recomputed and stored as a whole new version: rerunning with the same
    amendments stores the same rows, and a run stopped before its commit
    leaves the previous version current.
    """
    amended = amended_cases(tables.missing_persons(spark, tables_dir), tables.case_updates(spark, tables_dir))
    store = store_for(spark, "amended_cases", tables_dir)
    store.write(amended, job="apply_case_updates")
    return store.read().select(*CASE_COLUMNS, "last_update_at")


# Default instant for cases_as_of.
AS_OF_DEFAULT = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def cases_as_of_frame(cases: DataFrame, updates: DataFrame, instant: dt.datetime) -> DataFrame:
    """The amended case table as it stood at `instant` (exports and amendments up to then)."""
    ts = F.lit(instant).cast("timestamp")
    return amended_cases(cases.where(F.col("extracted_at") <= ts), updates.where(F.col("updated_at") <= ts))


def cases_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Job: the case table as it stood at an instant (default 2022-01-01 UTC)."""
    return cases_as_of_frame(
        tables.missing_persons(spark, tables_dir), tables.case_updates(spark, tables_dir), instant
    ).select(*CASE_COLUMNS, "last_update_at")


def kpi_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: headline figures over the amended case table, plus records removed.

    Removed records stay as flagged rows, so one aggregate gives all figures.
    """
    keep = ["missing_per_rec", "date_last_seen", "date_located", "extracted_at"]
    current = latest_versions(tables.missing_persons(spark, tables_dir).select(*keep), columns=keep)
    flagged = flagged_versions(current, tables.case_updates(spark, tables_dir), keep).select(
        "removed", parse_case_date("date_last_seen").alias("d_last_seen"), parse_case_date("date_located").alias("d_located")
    )
    kept = ~F.col("removed")
    days = F.datediff("d_located", "d_last_seen")
    agg = flagged.agg(
        F.count_if(kept).alias("total_reports"),
        F.percentile(F.when(kept & (days >= 0), days), F.lit(0.5)).alias("median_days_missing"),
        F.count_if(kept & F.col("d_last_seen").isNotNull() & F.col("d_located").isNull()).alias("_open"),
        F.count_if("removed").alias("records_removed"),
    )
    return agg.select(
        "total_reports",
        F.col("median_days_missing").cast("double").alias("median_days_missing"),
        round_ratio("_open", "total_reports", multiplier=100).alias("pct_still_missing"),
        "records_removed",
    )


# ---------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------

HISTORY_COLUMNS = [c for c in CASE_TEXT_COLUMNS if c != "missing_per_rec"] + ["precinct"]
LONG_RECORD = 100_000  # exports and amendments of one record that one task still takes


def _instants(cases: DataFrame, updates: DataFrame, by_record: bool = False) -> DataFrame:
    """One row per record and instant `t` with an export or amendment: whether it exports the
    record, whether it closes it, and the value that it gives each column (null if none).

    At one instant amendments apply after the export, ties going to the greater update_id.
    With `by_record` all rows of a record are in one task.
    """
    change = F.upper(F.trim("change_type"))
    versions = cases.select(
        "missing_per_rec", F.col("extracted_at").alias("t"), F.struct(*HISTORY_COLUMNS).alias("version"))
    changes = updates.select(
        "missing_per_rec", F.col("updated_at").alias("t"), "update_id", "new_value",
        F.when(change == CHANGE_SET, F.col("field")).alias("field"),
        change.isin(CHANGE_DELETE, CHANGE_MERGE).alias("closes"),
    )
    sets = {
        c: F.max_by(F.struct(F.col("new_value").alias("v")), F.when(F.col("field") == c, F.col("update_id")))
        for c in SETTABLE_FIELDS
    }
    events = versions.unionByName(changes, allowMissingColumns=True)
    grouped = (events.repartition("missing_per_rec") if by_record else events).groupBy("missing_per_rec", "t").agg(
        F.max("version").alias("version"), F.coalesce(F.bool_or("closes"), F.lit(False)).alias("closes"),
        *[value.alias(f"_set_{c}") for c, value in sets.items()],
    )
    exported = F.col("version").isNotNull()
    of_version = {c: F.when(exported, F.struct(F.col(f"version.{c}").alias("v"))) for c in HISTORY_COLUMNS}
    return grouped.select(
        "missing_per_rec", "t", "closes", exported.alias("exported"),
        *[(F.coalesce(f"_set_{c}", of_version[c]) if c in sets else of_version[c]).alias(c) for c in HISTORY_COLUMNS],
    )


def record_history(cases: DataFrame, updates: DataFrame, blocks: int | None = None, long_record: int = LONG_RECORD) -> DataFrame:
    """Versioned history: one row per record state with valid_from / valid_to.

    An export sets the whole state, an amendment one column. A DELETE or MERGE
    closes the history; instants before the first export are ignored, and so
    are those that change nothing.

    Rows are shuffled once, by record. Only records with more than `long_record`
    exports and amendments are cut into blocks, or all records if `blocks` is given.
    """
    if blocks:
        return _history_in_blocks(cases, updates, blocks)
    key = "missing_per_rec"
    long = RoundTables(cases.sparkSession, "long-records").cut(
        cases.select(key).unionByName(updates.select(key)).groupBy(key).count().where(F.col("count") > long_record).select(key))
    if long.isEmpty():
        return _history_by_record(cases, updates)
    # Each has more than `long_record` rows, so there are few.
    rest, own = ([df.join(F.broadcast(long), key, how) for df in (cases, updates)] for how in ("left_anti", "left_semi"))
    return _history_by_record(*rest).unionByName(_history_in_blocks(*own))


def _history_by_record(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """The history of records that each fit into one task."""
    key = "missing_per_rec"
    record = Window.partitionBy(key)
    in_order = record.orderBy("t")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    running = _instants(cases, updates, by_record=True).select(
        key, "t", "closes", F.max("exported").over(so_far).alias("known"),
        F.struct(*[F.last(c, ignorenulls=True).over(so_far).getField("v").alias(c) for c in HISTORY_COLUMNS]).alias("state"),
    ).where("known")
    states = running.withColumn("closed_at", F.min(F.when(F.col("closes"), F.col("t"))).over(record)).where(
        F.col("closed_at").isNull() | (F.col("t") < F.col("closed_at")))
    previous = F.lag("state").over(in_order)
    return states.withColumn("previous", previous).where(
        F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("state"))).select(
        key, F.col("t").alias("valid_from"), F.coalesce(F.lead("t").over(in_order), "closed_at").alias("valid_to"), "state.*")


def _history_in_blocks(cases: DataFrame, updates: DataFrame, blocks: int | None = None) -> DataFrame:
    """The history of records of any length.

    Instants are sorted by record and time and cut into blocks of equal size
    (`blocks` of them, by default as many as the session's shuffle partitions),
    so a record with very many events is spread over several tasks. Only records
    that lie across a block's border need anything from another block. There is
    at most one of these per border, so what they carry over is broadcast.
    """
    key = "missing_per_rec"
    in_block, record = Window.partitionBy(key, "block").orderBy("t"), Window.partitionBy(key)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    before = record.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    placed = _instants(cases, updates).repartitionByRange(*([blocks] if blocks else []), key, "t")
    running = placed.withColumn("block", F.spark_partition_id()).select(
        key, "t", "block", "closes", F.max("exported").over(so_far).alias("known"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in HISTORY_COLUMNS],
    )
    closing = F.when(F.col("closes"), F.col("t"))
    own_close = F.min(F.when(F.col("known"), closing)).over(Window.partitionBy(key, "block"))
    running = RoundTables(cases.sparkSession, "case-history").cut(running.withColumn("own_close", own_close))

    across = running.groupBy(key).agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    parts = running.join(F.broadcast(across.select(key)), key).groupBy(key, "block").agg(
        F.max("known").alias("known"), F.min(closing).alias("any_close"), F.min("own_close").alias("own_close"),
        F.max_by(F.struct(*HISTORY_COLUMNS), "t").alias("end"),
    )
    carried = parts.select(
        key, "block", "any_close", "own_close", F.coalesce(F.max("known").over(before), F.lit(False)).alias("known_before"),
        F.struct(*[F.last(f"end.{c}", ignorenulls=True).over(before).alias(c) for c in HISTORY_COLUMNS]).alias("before"),
    ).select(
        key, "block", "known_before", "before",
        F.min(F.when(F.col("known_before"), F.col("any_close")).otherwise(F.col("own_close"))).over(record).alias("closed_at"),
    )

    def changes(how: str) -> DataFrame:
        """Instants that start a state: of all records, or with an inner join of those across borders."""
        states = running.join(F.broadcast(carried), [key, "block"], how).select(
            key, "t", "block",
            (F.col("known") | F.coalesce("known_before", F.lit(False))).alias("known"),
            F.when(F.col("known_before").isNull(), F.col("own_close")).otherwise(F.col("closed_at")).alias("closed_at"),
            F.struct(*[F.coalesce(c, f"before.{c}").getField("v").alias(c) for c in HISTORY_COLUMNS]).alias("state"),
            F.when(F.col("known_before"), F.struct(*[F.col(f"before.{c}.v").alias(c) for c in HISTORY_COLUMNS])).alias("before"),
        ).where(F.col("known") & (F.col("closed_at").isNull() | (F.col("t") < F.col("closed_at"))))
        previous = F.coalesce(F.lag("state").over(in_block), F.col("before"))
        return states.withColumn("previous", previous).where(
            F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("state")))

    later = changes("inner").groupBy(key, "block").agg(F.min("t").alias("first")).select(
        key, "block", F.lead("first").over(record.orderBy("block")).alias("next_block"))
    return changes("left").join(F.broadcast(later), [key, "block"], "left").select(
        key, F.col("t").alias("valid_from"),
        F.coalesce(F.lead("t").over(in_block), "next_block", "closed_at").alias("valid_to"), "state.*",
    )


def case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: write the versioned history table and return it as stored."""
    hist = record_history(tables.missing_persons(spark, tables_dir), tables.case_updates(spark, tables_dir))
    store = store_for(spark, "case_history", tables_dir)
    store.write(hist, job="case_history")
    return store.read()


def month_end_status(history: DataFrame) -> DataFrame:
    """For each record and month of a history: open, closed or invalid, as known at the month's end.

    Each state yields only the months whose last instant it covers. A month's
    rows stay as they are whatever is exported or amended later.
    """
    start, end = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    newest = history.agg(F.max(start)).first()[0]
    last = F.least(F.add_months(end, -1), F.lit(newest).cast("date"))
    months = F.when(start <= last, F.sequence(start, last, F.expr("interval 1 month")))
    # Dates are read once per state, before it is repeated for its months.
    states = history.select(
        "missing_per_rec", months.alias("months"),
        parse_case_date("date_last_seen").alias("seen"), parse_case_date("date_located").alias("located"),
    ).select("missing_per_rec", F.explode("months").alias("mon"), "seen", "located")
    day, seen, located = F.last_day("mon"), F.col("seen"), F.col("located")
    return states.select(
        "missing_per_rec", "mon",
        F.when(seen.isNull() | (seen > day) | (located < seen), "invalid")
        .when(located <= day, "closed").otherwise("open").alias("status"),
    )


def record_status_at_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: whether each case was open or closed at each month end, from the stored history."""
    return month_end_status(case_history(spark, tables_dir))


# ---------------------------------------------------------------------------
# Merges and record groups
# ---------------------------------------------------------------------------


def merge_links(updates: DataFrame) -> DataFrame:
    """node -> next: each merged-away record's latest MERGE target (ties to the greater update_id)."""
    ups = distinct_updates(updates)
    return (
        ups.where((F.col("change_type") == CHANGE_MERGE) & F.col("merged_into").isNotNull())
        .groupBy(F.col("missing_per_rec").alias("node"))
        .agg(F.max_by("merged_into", F.struct("updated_at", "update_id")).alias("next"))
    )


def resolve_record_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the surviving record of every merged-away record, following chains to the end."""
    walked = follow_links(merge_links(tables.case_updates(spark, tables_dir)))
    return walked.select(
        F.col("node").alias("missing_per_rec"),
        F.col("end").alias("survivor"),
        F.col("hops").cast("int").alias("hops"),
    )


def record_groups(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Connected groups of records linked by a shared incident number or a merge."""
    nodes = cases.select(F.col("missing_per_rec").alias("node")).distinct()
    members = cases.where(F.col("incident_num").isNotNull()).select("incident_num", "missing_per_rec").distinct()
    hub = members.groupBy("incident_num").agg(F.min("missing_per_rec").alias("_hub"))
    hub = hub.withColumnRenamed("incident_num", "_incident")
    incident_edges = join_to_unique(members, hub, "incident_num", "_incident").select(
        F.col("missing_per_rec").alias("a"), F.col("_hub").alias("b")
    )
    ups = distinct_updates(updates)
    merge_edges = ups.where(
        (F.col("change_type") == CHANGE_MERGE) & F.col("merged_into").isNotNull()
    ).select(F.col("missing_per_rec").alias("a"), F.col("merged_into").alias("b"))
    comp = connected_components(nodes, incident_edges.unionByName(merge_edges))
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("group_size"))
    return join_to_unique(comp, sizes, "component", "_c").select(
        F.col("node").alias("missing_per_rec"), F.col("component").alias("group_id"), "group_size"
    )


def case_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: record groups through shared incident numbers or merge amendments."""
    return record_groups(tables.missing_persons(spark, tables_dir), tables.case_updates(spark, tables_dir))


# ---------------------------------------------------------------------------
# Audits of exports and amendments
# ---------------------------------------------------------------------------


def duplicate_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: groups of rows loaded more than once, identical in every column."""
    cases = tables.missing_persons(spark, tables_dir)
    return (
        cases.groupBy(*CASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("missing_per_rec", "extracted_at", "copies")
    )


def conflicting_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: records exported more than once with different content, and the columns that changed.

    After exact copies are dropped, rows of a record are its versions. A column
    changed when its smallest and largest value differ, comparing one-field
    structs so that null counts as a value; min/max need no distinct expansion.
    """
    cases = tables.missing_persons(spark, tables_dir).distinct()
    compared = [c for c in CASE_COLUMNS if c not in ("missing_per_rec", "extracted_at")]
    agg = cases.groupBy("missing_per_rec").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        *[(F.min(F.struct(F.col(c).alias("v"))) != F.max(F.struct(F.col(c).alias("v")))).alias(f"_chg_{c}")
          for c in compared],
    )
    names = F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in sorted(compared)])
    return agg.where(F.col("versions") >= 2).select(
        "missing_per_rec", "versions", "first_extracted_at", "last_extracted_at",
        F.array_compact(names).alias("changed_columns"),
    )


def orphan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: amendments naming no record of the case table, per source."""
    ups = distinct_updates(tables.case_updates(spark, tables_dir))
    known = (
        tables.missing_persons(spark, tables_dir)
        .select(F.col("missing_per_rec").alias("_rec")).distinct().withColumn("_k", F.lit(True))
    )
    marked = join_to_unique(ups, known, "missing_per_rec", "_rec", "left")
    orphan = F.col("_k").isNull()
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(orphan).alias("orphans"),
        F.count_distinct(F.when(orphan, F.col("missing_per_rec"))).alias("orphan_records"),
    )


def update_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: SETs of one field of one record with different values at the same instant."""
    ups = distinct_updates(tables.case_updates(spark, tables_dir)).where(F.col("change_type") == CHANGE_SET)
    return (
        ups.groupBy("missing_per_rec", "field", "updated_at")
        .agg(
            F.count_distinct(F.struct(F.col("new_value").alias("v"))).alias("values"),
            F.count(F.lit(1)).alias("_ids"),
            F.max("update_id").alias("winning_update_id"),
        )
        .where((F.col("_ids") >= 2) & (F.col("values") >= 2))
        .drop("_ids")
    )


def update_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: monthly amendment volume by change type and source, with late arrivals.

    An update is late when some update with a smaller update_id has a later
    updated_at.
    """
    ups = distinct_updates(tables.case_updates(spark, tables_dir))
    late = _late_flags(ups)
    return (
        late.withColumn("mon", F.trunc(utc_date("updated_at"), "month"))
        .groupBy("mon", "change_type", "source")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_distinct("missing_per_rec").alias("records"),
            F.count_if("_late").alias("late_updates"),
        )
    )


def _late_flags(ups: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add _late: updated_at earlier than that of some update with a smaller update_id.

    Updates are sorted by update_id into blocks of equal size, by default as
    many as the session's shuffle partitions. Each needs only the newest instant
    of the blocks before it: one row per block, which is broadcast.
    """
    placed = ups.repartitionByRange(*([blocks] if blocks else []), "update_id").withColumn("_blk", F.spark_partition_id())
    placed = RoundTables(ups.sparkSession, "late-updates").cut(placed)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_blk").agg(F.max("updated_at").alias("_newest")).select(
        "_blk", F.max("_newest").over(earlier(Window.orderBy("_blk"))).alias("_prior"))
    newest = F.greatest(F.max("updated_at").over(earlier(Window.partitionBy("_blk").orderBy("update_id"))), F.col("_prior"))
    return placed.join(F.broadcast(before), "_blk").withColumn("_late", F.coalesce(newest > F.col("updated_at"), F.lit(False)))


# ---------------------------------------------------------------------------
# The same results as SQL statements for DuckDB (tables registered as views
# under their names), used by the tests as an independent statement of each job.
# ---------------------------------------------------------------------------

_CASE_COLS_SQL = ", ".join(CASE_COLUMNS)

# Newest export row per record.
LATEST_RECORD_VERSIONS_SQL = f"""
SELECT {_CASE_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY missing_per_rec ORDER BY extracted_at DESC) AS rn
  FROM missing_persons) WHERE rn = 1
"""


def _amended_sql(case_filter: str = "TRUE", update_filter: str = "TRUE") -> str:
    fields = ", ".join(f"'{f}'" for f in SETTABLE_FIELDS)
    joins = "\n".join(
        f"LEFT JOIN win AS w_{f} ON w_{f}.missing_per_rec = c.missing_per_rec AND w_{f}.field = '{f}'"
        for f in SETTABLE_FIELDS
    )
    cols = ", ".join(
        f"CASE WHEN w_{c}.field IS NOT NULL THEN w_{c}.new_value ELSE c.{c} END AS {c}"
        if c in SETTABLE_FIELDS else f"c.{c}"
        for c in CASE_COLUMNS
    )
    return f"""
WITH cur AS (
  SELECT {_CASE_COLS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY missing_per_rec ORDER BY extracted_at DESC) AS rn
    FROM missing_persons WHERE {case_filter}) WHERE rn = 1),
u AS (SELECT DISTINCT update_id, missing_per_rec, upper(trim(change_type, ' ')) AS ct, field, new_value,
             merged_into, source, updated_at FROM case_updates WHERE {update_filter}),
gone AS (SELECT DISTINCT missing_per_rec FROM u WHERE ct IN ('DELETE', 'MERGE')),
s AS (SELECT * FROM u WHERE ct = 'SET' AND field IN ({fields})),
win AS (SELECT missing_per_rec, field, new_value FROM (
  SELECT *, row_number() OVER (PARTITION BY missing_per_rec, field ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM s) WHERE rn = 1),
last AS (SELECT missing_per_rec, max(updated_at) AS last_update_at FROM s GROUP BY 1)
SELECT {cols}, last.last_update_at
FROM cur AS c
{joins}
LEFT JOIN last ON last.missing_per_rec = c.missing_per_rec
WHERE c.missing_per_rec NOT IN (SELECT missing_per_rec FROM gone)
"""


# Current case table with every amendment applied.
APPLY_CASE_UPDATES_SQL = _amended_sql()

# Case table as it stood at 2022-01-01 00:00 UTC.
CASES_AS_OF_SQL = _amended_sql(
    "extracted_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00'", "updated_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00'"
)


def _kpi_after_updates_sql() -> str:
    from casebook.plans.cases import _date_sql, pct_sql

    return f"""
WITH a AS ({APPLY_CASE_UPDATES_SQL}),
p AS (SELECT {_date_sql('date_last_seen')} AS d_last_seen, {_date_sql('date_located')} AS d_located FROM a),
r AS (SELECT count(*) AS records_removed FROM (SELECT DISTINCT missing_per_rec FROM missing_persons)
      WHERE missing_per_rec NOT IN (SELECT missing_per_rec FROM a))
SELECT count(*) AS total_reports,
       CAST(quantile_cont(CASE WHEN d_located >= d_last_seen THEN d_located - d_last_seen END, 0.5) AS DOUBLE)
         AS median_days_missing,
       {pct_sql("count(*) FILTER (WHERE d_last_seen IS NOT NULL AND d_located IS NULL)", "count(*)")}
         AS pct_still_missing,
       (SELECT records_removed FROM r) AS records_removed
FROM p
"""


# Headline figures over the amended table, with the count of removed records.
KPI_AFTER_UPDATES_SQL = _kpi_after_updates_sql()

# Groups of identical rows.
DUPLICATE_RECORD_AUDIT_SQL = f"""
SELECT missing_per_rec, extracted_at, count(*) AS copies
FROM missing_persons GROUP BY {_CASE_COLS_SQL} HAVING count(*) > 1
"""


def _conflicting_sql() -> str:
    compared = sorted(c for c in CASE_COLUMNS if c not in ("missing_per_rec", "extracted_at"))
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in compared
    )
    return f"""
WITH d AS (SELECT DISTINCT * FROM missing_persons)
SELECT missing_per_rec, count(*) AS versions, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at, list_filter([{flags}], lambda x: x IS NOT NULL) AS changed_columns
FROM d GROUP BY missing_per_rec HAVING count(*) >= 2
"""


# Records with several distinct versions and the columns that differ.
CONFLICTING_RECORD_VERSIONS_SQL = _conflicting_sql()

# Amendments naming no known record, per source.
ORPHAN_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM case_updates),
k AS (SELECT DISTINCT missing_per_rec AS known FROM missing_persons)
SELECT source, count(*) AS updates, count(*) FILTER (WHERE k.known IS NULL) AS orphans,
       count(DISTINCT CASE WHEN k.known IS NULL THEN u.missing_per_rec END) AS orphan_records
FROM u LEFT JOIN k ON k.known = u.missing_per_rec GROUP BY source
"""

# Same-instant SETs of one field with different values.
UPDATE_CONFLICTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM case_updates WHERE upper(trim(change_type, ' ')) = 'SET')
SELECT missing_per_rec, field, updated_at,
       count(DISTINCT new_value) + max(CASE WHEN new_value IS NULL THEN 1 ELSE 0 END) AS "values",
       max(update_id) AS winning_update_id
FROM u GROUP BY 1, 2, 3
HAVING count(*) >= 2 AND count(DISTINCT new_value) + max(CASE WHEN new_value IS NULL THEN 1 ELSE 0 END) >= 2
"""

# Monthly amendment volume with late arrivals.
UPDATE_ACTIVITY_MONTHLY_SQL = """
WITH u AS (SELECT DISTINCT * FROM case_updates),
l AS (SELECT *, coalesce(max(updated_at) OVER (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         > updated_at, false) AS late FROM u)
SELECT CAST(date_trunc('month', CAST(updated_at AS DATE)) AS DATE) AS mon, upper(trim(change_type, ' ')) AS change_type,
       source, count(*) AS updates, count(DISTINCT missing_per_rec) AS records, count(*) FILTER (WHERE late) AS late_updates
FROM l GROUP BY 1, 2, 3
"""
