"""Streaming jobs over the case tables.

Each job takes the same (spark, tables_dir) as the batch jobs, streams the
table's files to completion (available-now trigger) and returns the stored
result. Running it again resumes from its checkpoint: files already
processed are not read again, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import parse_case_date, utc_date
from casebook.functions.numbers import round_ratio
from casebook.operators.series import fill_period_gaps, trailing_stats
from casebook.operators.versions import apply_field_winners, distinct_updates, latest_versions, removed_records
from casebook.plans.analysis import ANOMALOUS_MONTHS_SQL
from casebook.plans.cases import PARSED_CASES_SQL
from casebook.plans.ingest import (
    GOOD_COLUMNS,
    INGEST_EXPORT_FILES_SQL,
    export_line_outcomes,
    good_export_rows,
    quarantined_lines,
)
from casebook.plans.records import APPLY_CASE_UPDATES_SQL
from casebook.plans.reports import KPI_SQL
from casebook.schema import SETTABLE_FIELDS
from casebook.sources import tables
from casebook.sources.store import TableStore, is_directory, source_tag, warehouse_root


class StreamPlace:
    """Where a streaming job keeps its checkpoint and its stored outputs."""

    def __init__(self, spark: SparkSession, job: str, source: str):
        self.spark = spark
        self.root = f"{warehouse_root(spark)}/streams/{job}/{source_tag(source)}"
        self.checkpoint = f"{self.root}/_checkpoint"

    def store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{name}")


def _committed_batch(store: TableStore) -> int:
    rec = store.latest_commit()
    return -1 if rec is None else int(rec.get("batch_id", -1))


def _upsert(store: TableStore, changed: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of `keys` present in `changed`; keep every other stored row."""
    current = store.current()
    if current is None:
        merged = changed
    else:
        old = store.spark.read.parquet(current)
        merged = old.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
    store.write(merged, batch_id=batch_id)


def run_available(stream: DataFrame, place: StreamPlace, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", place.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Monthly counts and alerts
# ---------------------------------------------------------------------------


def _monthly_count_stream(cases: DataFrame) -> DataFrame:
    # Rows without a report date form a null month, dropped when the counts are stored.
    mon = F.trunc(parse_case_date("reported_on"), "month")
    return cases.select(mon.alias("mon")).groupBy("mon").agg(F.count(F.lit(1)).alias("reports"))


def maintain_monthly_counts(cases: DataFrame, place: StreamPlace,
                            after_batch: Callable[[DataFrame, int], None] | None = None) -> TableStore:
    """Keep a stored (mon, reports) table current. Late rows update their month;
    the streaming state holds one count per month, with no watermark, so no
    row is ever dropped for arriving late."""
    monthly = place.store("monthly")

    def handle(changed: DataFrame, batch_id: int) -> None:
        if batch_id > _committed_batch(monthly):
            _upsert(monthly, changed.where(F.col("mon").isNotNull()), ["mon"], batch_id)
        if after_batch is not None:
            after_batch(monthly.read(), batch_id)

    run_available(_monthly_count_stream(cases), place, handle)
    return monthly


def streaming_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: monthly report counts kept current as case rows stream in."""
    place = StreamPlace(spark, "monthly_counts", tables_dir)
    store = maintain_monthly_counts(tables.stream_table(spark, tables_dir, "missing_persons"), place)
    return store.read().select("mon", F.col("reports").cast("long")).orderBy("mon")


def _alerts_from_counts(monthly: DataFrame) -> DataFrame:
    series = fill_period_gaps(monthly, "mon", ["reports"])
    mean, sd, z = trailing_stats("reports", "mon", 12)
    scored = series.select("mon", "reports", mean.alias("mean_12mo"), z.alias("zscore_12mo"))
    zc = F.col("zscore_12mo")
    return scored.where(zc.isNotNull() & (F.abs(zc) >= 2.0)).select(
        "mon", "reports", "mean_12mo", "zscore_12mo", F.when(zc > 0, "high").otherwise("low").alias("direction")
    )


ALERT_SCHEMA = "mon date, reports long, mean_12mo double, zscore_12mo double, direction string"


def streaming_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: alerts for months straying from the trailing 12-month pattern,
    republished after every batch so late rows revise them."""
    place = StreamPlace(spark, "anomaly_alerts", tables_dir)
    alerts = place.store("alerts")

    def publish(monthly: DataFrame, batch_id: int) -> None:
        if batch_id > _committed_batch(alerts):
            alerts.write(_alerts_from_counts(monthly), batch_id=batch_id)

    maintain_monthly_counts(tables.stream_table(spark, tables_dir, "missing_persons"), place, publish)
    current = alerts.read()
    if current is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return current.orderBy("mon")


# ---------------------------------------------------------------------------
# Headline figures
# ---------------------------------------------------------------------------


def streaming_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: headline figures kept current as case rows stream in.

    The streaming state is a histogram: rows and open rows per resolved day
    span (null for unresolved rows), a few thousand keys at most. After each
    batch the stored histogram is updated and the figures are recomputed from
    it (the median with `percentile` weighted by the counts) and appended to a
    figures history.
    """
    place = StreamPlace(spark, "kpi", tables_dir)
    hist = place.store("histogram")
    figures = place.store("figures")
    cases = tables.stream_table(spark, tables_dir, "missing_persons")
    seen = parse_case_date("date_last_seen")
    loc = parse_case_date("date_located")
    spans = cases.select(
        F.when(F.datediff(loc, seen) >= 0, F.datediff(loc, seen)).alias("days"),
        (seen.isNotNull() & loc.isNull()).alias("open"),
    )
    state = spans.groupBy("days").agg(F.count(F.lit(1)).alias("rows"), F.count_if("open").alias("open_rows"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= _committed_batch(figures):
            return
        if batch_id > _committed_batch(hist):
            current = hist.current()
            if current is None:
                merged = changed
            else:
                old = spark.read.parquet(current)
                merged = old.join(changed.select("days"), old["days"].eqNullSafe(changed["days"]), "left_anti").unionByName(changed)
            hist.write(merged, batch_id=batch_id)
        h = hist.read()
        now = h.agg(
            F.sum("rows").alias("total_reports"),
            F.percentile("days", F.lit(0.5), F.col("rows")).cast("double").alias("median_days_missing"),
            F.sum("open_rows").alias("_open"),
        ).select(
            F.coalesce(F.col("total_reports"), F.lit(0)).cast("long").alias("total_reports"),
            "median_days_missing",
            round_ratio("_open", "total_reports", multiplier=100).alias("pct_still_missing"),
            F.lit(batch_id).alias("batch_id"),
        )
        previous = figures.read()
        figures.write(now if previous is None else previous.unionByName(now), batch_id=batch_id)

    run_available(state, place, handle)
    out = figures.read()
    if out is None:
        return spark.createDataFrame([(0, None, None)], "total_reports long, median_days_missing double, pct_still_missing double")
    last = out.agg(F.max("batch_id").alias("b"))
    return out.join(last, out["batch_id"] == last["b"]).select("total_reports", "median_days_missing", "pct_still_missing")


# ---------------------------------------------------------------------------
# Daily intake
# ---------------------------------------------------------------------------

# Days a report may precede its export day before the row counts as late.
LATE_INTAKE_DAYS = 30

_INTAKE_PAIRS = "missing_per_rec string, rows long, late_rows long, unparsed_rows long, batch_id long, day date"


def streaming_daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per UTC export day, rows, distinct records, late rows and rows without a report date.

    Each batch stores its (day, record) pre-aggregates under its batch id and
    day (rewritten, not added, if the batch is replayed); the day summaries of
    the days a batch touched are then recomputed from the stored
    pre-aggregates of those days only, so distinct records stay exact across
    batches and a batch reads only its own days.
    """
    place = StreamPlace(spark, "daily_intake", tables_dir)
    pairs_root = f"{place.root}/pairs"
    daily = place.store("daily")
    cases = tables.stream_table(spark, tables_dir, "missing_persons")
    day = utc_date("extracted_at")
    reported = parse_case_date("reported_on")
    rows = cases.select(
        day.alias("day"), "missing_per_rec",
        (F.datediff(day, reported) > LATE_INTAKE_DAYS).alias("late"),
        reported.isNull().alias("unparsed"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        pre = batch.groupBy("day", "missing_per_rec").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"),
            F.count_if("unparsed").alias("unparsed_rows"),
        )
        pre = pre.checkpoint(eager=True)
        pre.write.mode("overwrite").partitionBy("day").parquet(f"{pairs_root}/batch_id={batch_id}")
        if batch_id <= _committed_batch(daily):
            return
        # The days of one batch are few next to the rows; listing them lets the
        # read below open only those days' folders.
        days = [r[0] for r in pre.select("day").distinct().collect()]
        stored = spark.read.schema(_INTAKE_PAIRS).parquet(pairs_root).where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        summary = (
            stored.groupBy("day")
            .agg(
                F.sum("rows").alias("rows"), F.count_distinct("missing_per_rec").alias("records"),
                F.sum("late_rows").alias("late_rows"), F.sum("unparsed_rows").alias("unparsed_rows"),
            )
        )
        _upsert(daily, summary, ["day"], batch_id)

    run_available(rows, place, handle, output_mode="append")
    out = daily.read()
    return out.select(
        "day", F.col("rows").cast("long"), F.col("records").cast("long"), F.col("late_rows").cast("long"),
        F.col("unparsed_rows").cast("long"),
    ).orderBy("day")


# ---------------------------------------------------------------------------
# Amendment upserts
# ---------------------------------------------------------------------------


_AMENDED = "missing_per_rec string, field string, value struct<v:string>, set_at timestamp, set_id long, removed boolean"


def streaming_case_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: apply amendments to the current case table as they stream in.

    Each batch is reduced to the winning SET per (record, field), ordered by
    (updated_at, update_id), and the records it removes, and written under its
    batch id. A batch replayed after a stop rewrites its own output only, so no
    step leaves a table half changed. Readers take the winners over all batches
    and apply them to the newest exported version of each record as of now; an
    older SET never replaces a newer one, whatever the arrival order.
    """
    place = StreamPlace(spark, "case_amendments", tables_dir)
    root = f"{place.root}/amendments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ups = distinct_updates(batch)
        winner = F.max_by(F.struct(F.struct(F.col("new_value").alias("v")).alias("value"), "updated_at", "update_id"),
                          F.struct("updated_at", "update_id"))
        is_set = (F.col("change_type") == "SET") & F.col("field").isin(*SETTABLE_FIELDS)
        sets = ups.where(is_set).groupBy("missing_per_rec", "field").agg(winner.alias("w")).select(
            "missing_per_rec", "field", "w.value", F.col("w.updated_at").alias("set_at"), F.col("w.update_id").alias("set_id"),
            F.lit(False).alias("removed"))
        gone = removed_records(ups).withColumn("removed", F.lit(True))
        sets.unionByName(gone, allowMissingColumns=True).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    run_available(tables.stream_table(spark, tables_dir, "case_updates"), place, handle, output_mode="append")
    amended = spark.read.schema(_AMENDED).parquet(root) if is_directory(spark, root) else spark.createDataFrame([], _AMENDED)
    winners = amended.where(~F.col("removed")).groupBy("missing_per_rec", "field").agg(
        F.max_by(F.struct("value", "set_at"), F.struct("set_at", "set_id")).alias("w")
    ).select("missing_per_rec", "field", "w.value", "w.set_at")
    removed = amended.where("removed").select("missing_per_rec").distinct()
    return apply_field_winners(latest_versions(tables.missing_persons(spark, tables_dir)), winners, removed)


# ---------------------------------------------------------------------------
# Export ingestion
# ---------------------------------------------------------------------------


def streaming_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: ingest export lines as they land; bad lines go to quarantine and a
    repeated delivery adds nothing.

    Each batch keeps only lines whose (file_name, line_no) is not stored by an
    earlier batch (looked up in the folders of the batch's receipt days and
    files only), classifies them and writes good rows and quarantined lines
    under its batch id and receipt day; a replayed batch rewrites its own
    output.
    """
    place = StreamPlace(spark, "export_ingest", tables_dir)
    good_root, bad_root = f"{place.root}/good", f"{place.root}/quarantine"
    lines = tables.stream_table(spark, tables_dir, "export_lines")
    keys = ["file_name", "line_no"]
    # A batch without good or without bad lines leaves a folder without files, so the columns are stated.
    outcomes_of = export_line_outcomes(spark.createDataFrame([], lines.schema))
    schemas = {
        root: rows.withColumns({"batch_id": F.lit(0).cast("long"), "received_day": utc_date("received_at")}).schema
        for root, rows in ((good_root, good_export_rows(outcomes_of)), (bad_root, quarantined_lines(outcomes_of)))
    }

    def stored_keys(batch_id: int, days: list) -> DataFrame | None:
        parts = []
        for root in (good_root, bad_root):
            if is_directory(spark, root):
                parts.append(
                    spark.read.schema(schemas[root]).parquet(root)
                    .where((F.col("batch_id") < batch_id) & F.col("received_day").isin(days))
                    .select(*keys)
                )
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("received_day", utc_date("received_at")).checkpoint(eager=True)
        # A repeated delivery keeps its received_at, so earlier copies of these
        # lines can only sit in the folders of the batch's own receipt days.
        days = [r[0] for r in batch.select("received_day").distinct().collect()]
        files = batch.select("file_name").distinct()
        known = stored_keys(batch_id, days)
        fresh = batch if known is None else batch.join(
            known.join(files, "file_name", "left_semi"), keys, "left_anti"
        )
        outcomes = export_line_outcomes(fresh.drop("received_day")).checkpoint()
        day = utc_date("received_at").alias("received_day")
        good_export_rows(outcomes).withColumn("received_day", day).write.mode("overwrite").partitionBy(
            "received_day").parquet(f"{good_root}/batch_id={batch_id}")
        quarantined_lines(outcomes).withColumn("received_day", day).write.mode("overwrite").partitionBy(
            "received_day").parquet(f"{bad_root}/batch_id={batch_id}")

    run_available(lines, place, handle, output_mode="append")
    good = spark.read.schema(schemas[good_root]).parquet(good_root) if is_directory(spark, good_root) else (
        spark.createDataFrame([], schemas[good_root]))
    return good.select(*GOOD_COLUMNS)


# ---------------------------------------------------------------------------
# SQL statements for DuckDB: once everything has arrived, each job equals a batch result.
# ---------------------------------------------------------------------------


# Months with reports and their counts.
STREAMING_MONTHLY_COUNTS_SQL = f"""
WITH p AS ({PARSED_CASES_SQL})
SELECT CAST(date_trunc('month', reported_on) AS DATE) AS mon, count(*) AS reports FROM p
WHERE reported_on IS NOT NULL GROUP BY 1
"""

# Headline figures over the whole table.
STREAMING_KPI_SQL = KPI_SQL

# Anomalous months over the whole table.
STREAMING_ANOMALY_ALERTS_SQL = ANOMALOUS_MONTHS_SQL

# Export-day intake figures.
STREAMING_DAILY_INTAKE_SQL = f"""
WITH p AS ({PARSED_CASES_SQL})
SELECT CAST(extracted_at AS DATE) AS day, count(*) AS rows, count(DISTINCT missing_per_rec) AS records,
       count(*) FILTER (WHERE CAST(extracted_at AS DATE) - reported_on > {LATE_INTAKE_DAYS}) AS late_rows,
       count(*) FILTER (WHERE reported_on IS NULL) AS unparsed_rows
FROM p GROUP BY 1
"""

# The amended case table.
STREAMING_CASE_UPSERTS_SQL = APPLY_CASE_UPDATES_SQL

# Good export rows.
STREAMING_EXPORT_INGEST_SQL = INGEST_EXPORT_FILES_SQL
