"""How many different persons were reported missing in any span of time.

A sketch of a few kilobytes per day stands for the persons reported on it. Sketches
of several days merge into that of their span, in which a person counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.joins import join_to_unique
from casebook.plans.ingest import contents_of
from casebook.plans.level_shifts import plausible_reports
from casebook.plans.persons import person_record_linkage
from casebook.sources.store import RoundTables, TableStore, store_for

SKETCH_SIZE_LOG = 13  # for a standard error of about 1.1%


def summarise_days(store: TableStore, reports: DataFrame) -> DataFrame:
    """Bring the stored sketches per day up to date with the reports (person, reported_on); return them.

    Only days whose reports are others than before get a new sketch; all others
    are kept as they are.
    """
    days = RoundTables(store.spark, "reported-days").cut(
        reports.groupBy("reported_on").agg(contents_of("person").alias("contents")))
    stored = store.read()
    kept = stored.join(days, ["reported_on", "contents"], "left_semi") if stored is not None else None
    changed = days.join(kept.select("reported_on"), "reported_on", "left_anti") if kept is not None else days
    if kept is None or not changed.isEmpty() or kept.count() != stored.count():
        sketches = join_to_unique(reports.withColumnRenamed("reported_on", "day"), changed, "day", "reported_on").groupBy(
            "reported_on", "contents").agg(F.hll_sketch_agg("person", F.lit(SKETCH_SIZE_LOG)).alias("persons"))
        store.write(sketches if kept is None else sketches.unionByName(kept), job="persons_by_span")
    return store.read()


def persons_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """persons_est for the days from first to last, from the sketches alone."""
    within = summaries.where(F.col("reported_on").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("persons")), F.lit(0)).alias("persons_est"))


def persons_by_months(summaries: DataFrame) -> DataFrame:
    """from_mon, to_mon and persons_est for every span of whole months in the reported period.

    The months' sketches are merged one after the other for each first month, so
    there is one merge for each span.
    """
    first, last = summaries.agg(F.trunc(F.min("reported_on"), "month"), F.trunc(F.max("reported_on"), "month")).first()
    months = summaries.groupBy(F.trunc("reported_on", "month").alias("mon")).agg(F.hll_union_agg("persons").alias("persons"))
    every = summaries.sparkSession.range(1 if first else 0).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("to_mon"))
    spans = every.join(months, F.col("to_mon") == F.col("mon"), "left").select("to_mon", "persons", F.explode(F.sequence(
        F.lit(first).cast("date"), F.col("to_mon"), F.expr("interval 1 month"))).alias("from_mon"))
    so_far = Window.partitionBy("from_mon").orderBy("to_mon").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("from_mon", "to_mon", F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("persons").over(so_far)), F.lit(0)).alias("persons_est"))


def persons_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: keep sketches of the persons reported per day, and answer every span of months from them."""
    linked = person_record_linkage(spark, tables_dir).select(F.col("missing_per_rec").alias("_rec"), "person_id")
    reports = plausible_reports(spark, tables_dir).join(linked, F.col("missing_per_rec") == F.col("_rec"), "left").select(
        "reported_on", F.coalesce("person_id", "missing_per_rec").alias("person"))
    reports = RoundTables(spark, "reported-persons").cut(reports)
    return persons_by_months(summarise_days(store_for(spark, "persons_per_day", tables_dir), reports))
