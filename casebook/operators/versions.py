"""Record versions and amendments.

A case record (missing_per_rec) is exported many times; amendments (SET,
DELETE, MERGE) arrive separately, out of order and sometimes twice. These
operators keep one row per record and apply amendments by a last-writer-wins
rule on (updated_at, update_id), so the outcome never depends on arrival order.

Picking the newest row of a record is an aggregate (`max_by` over the
version instant) rather than a ranking window: it combines map-side, so a
record with very many versions is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.schema import CASE_COLUMNS, SETTABLE_FIELDS

CHANGE_SET, CHANGE_DELETE, CHANGE_MERGE = "SET", "DELETE", "MERGE"


def latest_versions(cases: DataFrame, key: str = "missing_per_rec", order: str = "extracted_at",
                    columns=CASE_COLUMNS) -> DataFrame:
    """One row per record: the row with the greatest export instant.

    Rows equal in (key, order) are copies, so which copy is kept does not matter.
    """
    others = [c for c in columns if c != key]
    return (
        cases.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in others])
        .select(*columns)
    )


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Amendments with repeated deliveries counted once and change_type normalised.

    Rows equal in update_id are whole copies, so an all-column distinct keeps
    one of each; it runs as a hash aggregate with map-side combine.
    """
    return updates.distinct().withColumn("change_type", F.upper(F.trim(F.col("change_type"))))


def removed_records(updates: DataFrame) -> DataFrame:
    """Records with any DELETE or MERGE amendment (one row each)."""
    return (
        updates.where(F.col("change_type").isin(CHANGE_DELETE, CHANGE_MERGE))
        .select("missing_per_rec")
        .distinct()
    )


def apply_field_winners(current: DataFrame, winners: DataFrame, removed: DataFrame,
                        columns=CASE_COLUMNS) -> DataFrame:
    """Current rows minus removed records, each SET field replaced by its winner.

    Adds last_update_at (greatest updated_at of the record's SETs, null if none).
    Winners are pivoted to one row per record with a fixed field list, so the
    join back to the current table is one-to-one on missing_per_rec.
    """
    wide = (
        winners.groupBy("missing_per_rec")
        .pivot("field", SETTABLE_FIELDS)
        .agg(F.first("value"))
    )
    last = winners.groupBy("missing_per_rec").agg(F.max("set_at").alias("last_update_at"))
    wide = wide.join(last, "missing_per_rec")
    renamed = wide.select("missing_per_rec", "last_update_at",
                          *[F.col(f).alias(f"_set_{f}") for f in SETTABLE_FIELDS])
    kept = current.join(removed, "missing_per_rec", "left_anti")
    joined = kept.join(renamed, "missing_per_rec", "left")
    out = [
        F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c)
        if c in SETTABLE_FIELDS else F.col(c)
        for c in columns
    ]
    return joined.select(*out, "last_update_at")


def record_amendments(updates: DataFrame) -> DataFrame:
    """One row per amended record, from a single grouping of the amendments.

    removed tells of any DELETE or MERGE, last_update_at is the greatest
    updated_at of the SETs, and _set_<field> holds the value of the field's
    latest SET (a struct, so a SET to null differs from none). Repeated
    deliveries change none of these, so they need no removal first.
    """
    change = F.upper(F.trim("change_type"))
    is_set = (change == CHANGE_SET) & F.col("field").isin(*SETTABLE_FIELDS)
    order = F.struct("updated_at", "update_id")
    return updates.groupBy("missing_per_rec").agg(
        F.bool_or(change.isin(CHANGE_DELETE, CHANGE_MERGE)).alias("removed"),
        F.max(F.when(is_set, F.col("updated_at"))).alias("last_update_at"),
        *[F.max_by(F.struct(F.col("new_value").alias("v")), F.when(is_set & (F.col("field") == f), order)).alias(f"_set_{f}")
          for f in SETTABLE_FIELDS],
    )


def flagged_versions(current: DataFrame, updates: DataFrame, columns=CASE_COLUMNS) -> DataFrame:
    """Current rows (one per record) with every SET applied, plus last_update_at
    and removed, which is true for deleted and merged-away records."""
    joined = current.join(record_amendments(updates), "missing_per_rec", "left")
    return joined.select(
        *[F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c)
          if c in SETTABLE_FIELDS else F.col(c) for c in columns],
        "last_update_at", F.coalesce("removed", F.lit(False)).alias("removed"),
    )


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The amended case table: current rows (one per record) with all amendments applied."""
    return flagged_versions(current, updates).where(~F.col("removed")).drop("removed")
