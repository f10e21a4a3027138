"""A weighted sample of case records for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources import tables

SAMPLE_SIZE = 1000


def priority_sample(weighted: DataFrame, key: str, weight: str, size: int, seed: int) -> DataFrame:
    """`size` rows drawn in proportion to a weight of 1 or more, with stands_for, how many rows each stands for.

    Each row's priority is its weight over a number between 0 and 1 that follows
    from the seed and its key alone, and the greatest priorities are drawn. So the
    sample of a union is the sample of its parts' samples: tasks pass on size + 1
    rows each, and neither order nor partitions matter. The first row left out
    tells what the others stand for: its priority over their weight, but at least
    1. Summed over any group of rows, that is right on average.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 1) / F.lit(float(1 << 53))
    first = weighted.withColumn("_priority", F.col(weight) / draw).orderBy(F.desc("_priority"), key).limit(size + 1)
    whole = Window.partitionBy()  # size + 1 rows
    left_out = F.when(F.count(F.lit(1)).over(whole) > size, F.min("_priority").over(whole))
    return first.withColumn("_left_out", left_out).withColumn(
        "_place", F.row_number().over(Window.orderBy(F.desc("_priority"), key))).where(F.col("_place") <= size).withColumn(
        "stands_for", F.greatest(F.coalesce(F.col("_left_out") / F.col(weight), F.lit(1.0)), F.lit(1.0))).drop(
        "_priority", "_left_out", "_place")


def review_sample(cases: DataFrame, updates: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Records drawn for review, with their number of amendments; one with n of them weighs n + 1."""
    amended = updates.select("missing_per_rec", "update_id").distinct().groupBy("missing_per_rec").agg(
        F.count(F.lit(1)).alias("amendments"))
    records = cases.select("missing_per_rec").distinct().join(amended, "missing_per_rec", "left").select(
        "missing_per_rec", F.coalesce("amendments", F.lit(0)).alias("amendments"))
    drawn = priority_sample(records.withColumn("weight", F.col("amendments") + 1), "missing_per_rec", "weight", size, seed)
    return drawn.select("missing_per_rec", "amendments", "stands_for")


def case_review_sample(spark: SparkSession, tables_dir: str, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Job: draw case records for manual review, often-amended ones more often."""
    return review_sample(tables.missing_persons(spark, tables_dir), tables.case_updates(spark, tables_dir), size, seed)
