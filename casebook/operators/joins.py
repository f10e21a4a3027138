"""Joins in which a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more rows than one task should take alone.
HOT_KEY_ROWS = 1_000_000
# Hot keys are spread over this many salted copies.
HOT_KEY_SALTS = 32


def skew_split_at_runtime(spark) -> bool:
    """Whether adaptive execution splits skewed join partitions for this session."""
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true") == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true") == "true")


def join_to_unique(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                   salt: bool | None = None, hot_rows: int | None = None, salts: int | None = None) -> DataFrame:
    """Join `left` to `right`, where `right` has at most one row per key, when
    a few keys may hold a large share of `left` (a survivor many records merge
    into, an incident with very many records).

    With adaptive execution's skew-join handling on (the default), the join
    is planned as is: at run time an oversized partition of `left` is split
    into several tasks, each joined with the matching `right` rows, using the
    shuffle's own statistics and no extra pass. When that handling is off, or
    `salt` is True, hot keys are salted explicitly: one aggregate finds the
    keys of `left` with more than `hot_rows` rows; these get a random salt in
    [0, salts) and the matching right rows are copied once per salt; all other
    rows join as usual with salt 0.
    """
    if salt is None:
        salt = not skew_split_at_runtime(left.sparkSession)
    if not salt:
        return left.join(right, left[left_key] == right[right_key], how)
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    salts = HOT_KEY_SALTS if salts is None else salts
    hot = (
        left.groupBy(F.col(left_key).alias("_hot")).count().where(F.col("count") > hot_rows)
        .select("_hot", F.lit(True).alias("_is_hot"))
    )
    salted_left = left.join(hot, left[left_key] == F.col("_hot"), "left").select(
        *[left[c] for c in left.columns],
        F.when(F.col("_is_hot"), (F.rand() * salts).cast("int")).otherwise(F.lit(0)).alias("_salt_l"),
    )
    salted_right = right.join(hot, right[right_key] == F.col("_hot"), "left").select(
        *[right[c] for c in right.columns],
        F.explode(
            F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_salt_r"),
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (F.col("_salt_l") == F.col("_salt_r"))
    # Semi and anti joins keep only left columns; the drop is a no-op for the right salt then.
    return salted_left.join(salted_right, cond, how).drop("_salt_l", "_salt_r")
