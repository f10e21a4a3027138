"""Tables that a job writes once in the shared folder and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.store import checkpoint_root


class StageTables:
    """Intermediate tables of one run, under the session's checkpoint folder.

    Writing cuts the plan: a lost executor repeats tasks of one step only, and
    a table that several steps read is computed once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/casebook-stages/{job}-{uuid.uuid4().hex}"
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count:04d}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
