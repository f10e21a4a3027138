"""Readers for the case tables.

Every table is read with its explicit, all-nullable schema, so a file with
a drifted type fails loudly instead of being inferred. Only the columns a
job selects are decoded: Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known case tables from a tables folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_cases(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a raw case table from files (parquet, csv, json, orc), a catalog
    table or a database table over JDBC.

    `source` is a path, a catalog table name when fmt is "table", or the
    database table when fmt is "jdbc" (pass url and credentials as options;
    partitionColumn, lowerBound, upperBound and numPartitions split the read).
    Files are read with the explicit schema (CSV expects a header row); tables
    are cast to it, so every source yields the same 15 nullable columns.
    """
    schema = TABLE_SCHEMAS["missing_persons"]
    if fmt in ("table", "jdbc"):
        raw = spark.read.table(source) if fmt == "table" else (
            spark.read.format("jdbc").option("dbtable", source).options(**options).load()
        )
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema).options(**options)
    if fmt == "csv":
        reader = reader.option("header", options.get("header", "true"))
    return reader.format(fmt).load(source)


def missing_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "missing_persons")


def case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_updates")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "precincts")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named table as a stream of arriving Parquet files.

    When the table is a folder, files landing in it are picked up as they
    arrive; the session setting casebook.stream.maxFilesPerTrigger bounds
    how many files one micro-batch takes. When it is a single file, its folder is watched for files of that
    name only.
    """
    from casebook.sources.store import is_directory

    path = table_path(tables_dir, name)
    if max_files_per_trigger is None:
        setting = spark.conf.get("casebook.stream.maxFilesPerTrigger", None)
        max_files_per_trigger = int(setting) if setting else None
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
