"""What leaves the house: every published figure as rows, from any case source,
and an extract of the case data that is fit for public release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from casebook.functions.labels import duration_bucket, misstype_category, precinct_key, race_category, sex_category
from casebook.plans.cases import current_case_rows, parse_case_rows
from casebook.plans.reports import REPORTS
from casebook.sources import tables
from casebook.sources.store import RoundTables


def report_figures(parsed: DataFrame) -> DataFrame:
    """All figures of the eleven reports: report, item, measure, value.

    item names the report's row by its dates and labels, joined by ' | '.
    """
    figures = None
    for name, build in REPORTS.items():
        report = build(parsed)
        labels = [f.name for f in report.schema if isinstance(f.dataType, (DateType, StringType))]
        numbers = [c for c in report.columns if c not in labels]
        rows = report.select(
            F.lit(name).alias("report"),
            F.concat_ws(" | ", *[F.col(c).cast("string") for c in labels]).alias("item"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])),
        )
        figures = rows if figures is None else figures.unionByName(rows)
    return figures


def figures_from_source(spark: SparkSession, source: str, fmt: str = "table", **options) -> DataFrame:
    """The figures of all reports on a case table named in the catalog, or on any
    other source that `read_cases` takes, such as a database table (fmt "jdbc").

    Dates may be dates or text. The source is read once: the reports share a
    parsed copy in the checkpoint folder.
    """
    parsed = parse_case_rows(tables.read_cases(spark, source, fmt, **options))
    return report_figures(RoundTables(spark, "report-figures").cut(parsed))


# Records that every published combination of traits stands for, at least.
PUBLIC_GROUP_SIZE = 10
PUBLIC_TRAITS = ["report_year", "precinct", "race_category", "sex_category", "misstype_category"]


def release_in_groups(counts: DataFrame, group_size: int = PUBLIC_GROUP_SIZE) -> DataFrame:
    """Combinations of PUBLIC_TRAITS and bucket with their records, masked until safe.

    Combinations of traits with enough records are released as they are. The
    rest lose one trait after the other, precinct first, and are judged anew
    each time; what is still too rare without any is withheld.
    """
    state = counts.withColumn("released", F.lit(False))
    for masked in [None, *PUBLIC_TRAITS[1:]]:
        if masked:
            state = state.withColumn(masked, F.when(F.col("released"), F.col(masked)).otherwise("*"))
        state = state.groupBy("released", *PUBLIC_TRAITS, "bucket").agg(F.sum("records").alias("records"))
        together = F.sum("records").over(Window.partitionBy("released", *PUBLIC_TRAITS))
        state = state.withColumn("released", F.col("released") | (together >= group_size))
    return state.where("released").groupBy(*PUBLIC_TRAITS, "bucket").agg(F.sum("records").alias("records"))


def public_case_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: current records by year, precinct, labels and time to located, with rare
    combinations masked until each stands for ten at least; its rows per bucket may be smaller."""
    needed = ["reported_on", "date_last_seen", "date_located", "precinct", "race", "ethnicity", "sex", "misstype"]
    counts = (
        current_case_rows(tables.missing_persons(spark, tables_dir), needed)
        .groupBy(
            F.year("reported_on").alias("report_year"),
            F.coalesce(precinct_key("precinct"), F.lit("Unknown")).alias("precinct"),
            race_category("race", "ethnicity").alias("race_category"),
            sex_category("sex").alias("sex_category"),
            misstype_category("misstype").alias("misstype_category"),
            duration_bucket("d_last_seen", "d_located").alias("bucket"),
        )
        .agg(F.count(F.lit(1)).alias("records"), F.count("reported_on").alias("dated"))
        .where(F.col("dated") > 0)
        .drop("dated")
    )
    return release_in_groups(counts)
