"""Writers for report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write report rows as JSON records, keeping null fields as nulls.

    Reports are aggregated outputs (one row per month, bucket or label), so by
    default they are written as one file; pass single_file=False for large
    outputs. The path must be new: publication that replaces a report whole
    goes through a versioned store (see casebook.sources.store).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
