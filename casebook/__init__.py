"""casebook: case-report analytics for missing-person records on Spark.

The package turns raw case exports (untyped text, double loads, re-exports,
amendments) into cleaned, typed tables and a family of reports: headline
figures, gap-filled monthly series with trailing statistics, time-to-located
histograms, demographic breakdowns, registry-flag tallies, data-quality audits,
record versioning and streaming upkeep of the same figures.

Layout:
  functions/  column expressions (date rule, labels, buckets, exact rounding)
  operators/  reusable DataFrame operators (series, aggregates, versions, graphs)
  sources/    table readers, export-file parsing, versioned table storage, sinks
  plans/      the jobs: each takes (spark, tables_dir) and returns a DataFrame
  streaming/  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
