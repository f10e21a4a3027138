"""Parsing raw lines of the daily CSV export files with built-in functions.

Line 1 of a file is its header. Other lines: one trailing carriage return
is dropped, then the line is split on commas; a field may be wrapped in
double quotes, inside which commas are literal and two quotes stand for one.
A quoted field must close and be followed by a comma or the line end. A line
is good when it splits into exactly 13 fields; empty lines, wrong field
counts and stray or unclosed quotes are quarantined with a reason.

The grammar is checked with one regular expression per line. Its
quantifiers are possessive, so matching is linear in the line length and
very long fields cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.schema import CASE_TEXT_COLUMNS

# One CSV field: quoted (doubled quotes inside) or unquoted without quotes or commas.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Any well-quoted line, whatever its field count.
WELL_QUOTED = rf"^{FIELD}(?:,{FIELD})*+\z"
# A field followed by its separator (used to extract the fields of a good line).
FIELD_THEN_SEP = rf"({FIELD})(?:,|\z)"
# Quoted segments (to count separators outside quotes).
QUOTED = r'"(?:[^"]++|"")*+"'

# The header every export file must carry (ASCII case ignored, byte-order mark allowed).
EXPECTED_HEADER = ",".join(CASE_TEXT_COLUMNS)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def header_ok(line: Column) -> Column:
    """True when a header line names the 13 columns in order."""
    no_bom = F.regexp_replace(line, "^﻿", "")
    return F.translate(no_bom, _UPPER, _LOWER) == F.lit(EXPECTED_HEADER)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field and undouble inner quotes; empty -> null."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value != "", value)


def line_reason(line: Column) -> Column:
    """Why a data line does not split into the 13 fields; null for a good line."""
    text = _strip_cr(line)
    separators = F.length(F.regexp_replace(F.regexp_replace(text, QUOTED, ""), "[^,]", ""))
    return (
        F.when(text == "", "empty_line")
        .when(~text.rlike(WELL_QUOTED), "bad_quoting")
        .when(separators != len(CASE_TEXT_COLUMNS) - 1,
              F.concat(F.lit("wrong_field_count:"), (separators + 1).cast("string")))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with their 13 fields or a quarantine reason.

    Input: file_name, line_no, line, received_at (repeated deliveries already
    removed). Output adds `fields` (array of 13 nullable strings, null for bad
    lines) and `reason` (null for good lines).
    """
    text, reason = _strip_cr(F.col("line")), line_reason(F.col("line"))
    raw = F.slice(F.regexp_extract_all(text, F.lit(FIELD_THEN_SEP), 1), 1, len(CASE_TEXT_COLUMNS))
    fields = F.when(reason.isNull(), F.transform(raw, _unquote))
    return lines.where(F.col("line_no") > 1).select("*", reason.alias("reason"), fields.alias("fields"))


def field_columns(fields: Column | None = None) -> list[Column]:
    """The 13 case columns from a fields array (default column `fields`), in header order."""
    fields = F.col("fields") if fields is None else fields
    return [fields.getItem(i).alias(c) for i, c in enumerate(CASE_TEXT_COLUMNS)]
