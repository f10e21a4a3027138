"""Column expressions shared by every job: all built-in Spark functions."""

from casebook.functions.dates import parse_case_date, utc_date, month_start
from casebook.functions.labels import (
    BUCKET_LABELS,
    MISSTYPE_LABELS,
    RACE_LABELS,
    SEX_LABELS,
    days_bucket,
    duration_bucket,
    ethnicity_label,
    flag_state,
    misstype_category,
    norm_text,
    precinct_key,
    race_category,
    sex_category,
    span_days,
    span_status,
    yes_no_flag,
)
from casebook.functions.numbers import round_ratio, round2

__all__ = [
    "BUCKET_LABELS",
    "MISSTYPE_LABELS",
    "RACE_LABELS",
    "SEX_LABELS",
    "days_bucket",
    "duration_bucket",
    "ethnicity_label",
    "flag_state",
    "misstype_category",
    "month_start",
    "norm_text",
    "parse_case_date",
    "precinct_key",
    "race_category",
    "round2",
    "round_ratio",
    "sex_category",
    "span_days",
    "span_status",
    "utc_date",
    "yes_no_flag",
]
