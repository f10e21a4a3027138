"""Explicit, all-nullable schemas of the input tables."""

from pyspark.sql import types as T

# The 13 case columns of a case export, in export order.
CASE_TEXT_COLUMNS = [
    "missing_per_rec",
    "incident_num",
    "reported_on",
    "date_last_seen",
    "date_located",
    "ethnicity",
    "race",
    "sex",
    "misstype",
    "ncic_entered",
    "ncic_cleared",
    "acic_entered",
    "acic_cleared",
]

# Full raw case table: the 13 export columns, the precinct and the export instant.
CASE_COLUMNS = CASE_TEXT_COLUMNS + ["precinct", "extracted_at"]

# Columns an amendment (SET) may change.
SETTABLE_FIELDS = [
    "reported_on",
    "date_last_seen",
    "date_located",
    "ethnicity",
    "race",
    "sex",
    "misstype",
    "ncic_entered",
    "ncic_cleared",
    "acic_entered",
    "acic_cleared",
    "precinct",
]

# The three date columns stored as text.
DATE_TEXT_COLUMNS = ["reported_on", "date_last_seen", "date_located"]

# The four registry flags: (report label, column), in report order.
REGISTRY_FLAGS = [
    ("ACIC Cleared", "acic_cleared"),
    ("ACIC Entered", "acic_entered"),
    ("NCIC Cleared", "ncic_cleared"),
    ("NCIC Entered", "ncic_entered"),
]

MISSING_PERSONS = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CASE_TEXT_COLUMNS + ["precinct"]]
    + [T.StructField("extracted_at", T.TimestampType(), True)]
)

CASE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("missing_per_rec", T.StringType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("new_value", T.StringType(), True),
        T.StructField("merged_into", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

PRECINCTS = T.StructType(
    [
        T.StructField("precinct", T.StringType(), True),
        T.StructField("precinct_name", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("opened_on", T.DateType(), True),
        T.StructField("closed_on", T.DateType(), True),
    ]
)

PERSON_SHEETS = T.StructType(
    [
        T.StructField("sheet_id", T.LongType(), True),
        T.StructField("missing_per_rec", T.StringType(), True),
        T.StructField("surname", T.StringType(), True),
        T.StructField("given_name", T.StringType(), True),
        T.StructField("birth_date", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "missing_persons": MISSING_PERSONS,
    "case_updates": CASE_UPDATES,
    "export_lines": EXPORT_LINES,
    "precincts": PRECINCTS,
    "person_sheets": PERSON_SHEETS,
}
