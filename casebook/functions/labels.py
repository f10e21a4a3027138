"""Category labels, duration buckets and registry flags derived from raw text.

``norm_text`` is the normalisation all rules share: leading and trailing
spaces (U+0020 only) removed, then upper case. Tabs and no-break spaces are
kept on purpose, so a tab-led ``M`` is not ``Male``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-to-located bucket labels, in report order.
BUCKET_LABELS = ["0-1d", "2-7d", "8-20d", "21-89d", "90+d", "Still Missing", "Unknown/Invalid"]
STILL_MISSING = "Still Missing"
UNKNOWN_INVALID = "Unknown/Invalid"

# Lower day bound of each resolved bucket (upper bound is the next bound minus one).
DAY_BUCKETS = [(0, "0-1d"), (2, "2-7d"), (8, "8-20d"), (21, "21-89d"), (90, "90+d")]

# Missing-type labels and the normalised spellings that map to them.
MISSTYPE_LABELS = ["Adult", "Juvenile", "Unknown"]
MISSTYPE_SYNONYMS = [("Adult", ["ADULT"]), ("Juvenile", ["JUVENILE"])]

# Sex labels and the normalised spellings that map to them.
SEX_LABELS = ["Male", "Female", "Unknown"]
SEX_SYNONYMS = [("Male", ["MALE", "M"]), ("Female", ["FEMALE", "F"])]

# Race labels, in report column order.
RACE_LABELS = [
    "Hispanic White",
    "Non-Hispanic White",
    "White (Ethnicity Unknown)",
    "Black",
    "Asian / Pacific Islander",
    "American Indian / Alaskan Native",
    "Unknown",
]

# Race rules, first match wins: (lower-case substrings of race, required
# normalised ethnicity or None, label). Plain substring tests, so "Caucasian"
# contains "asian" and "Black/White" counts as White; both are kept as the
# published reports count them. Anything unmatched is "Unknown".
RACE_RULES = [
    (["american indian", "alaskan native", "native american"], None, "American Indian / Alaskan Native"),
    (["asian", "pacific islander"], None, "Asian / Pacific Islander"),
    (["white"], "HISPANIC", "Hispanic White"),
    (["white"], "NON-HISPANIC", "Non-Hispanic White"),
    (["white"], None, "White (Ethnicity Unknown)"),
    (["black"], None, "Black"),
]

# Normalised ethnicity values that carry a label.
ETHNICITY_LABELS = ["HISPANIC", "NON-HISPANIC"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c) -> Column:
    """Spaces (U+0020) trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def span_days(start, end) -> Column:
    """Whole days from start to end; null when either is null."""
    return F.datediff(_col(end), _col(start))


def days_bucket(days) -> Column:
    """Bucket of a non-negative day count; null for null or negative counts."""
    d = _col(days)
    expr = None
    for lower, label in reversed(DAY_BUCKETS):
        expr = F.when(d >= lower, label) if expr is None else expr.when(d >= lower, label)
    return F.when(d.isNull() | (d < 0), F.lit(None).cast("string")).otherwise(expr)


def duration_bucket(start, end) -> Column:
    """Time-to-located bucket: no start -> Unknown/Invalid, no end -> Still Missing,
    negative span -> Unknown/Invalid, else the day bucket of the span."""
    s, e = _col(start), _col(end)
    days = span_days(s, e)
    return (
        F.when(s.isNull(), UNKNOWN_INVALID)
        .when(e.isNull(), STILL_MISSING)
        .when(days < 0, UNKNOWN_INVALID)
        .otherwise(days_bucket(days))
    )


def span_status(start, end) -> Column:
    """resolved (both dates, end on or after start), open (start only), else invalid."""
    s, e = _col(start), _col(end)
    return (
        F.when(s.isNotNull() & e.isNotNull() & (e >= s), "resolved")
        .when(s.isNotNull() & e.isNull(), "open")
        .otherwise("invalid")
    )


def _synonym_label(c, synonyms, default="Unknown") -> Column:
    n = norm_text(c)
    expr = None
    for label, spellings in synonyms:
        cond = n.isin(*spellings)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def misstype_category(c) -> Column:
    """Adult, Juvenile or Unknown."""
    return _synonym_label(c, MISSTYPE_SYNONYMS)


def sex_category(c) -> Column:
    """Male, Female or Unknown."""
    return _synonym_label(c, SEX_SYNONYMS)


def race_category(race, ethnicity, rules=RACE_RULES) -> Column:
    """First-match race label over race text and ethnicity."""
    r = F.lower(_col(race))
    eth = norm_text(ethnicity)
    expr = None
    for substrings, need_eth, label in rules:
        cond = None
        for s in substrings:
            cond = r.contains(s) if cond is None else (cond | r.contains(s))
        if need_eth is not None:
            cond = cond & (eth == need_eth)
        # A null race or ethnicity makes the test null, which falls through like false.
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def ethnicity_label(c) -> Column:
    """HISPANIC or NON-HISPANIC when the normalised text is exactly that, else null."""
    n = norm_text(c)
    return F.when(n.isin(*ETHNICITY_LABELS), n)


def yes_no_flag(c) -> Column:
    """True for YES, false for NO, null for anything else (Y, N, blank, null...)."""
    n = norm_text(c)
    return F.when(n == "YES", True).when(n == "NO", False)


def flag_state(c) -> Column:
    """yes, no or neither."""
    n = norm_text(c)
    return F.when(n == "YES", "yes").when(n == "NO", "no").otherwise("neither")


def precinct_key(c) -> Column:
    """Precinct trimmed and upper-cased; blank becomes null."""
    n = norm_text(c)
    return F.when(n != "", n)


def label_rank(c, labels) -> Column:
    """1-based position of a label in a fixed order; unlisted labels sort last."""
    return F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(x) for x in labels]), _col(c)), F.lit(0)),
                      F.lit(len(labels) + 1))
