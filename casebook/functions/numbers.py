"""Exact decimal rounding for report measures.

Shares and means are ratios of whole numbers. Rounding them half away from
zero from the exact quotient (so 201 of 20,000 is 1.01, not 1.0) is done in
64-bit integer arithmetic: round(x / y) = floor((2|x| + y) / (2y)) with the
sign of x, for y > 0. Double division would land 1.005 on 1.00499...
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, multiplier: int = 1, scale: int = 2) -> Column:
    """multiplier * num / den rounded half away from zero to `scale` places.

    Null when den is null or not positive. num and den are whole numbers.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    x = n * F.lit(multiplier * 10**scale)
    a = F.abs(x) * 2 + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b  # exact: a - a mod b is a multiple of b
    return F.when(d > 0, F.signum(x) * q / F.lit(float(10**scale)) + F.lit(0.0))


def round2(c) -> Column:
    """A double rounded half up to 2 places."""
    return F.round(_col(c), 2)
