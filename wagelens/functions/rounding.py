"""The rounding rules the reports use, as Column expressions.

Spark's ``round`` and ``bround`` on doubles work on the shortest decimal text
of the value, whereas the reports round the binary value after scaling.  These
helpers scale first and then round the double, so results agree with engines
that do the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_even(x, digits: int = 0) -> Column:
    """Scale by 10**digits, round ties to even, scale back (a double)."""
    scale = float(10 ** digits)
    if digits == 0:
        return F.rint(_col(x))
    return F.rint(_col(x) * scale) / scale


def round_half_away(x, digits: int = 0) -> Column:
    """Scale by 10**digits, round ties away from zero, scale back (a double)."""
    scale = float(10 ** digits)
    y = _col(x) * scale if digits else _col(x)
    a = F.abs(y)
    fl = F.floor(a).cast("double")
    r = F.when(a - fl >= 0.5, fl + 1.0).otherwise(fl)
    out = F.when(y < 0, -r).otherwise(r)
    return out / scale if digits else out


def to_int_half_even(x) -> Column:
    """Round a double to the nearest integer, ties to even, as INT."""
    return F.rint(_col(x)).cast("int")


def trunc_to_long(x) -> Column:
    """Truncate a double toward zero, as BIGINT."""
    return _col(x).cast("long")
