"""Display text for counts, means, medians, percentages and changes.

Numbers are rounded from the exact binary value of the double, to nearest with
ties to even, which is what ``format_number`` does: 2.5 gives ``2`` and 2.675
gives ``2.67``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: Column | str) -> Column:
    """Integer text with a comma every three digits, e.g. ``1,234,567``."""
    return F.format_number(_col(c), 0)


def format_two_decimals(c: Column | str) -> Column:
    """Exactly two decimals with a point and no thousands separator."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def format_no_decimals(c: Column | str) -> Column:
    """No decimals and no thousands separator."""
    return F.call_function("format_number", _col(c), F.lit("0"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; null when whole is 0, never an error."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def signed_count(c: Column | str) -> Column:
    """A count with its sign always shown: ``+0``, ``+1,500``, ``-128``."""
    c = _col(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), format_count(c))


def format_change(old: Column | str, new: Column | str) -> Column:
    """``old → new (signed delta)`` with thousands separators."""
    old, new = _col(old), _col(new)
    return F.concat(
        format_count(old),
        F.lit(" → "),
        format_count(new),
        F.lit(" ("),
        signed_count(new - old),
        F.lit(")"),
    )
