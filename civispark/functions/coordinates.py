"""The two rules for "this house number has coordinates", and a value profile.

The report counts a coordinate as present when it is neither null nor the empty
string, so a value of spaces counts. The ranking also requires a character that
is not a Unicode space separator (category Zs): spaces and U+00A0 do not count,
a tab does. Neither rule parses the number, so ``0`` and ``n/a`` count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civispark.schemas import COORD_X, COORD_Y

_VISIBLE = r"[^\p{Zs}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """Non-null and not the empty string; never null itself."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def visible(c: Column | str) -> Column:
    """Non-null and holding a character that is not a Unicode space separator."""
    return F.coalesce(_col(c).rlike(_VISIBLE), F.lit(False))


def has_coordinates(x: Column | str = COORD_X, y: Column | str = COORD_Y) -> Column:
    """The report's rule: both values non-null and non-empty."""
    return present(x) & present(y)


def has_coordinates_trimmed(x: Column | str = COORD_X, y: Column | str = COORD_Y) -> Column:
    """The ranking's rule: both values non-null and not blank after trimming."""
    return visible(x) & visible(y)


def coordinate_class(c: Column | str) -> Column:
    """Class of one coordinate text: null, empty, blank, decimal_comma,
    decimal_point, integer or other. Digits are ASCII; nothing is trimmed."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike(r"^[\t\p{Zs}]+\z"), F.lit("blank"))
        .when(c.rlike(r"^-?[0-9]+,[0-9]+\z"), F.lit("decimal_comma"))
        .when(c.rlike(r"^-?[0-9]+\.[0-9]+\z"), F.lit("decimal_point"))
        .when(c.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .otherwise(F.lit("other"))
    )


def coordinate_value(c: Column | str) -> Column:
    """The coordinate as a double when it is a plain number with a decimal
    comma or point (or an integer); null otherwise."""
    c = _col(c)
    numeric = c.rlike(r"^-?[0-9]+([.,][0-9]+)?\z")
    return F.when(numeric, F.regexp_replace(c, ",", ".").try_cast("double"))


def degrees(c: Column | str, limit: int) -> Column:
    """The coordinate as a number of degrees; null beyond ``limit`` either way
    and for text that is no plain number."""
    value = coordinate_value(c)
    return F.when(F.abs(value) <= limit, value)
