"""Defensive casts of scraped text into typed columns.

Every cast returns NULL instead of failing.  The accepted text forms are
checked with a regular expression before Spark's own ``try_cast`` runs, so the
result does not depend on the lenient corners of Spark's parser (``'2016'`` as
a timestamp, ``'NaN'`` or ``'1e3'`` as a number).  All work stays in JVM
expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A floating point number, exponent allowed; non-finite words are rejected.
DOUBLE_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An ISO-ordered date, optionally with a time of day and a fraction of a second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces (other white space is kept)."""
    return F.trim(c)


def to_integer(c: Column, type_name: str = "int") -> Column:
    """Cast text of the form ``[+-]digits`` (spaces around ignored); else NULL.

    Values outside the target type's range become NULL as well.
    """
    s = strip_spaces(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(type_name))


def to_decimal(c: Column, type_name: str = "decimal(18,2)") -> Column:
    """Cast a plain decimal number, rounding half up to the type's scale."""
    s = strip_spaces(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(type_name))


def to_finite_double(c: Column) -> Column:
    """Cast a number to double; NaN and infinities become NULL."""
    s = strip_spaces(c)
    x = s.try_cast("double")
    return F.when(s.rlike(DOUBLE_TEXT) & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def to_timestamp_seconds(c: Column) -> Column:
    """Cast ISO-ordered date-time text to a zone-less timestamp rounded to whole seconds.

    A date alone means midnight.  A fraction of .5 or more rounds up, which can
    cross midnight.  Invalid calendar values (month 13, February 30) are NULL.
    """
    s = strip_spaces(c)
    whole = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    # The validated layout puts the first fraction digit, if any, at position 21.
    rounds_up = F.substring(s, 21, 1) >= F.lit("5")
    rounded = F.when(rounds_up, whole + F.expr("INTERVAL 1 SECOND")).otherwise(whole)
    return F.when(s.rlike(TIMESTAMP_TEXT), rounded)
