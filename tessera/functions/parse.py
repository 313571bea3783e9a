"""Typing rules for text fields, as JVM-side column expressions.

Every test here is a full-string regular expression or a built-in parser, so
it runs inside whole-stage codegen and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, since $ would also match before a final line break.

# A feed reading: optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# A feature field: optional sign, digits, optional fraction, optional exponent.
FEATURE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A rank as Java's Double.toString writes it: digits, optional fraction,
# optional E exponent.
JAVA_DOUBLE = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Token delimiters: space, tab, newline, carriage return and form feed only.
# Vertical tab and no-break space are not delimiters.
TOKEN_DELIMITERS = "[ \t\n\r\f]+"

_EIGHT_DIGITS = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; false (never NULL) for NULL."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-12`` or ``3.5``."""
    return matches(c, DECIMAL_TEXT)


def yyyymmdd_date(c: Column | str) -> Column:
    """The DATE written as eight digits ``yyyyMMdd``; NULL unless it is a real day.

    ``19950230``, ``1999``, ``2001-07-04`` and ``20O30511`` all give NULL.
    """
    c = _col(c)
    return F.when(matches(c, _EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
