"""Reading numbers out of free text without Spark's lenient casts.

A plain ``try_cast`` accepts ``'5d'`` as 5.0 and ``'Infinity'``; these readers
check the text against an explicit pattern first, so only the forms named
here are accepted and everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally one decimal mark ('.' or ',') followed by digits.
LOOSE_DECIMAL_PATTERN = r"^[+-]?\d+([.,]\d+)?$"
# Optional sign, digits, optionally '.' and digits.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?$"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?\d+$"
# A decimal numeral whose fraction, if any, is all zeros.
INTEGRAL_PATTERN = r"^[+-]?\d+(\.0+)?$"
# One decimal numeral as written in a YAML value: integer or decimal, optional exponent.
NUMERAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_loose_decimal(c) -> Column:
    """Trimmed text with '.' or a single ',' as decimal mark, as double; other text null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(LOOSE_DECIMAL_PATTERN),
                  F.regexp_replace(t, ",", ".").try_cast("decimal(38,10)").cast("double"))


def read_integer(c) -> Column:
    """Integer text (sign and digits only, surrounding spaces allowed) as bigint, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def read_integral(c) -> Column:
    """Trimmed decimal text with a zero fraction (``'12'``, ``'12.0'``) as bigint, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGRAL_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def read_numeral(c) -> Column:
    """Integer or decimal text (optional exponent) as double, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))
