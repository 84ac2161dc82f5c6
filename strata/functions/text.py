"""Text normalisation used for matching and grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty text as null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def email_key(c) -> Column:
    """E-mail trimmed and lower-cased (accents kept); null and empty give null."""
    return F.lower(blank_to_null(c))


def status_key(c) -> Column:
    """Order status trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(c)))


def region_key(c) -> Column:
    """Delivery region trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))
