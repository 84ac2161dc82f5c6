"""Product weight in grams from free-text sizes.

The catalogue's ``product_size`` is free text (``400g``, ``1,5kg``, ``2 KG``,
``500mg``, ``60caps``, ``1|2g`` ...).  Sizes are cleaned by turning every
comma into a dot, then the first matching rule of an ordered table decides
the weight, even when its number cannot be read.  Unreadable text and a null
size weigh 0.  Everything is a built-in expression, so the rules run inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal numeral with optional sign; read after trimming spaces.
_NUMERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_grams_number(text: Column) -> Column:
    """A trimmed decimal numeral as ``decimal(38,10)``, else null."""
    t = F.trim(text)
    return F.when(t.rlike(_NUMERAL), t.try_cast("decimal(38,10)"))


def fill_nulls(c, value=0) -> Column:
    """A numeric column with nulls replaced by ``value`` (text columns are left as they are)."""
    return F.coalesce(_col(c), F.lit(value))


def normalize_decimal_comma(c) -> Column:
    """Every ',' replaced by '.'; null stays null."""
    return F.translate(_col(c), ",", ".")


def kilograms_to_grams(size: Column) -> Column:
    """Lower-cased size without 'kg', read as a number, times 1000."""
    return read_grams_number(F.replace(F.lower(size), F.lit("kg"), F.lit(""))) * 1000


def milligrams_to_grams(size: Column) -> Column:
    """Size without lower-case 'mg', read as a number, divided by 1000."""
    return read_grams_number(F.replace(size, F.lit("mg"), F.lit(""))) / 1000


def capsules_to_grams(size: Column) -> Column:
    """Size without 'caps' and without every 'g'; the capsule count is taken as grams."""
    return read_grams_number(F.translate(F.replace(size, F.lit("caps"), F.lit("")), "g", ""))


def plain_grams(size: Column) -> Column:
    """Size without every 'g', 'r' and '|', read as grams."""
    return read_grams_number(F.translate(size, "gr|", ""))


@dataclass(frozen=True)
class WeightRule:
    """One branch: a test on the cleaned size, and how the grams are read from it."""

    name: str
    matches: Callable[[Column], Column]
    grams: Callable[[Column], Column]


# The default rules, in the order they are tried; the first whose test matches decides:
#   kg    - text containing 'kg' in any case
#   mg    - text containing lower-case 'mg'
#   caps  - text containing lower-case 'caps'
#   plain - anything else
DEFAULT_RULES: tuple[WeightRule, ...] = (
    WeightRule("kg", lambda s: F.lower(s).contains("kg"), kilograms_to_grams),
    WeightRule("mg", lambda s: s.contains("mg"), milligrams_to_grams),
    WeightRule("caps", lambda s: s.contains("caps"), capsules_to_grams),
    WeightRule("plain", lambda s: F.lit(True), plain_grams),
)


def clean_size(c) -> Column:
    """The size text as the rules read it: decimal commas turned into dots."""
    return normalize_decimal_comma(c)


def weight_in_grams(size, rules: tuple[WeightRule, ...] = DEFAULT_RULES, fallback: float | None = 0.0) -> Column:
    """Grams as double from a raw size text by the first matching rule; ``fallback`` when unreadable."""
    s = clean_size(size)
    expr = None
    for rule in rules:
        branch = rule.grams(s)
        expr = F.when(rule.matches(s), branch) if expr is None else expr.when(rule.matches(s), branch)
    grams = expr.cast("double")
    return grams if fallback is None else fill_nulls(grams, float(fallback))


def weight_rule(size, rules: tuple[WeightRule, ...] = DEFAULT_RULES) -> Column:
    """Name of the rule that decides a size's weight; 'null' for a null size."""
    s = clean_size(size)
    expr = F.when(s.isNull(), F.lit("null"))
    for rule in rules:
        expr = expr.when(rule.matches(s), F.lit(rule.name))
    return expr


def normalize_weight(df, size_col: str = "product_size", out_col: str = "peso_em_g",
                     rules: tuple[WeightRule, ...] = DEFAULT_RULES):
    """Clean ``size_col`` in place and add ``out_col`` with the weight in grams."""
    return df.withColumn(out_col, weight_in_grams(size_col, rules)).withColumn(size_col, clean_size(size_col))
