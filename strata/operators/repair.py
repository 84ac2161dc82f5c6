"""Repairs of damaged landing text, as regular-expression rewrites in Spark.

Each repair only touches text that failed to load, keeps the raw text, and
reports which kinds of repair changed it.  They are guesses, so a repair is
only applied where it is unambiguous, and everything else stays quarantined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import ITEM_FIELDS, ORDER_FIELDS
from strata.sources.delimited import BLANK_LINE, headers, split_fields

# A backslash that does not start a JSON escape (an escaped backslash is skipped as a pair).
JSON_STRAY_BACKSLASH = r'(\\\\)|\\(?!["\\/bfnrt]|u[0-9a-fA-F]{4})'
# A line ending a value with no comma, followed by a line that starts a key.
JSON_MISSING_COMMA = r'(?m)("|\d|true|false|null|\}|\])(\r?\n[ \t]*"[^"\r\n]*"[ \t]*:)'
# A line whose string value opens and ends with a comma but never closes.
JSON_UNCLOSED_STRING = r'(?m)^([ \t]*"[^"\r\n]*"[ \t]*:[ \t]*"[^"\r\n]*),(\r?)$'


def _tracked(steps: list[tuple[str, callable]], text: Column) -> tuple[Column, Column]:
    """Apply text rewrites in order; return the result and the sorted names of those that changed it."""
    kinds = []
    current = text
    for name, rewrite in steps:
        after = rewrite(current)
        kinds.append(F.when(after != current, F.lit(name)))
        current = after
    changed = F.array_sort(F.filter(F.array(*kinds), lambda k: k.isNotNull()))
    return current, F.when(F.size(changed) > 0, F.array_join(changed, ","))


def repair_json(text: Column) -> tuple[Column, Column]:
    """Delete stray backslashes, close unclosed string values, add missing commas."""
    return _tracked([
        ("backslash", lambda t: F.regexp_replace(t, JSON_STRAY_BACKSLASH, "$1")),
        ("quote", lambda t: F.regexp_replace(t, JSON_UNCLOSED_STRING, '$1",$2')),
        ("comma", lambda t: F.regexp_replace(t, JSON_MISSING_COMMA, "$1,$2")),
    ], text)


def yaml_known_fields() -> tuple[str, ...]:
    return tuple(ORDER_FIELDS) + tuple(ITEM_FIELDS)


def repair_yaml(text: Column, fields=None, first_field: str = "code_customer_id") -> tuple[Column, Column]:
    """Restore the colon after a known field name, and the dash of a record whose first field lost it."""
    names = "|".join(re.escape(f) for f in (fields or yaml_known_fields()))
    colon = rf"(?m)^([ \t]*(?:- )?)({names})( [^\r\n]*)?(\r?)$"
    dash = rf"(?m)^  ({re.escape(first_field)}:)"
    return _tracked([
        ("colon", lambda t: F.regexp_replace(t, colon, "$1$2:$3$4")),
        ("dash", lambda t: F.regexp_replace(t, dash, "- $1")),
    ], text)


def repair_delimiters(lines: DataFrame, sep: str = "¢", stand_ins: str = "|,") -> DataFrame:
    """Lines with the wrong field count: 'repaired' where the stand-in characters equal the missing separators.

    A line with fewer fields than its header is repaired when the number of
    stand-in characters equals the number of missing separators, by turning
    every stand-in into the separator; otherwise it is 'ambiguous'.  A line
    with more fields is 'too_many'.  Lines with the right count are absent.
    """
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(BLANK_LINE))
    joined = body.join(headers(lines, sep), "file_name", "left")
    n = F.size("header")
    have = F.size(split_fields("line", sep))
    stand_in_count = F.length(F.col("line")) - F.length(F.translate("line", stand_ins, ""))
    repaired = F.translate("line", stand_ins, sep * len(stand_ins))
    status = (F.when(have > n, "too_many")
               .when(stand_in_count == n - have, "repaired")
               .otherwise("ambiguous"))
    wrong = joined.where(have != n)
    return wrong.select("file_name", "line_no", "line", status.alias("status"),
                        F.when(status == "repaired", repaired).alias("repaired_line"))
