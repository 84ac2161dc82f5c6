"""Delimited text with a header line per file, any single-character separator.

The catalogue files arrive as text lines (``file_name``, ``line_no``,
``line``).  Line 1 of each file names the fields; blank lines are skipped;
every other line is split on the separator as a character (never on its
bytes, so a non-ASCII separator such as ``¢`` is safe).  A line whose field
count differs from its header's is rejected rather than guessed at.  Fields
are matched to columns by header name, so files may order them differently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import read_integer
from strata.schemas import PRODUCT_FIELDS

BLANK_LINE = r"^\s*$"


def split_fields(line, sep: str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, re.escape(sep), -1)


def headers(lines: DataFrame, sep: str) -> DataFrame:
    """One row per file with its header field names."""
    return lines.where(F.col("line_no") == 1).select("file_name", split_fields("line", sep).alias("header"))


def split_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Non-blank body lines with their fields, their header and whether the counts agree."""
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(BLANK_LINE))
    body = body.withColumn("fields", split_fields("line", sep))
    joined = body.join(headers(lines, sep), "file_name", "left")
    return joined.withColumn("field_count_ok", F.size("fields") == F.size("header"))


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), name)
    value = F.when(idx > 0, F.element_at(F.col("fields"), idx.cast("int")))
    return F.when(value != "", value)


def read_delimited(lines: DataFrame, sep: str = "¢", columns=PRODUCT_FIELDS,
                   integer_columns=("code_product_id",)) -> DataFrame:
    """Accepted lines as typed rows: ``file_name``, ``line_no`` and ``columns`` by header name.

    Fields are text as written and an empty field is null; ``integer_columns``
    are read as integers (null if not one).
    """
    accepted = split_lines(lines, sep).where(F.col("field_count_ok"))
    cols = []
    for name in columns:
        value = _field(name)
        cols.append((read_integer(value) if name in integer_columns else value).alias(name))
    return accepted.select("file_name", "line_no", *cols)


def delimited_rejects(lines: DataFrame, sep: str = "¢") -> DataFrame:
    """Non-blank body lines whose field count differs from the header's."""
    rejected = split_lines(lines, sep).where(~F.col("field_count_ok") | F.col("header").isNull())
    return rejected.select("file_name", "line_no", F.col("line").alias("raw_text"),
                           F.lit("field_count").alias("reason"))


def infer_column_types(lines: DataFrame, sep: str = "¢", decimal_marks: str = ".") -> DataFrame:
    """A type per header column from all accepted values, as delimited loading infers it.

    'int' if every non-empty value is an integer numeral within 32 bits, else
    'bigint' within 64 bits, else 'double' for decimal numerals with one of
    ``decimal_marks``, else 'string'; a column with no values is 'string'.
    Surrounding spaces make a value text.
    """
    accepted = split_lines(lines, sep).where(F.col("field_count_ok"))
    cells = accepted.select(F.posexplode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")))
                            .alias("_pos", "cell")).select(
        (F.col("_pos") + 1).cast("int").alias("position"), F.col("cell.name").alias("column_name"),
        F.col("cell.value").alias("value")).where(F.col("value") != "")
    as_long = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), F.col("value").try_cast("bigint"))
    agg = cells.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.bool_and(F.coalesce(as_long.between(-(2 ** 31), 2 ** 31 - 1), F.lit(False))).alias("all_int"),
        F.bool_and(as_long.isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("value").rlike(rf"^[+-]?[0-9]+([{re.escape(decimal_marks)}][0-9]+)?$")).alias("all_double"),
    )
    names = headers(lines, sep).select(F.posexplode("header").alias("_pos", "column_name")).select(
        (F.col("_pos") + 1).cast("int").alias("position"), "column_name").distinct()
    typed = names.join(agg, ["position", "column_name"], "left")
    kind = (F.when(F.col("all_int"), "int").when(F.col("all_bigint"), "bigint")
             .when(F.col("all_double"), "double").otherwise("string"))
    return typed.select("position", "column_name", kind.alias("inferred_type"),
                        F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values"))


_WIDENING = ("int", "bigint", "double", "string")


def header_types(lines: DataFrame, sep: str = "¢", decimal_marks: str = ".,") -> dict[str, str]:
    """The type of each header column over all files, in header order: wide enough for every file's values."""
    # One row per column and place in a header.
    found = infer_column_types(lines, sep, decimal_marks).orderBy("position", "column_name").collect()
    types: dict[str, str] = {}
    for row in found:
        known = types.setdefault(row["column_name"], row["inferred_type"] if row["values"] else "")
        if row["values"]:
            types[row["column_name"]] = max(known or "int", row["inferred_type"], key=_WIDENING.index)
    return {name: kind or "string" for name, kind in types.items()}


def read_typed(lines: DataFrame, sep: str = "¢") -> DataFrame:
    """Accepted lines with every header column in the type that all of its values allow.

    A decimal numeral may have a comma for its mark.  An empty field is null;
    no other value becomes null, as one that doesn't fit makes its column
    wider for all files.  Text stays as written.
    """
    accepted = split_lines(lines, sep).where(F.col("field_count_ok"))
    columns = []
    for name, kind in header_types(lines, sep).items():
        value = _field(name)
        if kind == "double":
            value = F.translate(value, ",", ".")
        columns.append(value.cast(kind).alias(name))
    return accepted.select("file_name", "line_no", *columns)
