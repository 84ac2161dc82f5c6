"""Flattening nested data: arrays of records, records, and coded attribute lists.

Everything here is a row-local projection or generator: no operator shuffles
unless it aggregates across rows (``distinct_map_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field_names(df: DataFrame, column: str) -> list[str]:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if isinstance(dtype, T.StructType):
        return [f.name for f in dtype.fields]
    raise TypeError(f"{column} holds {dtype.simpleString()}; give the keys explicitly for maps")


def flatten_array(df: DataFrame, keys, column: str, fields=None, position: str | None = "position",
                  outer: bool = False, base: int = 1) -> DataFrame:
    """One row per element of an array of records, one column per field.

    ``keys`` are carried from the parent.  Elements may be structs or maps
    (then ``fields`` names the map keys).  With ``outer`` a parent whose array
    is null or empty gives one row of nulls; otherwise it gives none.
    ``position`` numbers elements from ``base``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = list(fields) if fields is not None else _field_names(df, column)
    gen = F.posexplode_outer(column) if outer else F.posexplode(column)
    exploded = df.select(*keys, gen.alias("_pos", "_elem"))
    cols = list(keys)
    if position:
        cols.append((F.col("_pos") + base).cast("int").alias(position))
    cols += [F.col("_elem")[f].alias(f) for f in fields]
    return exploded.select(*cols)


def flatten_record(df: DataFrame, keys, column: str, fields=None) -> DataFrame:
    """One column per field of a struct (or listed map keys); row count unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = list(fields) if fields is not None else _field_names(df, column)
    return df.select(*keys, *[F.col(column)[f].alias(f) for f in fields])


def attribute_value(attributes: Column, code: str, code_field: str = "attribute_code",
                    value_field: str = "value") -> Column:
    """Value of the first entry with exactly ``code`` and a non-null value, else null."""
    hits = F.filter(attributes, lambda a: (a[code_field] == F.lit(code)) & a[value_field].isNotNull())
    return F.get(hits, 0)[value_field]


def pivot_attributes(df: DataFrame, key: str, column: str, codes) -> DataFrame:
    """One text column per attribute code, looked up inside each row (no shuffle).

    ``codes`` are the columns to make, in the order given; a code a row lacks is null.
    """
    return df.select(key, *[attribute_value(F.col(column), c).alias(c) for c in codes])


def distinct_attribute_codes(df: DataFrame, column: str, code_field: str = "attribute_code") -> DataFrame:
    """The distinct non-null codes of an attribute list across the table."""
    return (df.select(F.explode(F.col(column)[code_field]).alias("code"))
              .where(F.col("code").isNotNull()).distinct())


def discover_codes(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct codes, for callers that need them as column names: one small row per code."""
    return [r["code"] for r in distinct_attribute_codes(df, column).orderBy("code").collect()]


def distinct_map_keys(df: DataFrame, key: str, column: str, code_field: str = "attribute_code") -> DataFrame:
    """Each distinct non-null code with its entry count and distinct holder count."""
    entries = df.select(key, F.explode(F.col(column)[code_field]).alias(code_field)).where(
        F.col(code_field).isNotNull())
    return entries.groupBy(code_field).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(key).alias("customers"),
    )
