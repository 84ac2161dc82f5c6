"""Keyed de-duplication, row numbering and the pipeline's joins."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import read_integral


def _order_column(spec) -> Column:
    """``"col"``/Column sort ascending, or ``("col", "desc")``; nulls sort lowest either way."""
    if isinstance(spec, tuple):
        name, direction = spec
        c = F.col(name) if isinstance(name, str) else name
        return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_first()
    c = F.col(spec) if isinstance(spec, str) else spec
    return c.asc_nulls_first()


def row_tiebreak(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """A deterministic value of the whole row, so exact ties resolve the same way every run."""
    skip = set(exclude)
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in skip])


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  drop_null_keys: bool = False, tiebreak: Sequence[str] | None = None,
                  then: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the first by ``order`` columns, all descending, nulls last.

    Ties left by the order columns are broken by a hash of the whole row (or
    of the ``tiebreak`` columns), so exact copies collapse to one and the
    choice does not depend on input order or partitioning.  Naming narrow
    ``tiebreak`` columns lets a scan skip wide columns the caller never uses;
    ``then`` names those that settle what is still tied.  Filtering on row number 1 lets Spark plan a group limit
    that keeps only each partition's local winners before the shuffle.
    """
    keys = list(keys)
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.where(cond)
    tiebreak = row_tiebreak(df) if tiebreak is None else F.xxhash64(*[F.col(c) for c in tiebreak])
    window = Window.partitionBy(*keys).orderBy(*[_order_column((c, "desc")) for c in order],
                                               tiebreak.desc(), *[F.xxhash64(c).desc() for c in then])
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def number_rows_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "row_no",
                        count_name: str | None = None) -> DataFrame:
    """Number each key's rows 1..n by ``order`` (ascending unless given as ``(col, 'desc')``).

    With ``count_name`` also add n, the key's row count, from the same window partitioning.
    """
    window = Window.partitionBy(*keys).orderBy(*[_order_column(c) for c in order])
    out = df.withColumn(name, F.row_number().over(window))
    if count_name:
        out = out.withColumn(count_name, F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"))
    return out


def product_key(c) -> Column:
    """The catalogue key a text product id names: trimmed decimal text with a zero fraction."""
    return read_integral(c)


def join_items_products(items: DataFrame, products: DataFrame, product_id: str = "product_id",
                        product_key_col: str = "code_product_id") -> DataFrame:
    """Inner join of order lines to products; a line whose id names no product drops out."""
    keyed = items.withColumn("_product_key", product_key(product_id))
    joined = keyed.join(products, keyed["_product_key"] == products[product_key_col], "inner")
    return joined.drop("_product_key")


def join_orders_customers(orders: DataFrame, customers: DataFrame, order_key: str = "code_customer_id",
                          customer_key: str = "id") -> DataFrame:
    """Left join of orders to customer rows; orders of unknown customers stay with null columns."""
    return orders.join(customers, orders[order_key] == customers[customer_key], "left")
