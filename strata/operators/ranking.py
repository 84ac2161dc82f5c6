"""Order statistics that stay distributed when groups are hot.

A plain ``rank()`` over an unpartitioned window sorts every row in one
task, and a window per customer puts a hot customer (a marketplace account
may hold a tenth of all orders) in one task.  The helpers here avoid both:

* ``strictly_smaller_count`` ranks over *distinct values with their
  multiplicities*, split into value ranges by approximate quantiles; each
  range is ranked on its own and offset by the counts of the ranges before
  it, so the result is exact while no task holds more than a slice.
* ``lower_median_by_group`` finds exact per-group order statistics from
  ``(group, value) -> count`` pre-aggregates, whose size is bounded by the
  value domain rather than by the rows.
* ``running_total_by_key`` and ``gaps_by_key`` split each key's ordered
  rows into calendar-day chunks, work inside the chunks, and carry totals
  across chunks through a small per-key table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_buckets(values: DataFrame, value: str, buckets: int) -> Column:
    """A value-range bucket number from approximate quantile boundaries (computed once, tiny)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in values.approxQuantile(value, probs, 0.001) if b is not None)) if probs else []
    expr = F.lit(0)
    if bounds:
        expr = F.lit(len(bounds))
        for i in range(len(bounds) - 1, -1, -1):
            expr = F.when(F.col(value) < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def strictly_smaller_count(df: DataFrame, value: str, out: str = "smaller", descending: bool = False,
                           buckets: int = 64) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller (larger if descending).

    Null values get a null count and are not counted for others.
    """
    key = F.col(value) if not descending else -F.col(value)
    keyed = df.withColumn("_v", key)
    # Callers pass a materialised ``df`` when it is expensive; the per-value counts are re-derived cheaply.
    counts = keyed.where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    bucket = _range_buckets(counts, "_v", buckets)
    counts = counts.withColumn("_b", bucket)
    w = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_within", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    totals = counts.groupBy("_b").agg(F.sum("_c").alias("_bt"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_b", "_off")
    per_value = within.join(F.broadcast(offsets), "_b").select("_v", (F.col("_within") + F.col("_off")).alias(out))
    return keyed.join(per_value, "_v", "left").drop("_v")


def quintile_score(smaller: Column, total: Column) -> Column:
    """1 + floor(5 * smaller / total), as int."""
    return (F.lit(1) + F.floor(F.lit(5) * smaller / total)).cast("int")


def lower_median_by_group(df: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group.

    Values are first counted per ``(group, value)``, so a group's window only
    holds its distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group)))
    target = cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
    return target.groupBy(*group).agg(F.min(value).alias(out))


def running_total_by_key(df: DataFrame, key: str, time: str, tiebreak: str, amount: Column,
                         total_out: str = "running_total", number_out: str = "row_no") -> DataFrame:
    """Per key, rows in ``(time, tiebreak)`` order with the running sum of ``amount`` and the 1-based row number.

    Rows are chunked by calendar day of ``time``: sums inside a day come from a
    window over ``(key, day)``, and what earlier days contribute comes from a
    small per-``(key, day)`` table.
    """
    rows = df.withColumn("_day", F.to_date(F.col(time))).withColumn("_amt", amount)
    inner = Window.partitionBy(key, "_day").orderBy(time, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_sum", F.sum("_amt").over(inner)).withColumn(
        "_in_no", F.row_number().over(Window.partitionBy(key, "_day").orderBy(time, tiebreak)))
    days = df.withColumn("_day", F.to_date(F.col(time))).withColumn("_amt", amount).groupBy(key, "_day").agg(
        F.sum("_amt").alias("_d_sum"), F.count(F.lit(1)).alias("_d_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.coalesce(F.sum("_d_sum").over(before), F.lit(0.0)).alias("_p_sum"),
                       F.coalesce(F.sum("_d_n").over(before), F.lit(0)).alias("_p_n"))
    joined = rows.join(days, [key, "_day"], "left")
    return joined.withColumn(total_out, F.col("_in_sum") + F.col("_p_sum")).withColumn(
        number_out, (F.col("_in_no") + F.col("_p_n")).cast("int")).drop(
        "_day", "_amt", "_in_sum", "_in_no", "_p_sum", "_p_n")


def gaps_by_key(df: DataFrame, key: str, time: str) -> DataFrame:
    """Per key with at least two rows: row count, mean and largest gap in seconds between consecutive times.

    The mean gap telescopes to (last - first) / (n - 1); the largest gap is the
    larger of the gaps inside each calendar day and the gaps between a day's
    first time and the previous non-empty day's last time.
    """
    secs = df.select(key, F.unix_micros(F.col(time)).alias("_t"), F.to_date(F.col(time)).alias("_day"))
    w_in = Window.partitionBy(key, "_day").orderBy("_t")
    inner = secs.withColumn("_g", F.col("_t") - F.lag("_t").over(w_in)).groupBy(key).agg(
        F.max("_g").alias("_g_in"))
    days = secs.groupBy(key, "_day").agg(F.min("_t").alias("_d_min"), F.max("_t").alias("_d_max"),
                                         F.count(F.lit(1)).alias("_d_n"))
    w_days = Window.partitionBy(key).orderBy("_day")
    across = days.withColumn("_g", F.col("_d_min") - F.lag("_d_max").over(w_days)).groupBy(key).agg(
        F.max("_g").alias("_g_across"), F.sum("_d_n").alias("_n"), F.min("_d_min").alias("_first"),
        F.max("_d_max").alias("_last"))
    out = across.join(inner, key, "left").where(F.col("_n") >= 2)
    return out.select(
        key, F.col("_n").alias("rows"),
        ((F.col("_last") - F.col("_first")) / (F.col("_n") - 1) / 1e6).alias("mean_gap_seconds"),
        (F.greatest(F.coalesce("_g_in", F.lit(0)), F.coalesce("_g_across", F.lit(0))) / 1e6).alias(
            "max_gap_seconds"))
