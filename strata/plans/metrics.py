"""Customer, order and product metrics over the silver and gold tables.

Orders are silver orders (one row per order, its newest version).  Order
lines are taken from the orders' ``items`` arrays together with the order's
own columns, and matched to the catalogue there, so order-level attributes
(month, region) never need a join of lines back to orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import valid_day, valid_month, valid_timestamp
from strata.functions.numbers import read_integer, read_loose_decimal
from strata.functions.text import region_key, status_key
from strata.functions.weight import weight_rule
from strata.operators.ranking import (gaps_by_key, lower_median_by_group, quintile_score, running_total_by_key,
                                      strictly_smaller_count)
from strata.operators.relational import dedupe_latest, product_key
from strata.schemas import ITEM_FIELDS
from strata.session import materialize

ORDER_STATUSES = ("pending", "processing", "complete", "canceled", "closed", "holded")
#: A task forms pairs from about this many products in baskets.
BASKET_ROWS = 250_000


def order_lines(orders: DataFrame, order_columns=("code_customer_id", "date_create", "region_delivery")) -> DataFrame:
    """One row per order line with its order's key, ``item_pos`` and the listed order columns."""
    exploded = orders.select("code_order_id", *order_columns, F.posexplode("items").alias("_pos", "_item"))
    return exploded.select("code_order_id", *order_columns, (F.col("_pos") + 1).cast("int").alias("item_pos"),
                           *[F.col("_item")[f].alias(f) for f in ITEM_FIELDS])


def matched_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id names a catalogue product, with ``code_product_id``, name and grams."""
    catalogue = products.select("code_product_id", "product_name", "peso_em_g")
    keyed = lines.withColumn("code_product_id", product_key("product_id"))
    return keyed.join(catalogue, "code_product_id", "inner")


# ---------------------------------------------------------------- per customer

def customer_metrics(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    known = customer_history.select(F.col("id").alias("code_customer_id")).distinct().withColumn("known", F.lit(True))
    per = orders.where(F.col("code_customer_id").isNotNull()).groupBy("code_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("val_ordered").alias("value_ordered"),
        F.sum("val_paid").alias("value_paid"),
        F.min(valid_timestamp("date_create")).alias("first_order"),
        F.max(valid_timestamp("date_create")).alias("last_order"),
    )
    out = per.join(known, "code_customer_id", "left")
    return out.select("code_customer_id", F.coalesce("known", F.lit(False)).alias("known"), "orders",
                      "value_ordered", "value_paid", "first_order", "last_order")


def buyers(orders: DataFrame) -> DataFrame:
    """Orders with a customer and a valid creation time, as ``order_time``."""
    return orders.where(F.col("code_customer_id").isNotNull()).withColumn(
        "order_time", valid_timestamp("date_create")).where(F.col("order_time").isNotNull())


def customer_rfm(orders: DataFrame, as_of: str = "2024-10-01 00:00:00") -> DataFrame:
    from strata.functions.dates import timestamp_literal

    per = materialize(buyers(orders).groupBy("code_customer_id").agg(
        F.max("order_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("val_paid", F.lit(0.0))).alias("monetary")))
    n = F.lit(per.count())
    per = per.withColumn("recency_days", F.floor(
        (F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("_last")) / 86_400_000_000).cast("int"))
    per = strictly_smaller_count(per, "frequency", "_f_less")
    per = strictly_smaller_count(per, "monetary", "_m_less")
    per = strictly_smaller_count(per, "recency_days", "_r_more", descending=True)
    return per.select(
        "code_customer_id", "recency_days", "frequency", "monetary",
        quintile_score(F.col("_r_more"), n).alias("r_score"),
        quintile_score(F.col("_f_less"), n).alias("f_score"),
        quintile_score(F.col("_m_less"), n).alias("m_score"))


def top_customers(orders: DataFrame, k: int = 20) -> DataFrame:
    per = orders.where(F.col("code_customer_id").isNotNull()).groupBy("code_customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("val_paid").alias("value_paid")).where(
        F.col("value_paid").isNotNull() & (F.col("value_paid") != 0))
    return top_k_with_ties(per, "value_paid", k).select("code_customer_id", "orders", "value_paid", "rank")


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose value ranks in the top ``k`` (rank = 1 + rows strictly larger), ties at the boundary kept.

    The k-th largest value is found with a distributed top-k; only rows at or
    above it are ranked, so the ranking window holds k rows plus ties.
    """
    df = materialize(df)
    kth = df.orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_kth")).first()["_kth"]
    if kth is None:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    top = df.where(F.col(value) >= F.lit(kth))
    return top.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    # Months as integers (year * 12 + month - 1) keep every aggregation a hash aggregation.
    index = F.substring("date_create", 1, 4).cast("int") * 12 + F.substring("date_create", 6, 2).cast("int") - 1
    months = buyers(orders).select("code_customer_id", index.alias("m")).distinct()
    cohorts = months.groupBy("code_customer_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "code_customer_id").groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"))
    out = active.join(sizes, "c")
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return out.select(cohort_month.alias("cohort_month"), F.col("month_offset").cast("int").alias("month_offset"),
                      "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention"))


def running_customer_value(orders: DataFrame) -> DataFrame:
    rows = buyers(orders).select("code_customer_id", "code_order_id", "order_time", "val_paid")
    out = running_total_by_key(rows, "code_customer_id", "order_time", "code_order_id",
                               F.coalesce(F.col("val_paid"), F.lit(0.0)), "cumulative_paid", "order_no")
    return out.select("code_customer_id", "code_order_id", "order_time", "order_no", "cumulative_paid")


def days_between_orders(orders: DataFrame) -> DataFrame:
    gaps = gaps_by_key(buyers(orders).select("code_customer_id", "order_time"), "code_customer_id", "order_time")
    return gaps.select("code_customer_id", F.col("rows").alias("orders"),
                       (F.col("mean_gap_seconds") / 86400).alias("mean_gap_days"),
                       (F.col("max_gap_seconds") / 86400).alias("max_gap_days"))


# ---------------------------------------------------------------- per order

def order_metrics(orders: DataFrame) -> DataFrame:
    return orders.groupBy(valid_month("date_create").alias("order_month"), status_key("status").alias("status"),
                          region_key("region_delivery").alias("region_delivery")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("val_ordered").alias("value_ordered"),
        F.sum("val_paid").alias("value_paid"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    dated = orders.withColumn("day", valid_day("date_create")).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("val_ordered"), F.lit(0.0)).alias("value_ordered"),
        F.coalesce(F.sum("val_paid"), F.lit(0.0)).alias("value_paid"),
        F.count(F.when(status_key("status") == "canceled", 1)).alias("canceled"))


def region_month_rollup(orders: DataFrame) -> DataFrame:
    keyed = orders.select(region_key("region_delivery").alias("region_delivery"),
                          valid_month("date_create").alias("order_month"), "val_ordered")
    rolled = keyed.rollup("region_delivery", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("val_ordered").alias("value_ordered"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "region_month").when(F.col("_gid") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region_delivery", "order_month", "orders", "value_ordered")


def status_pivot_by_month(orders: DataFrame) -> DataFrame:
    keyed = orders.select(valid_month("date_create").alias("order_month"), status_key("status").alias("_s"))
    counts = [F.count(F.when(F.col("_s") == s, 1)).alias(s) for s in ORDER_STATUSES]
    other = F.count(F.when(F.col("_s").isNull() | ~F.col("_s").isin(*ORDER_STATUSES), 1)).alias("other")
    return keyed.groupBy("order_month").agg(*counts, other, F.count(F.lit(1)).alias("orders"))


def delivery_time_by_region(orders: DataFrame) -> DataFrame:
    created, delivered = valid_timestamp("date_create"), valid_timestamp("date_delivered")
    timed = orders.select(region_key("region_delivery").alias("region_delivery"),
                          ((F.unix_micros(delivered) - F.unix_micros(created)) / 3.6e9).alias("hours"))
    timed = timed.where(F.col("hours").isNotNull() & (F.col("hours") >= 0))
    stats = timed.groupBy("region_delivery").agg(F.count(F.lit(1)).alias("delivered"),
                                                 F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    median = lower_median_by_group(timed, ["region_delivery"], "hours", "median_hours")
    out = stats.join(median, stats["region_delivery"].eqNullSafe(median["region_delivery"]), "left")
    return out.select(stats["region_delivery"], "delivered", "mean_hours", "median_hours", "max_hours")


def order_value_reconciliation(orders: DataFrame) -> DataFrame:
    with_items = orders.where(F.col("items").isNotNull())

    def price(e):
        return read_loose_decimal(e["base_price"])

    def qty(e):
        return read_loose_decimal(e["qty_ordered"])

    readable = F.filter("items", lambda e: price(e).isNotNull() & qty(e).isNotNull())
    total = F.aggregate(readable, F.lit(0.0), lambda acc, e: acc + price(e) * qty(e))
    unreadable = F.size(F.filter("items", lambda e: price(e).isNull() | qty(e).isNull()))
    return with_items.select("code_order_id", "val_ordered", total.alias("items_total"),
                             (F.col("val_ordered") - total).alias("difference"),
                             unreadable.cast("int").alias("unreadable_lines"))


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    return orders.where(F.col("code_customer_id").isNotNull()).groupBy(
        valid_month("date_create").alias("order_month")).agg(
        F.approx_count_distinct("code_customer_id", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    valued = orders.where(F.col("val_ordered").isNotNull()).select(
        region_key("region_delivery").alias("region_delivery"), "val_ordered")
    q = F.percentile_approx("val_ordered", [0.5, 0.9, 0.99], accuracy)
    agg = valued.groupBy("region_delivery").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("region_delivery", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def sample_orders_by_region(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order kept with probability ``fraction``, decided by a seeded hash of its key.

    The choice depends only on the seed and the order key, so it is the same
    whatever the partitioning or the order rows arrive in.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("code_order_id")), 11) / F.lit(float(2 ** 53))
    return orders.where(u < fraction).select("code_order_id", region_key("region_delivery").alias("region_delivery"))


# ---------------------------------------------------------------- per product

def _qty(c: str) -> Column:
    return read_loose_decimal(c)


def product_metrics(lines: DataFrame) -> DataFrame:
    """``lines`` are matched order lines (see ``matched_lines``)."""
    price, invoiced = _qty("base_price"), _qty("qty_invoiced")
    # One catalogue row per product, so its name is fixed by the key; grouping by both keeps a hash aggregate.
    return lines.groupBy("code_product_id", "product_name").agg(
        F.coalesce(F.sum(_qty("qty_ordered")), F.lit(0.0)).alias("units_ordered"),
        F.coalesce(F.sum(invoiced), F.lit(0.0)).alias("units_invoiced"),
        F.coalesce(F.sum(_qty("qty_canceled")), F.lit(0.0)).alias("units_canceled"),
        F.sum(price * invoiced).alias("revenue"),
        F.sum(F.col("peso_em_g") * invoiced).alias("grams_invoiced"))


def cancellation_rate_by_product(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("code_product_id").agg(
        F.coalesce(F.sum(_qty("qty_ordered")), F.lit(0.0)).alias("units_ordered"),
        F.coalesce(F.sum(_qty("qty_canceled")), F.lit(0.0)).alias("units_canceled"))
    return per.withColumn("cancel_rate", F.when(F.col("units_ordered") != 0,
                                                F.col("units_canceled") / F.col("units_ordered")))


def top_products_per_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """``lines`` are matched order lines carrying ``date_create``."""
    monthly = lines.withColumn("order_month", valid_month("date_create")).where(
        F.col("order_month").isNotNull()).groupBy("order_month", "code_product_id").agg(
        F.sum(_qty("qty_invoiced")).alias("units_invoiced")).where(
        F.col("units_invoiced").isNotNull() & (F.col("units_invoiced") != 0))
    ranked = monthly.withColumn("rank", F.rank().over(
        Window.partitionBy("order_month").orderBy(F.col("units_invoiced").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def weight_shipped_by_region(lines: DataFrame) -> DataFrame:
    return lines.groupBy(region_key("region_delivery").alias("region_delivery"),
                         valid_month("date_create").alias("order_month")).agg(
        F.sum(F.col("peso_em_g") * _qty("qty_invoiced")).alias("grams"), F.count(F.lit(1)).alias("lines"))


def price_history(lines: DataFrame) -> DataFrame:
    """``lines`` are order lines (matched or not) carrying ``date_create``.

    The last price is the one on the line whose order was created last, ties by
    the greater order key, then the greater line position.  A group's lines all
    lie in one month, so the rest of their time, order key and position fit one
    decimal, and a single hash aggregation finds the last price with the others.
    """
    # Day, hour, minute and second of a valid time as one number, which sorts like the time.
    time = F.regexp_replace(F.substring("date_create", 9, 11), r"\D", "").try_cast("decimal(8,0)")
    priced = lines.select(read_integer("product_id").alias("product_id"), _qty("base_price").alias("price"),
                          valid_month("date_create").alias("month"), time.alias("_time"), "code_order_id", "item_pos")
    priced = priced.where(F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("month").isNotNull())
    # Order keys are 64-bit and positions 32-bit integers.
    by_order = F.col("_time") * F.lit(Decimal(1 << 64)) + F.col("code_order_id").cast("decimal(20,0)")
    packed = by_order * F.lit(1 << 31).cast("decimal(10,0)") + F.col("item_pos")
    return priced.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.max_by("price", packed).alias("last_price"))


def basket_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with confidence and lift.

    A pair can only reach ``min_orders`` baskets if each product does, so
    baskets are first reduced to their frequent products; pairs are then
    formed inside each order (a basket holds at most its order's lines).  A
    task's memory follows the pairs it forms, not the bytes it reads, so the
    number of tasks that form pairs follows the counted products in baskets.
    """
    baskets = materialize(lines.select("code_order_id", "code_product_id").distinct())
    tasks = baskets.count() // BASKET_ROWS + 1
    n_baskets = baskets.select("code_order_id").distinct().count()
    support = baskets.groupBy("code_product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("code_product_id"), "code_product_id").repartition(tasks, "code_order_id")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.code_order_id") == F.col("b.code_order_id")) &
                   (F.col("a.code_product_id") < F.col("b.code_product_id"))).select(
        F.col("a.code_product_id").alias("product_a"), F.col("b.code_product_id").alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")).where(
        F.col("orders_both") >= min_orders)
    sa = frequent.select(F.col("code_product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = frequent.select(F.col("code_product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = counted.join(sa, "product_a").join(sb, "product_b")
    return out.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                      (F.col("orders_both") / F.col("orders_a")).alias("confidence_ab"),
                      (F.col("orders_both") * F.lit(float(n_baskets)) /
                       (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def approx_heavy_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product ids on at least ``min_share`` of order lines, with their line counts.

    Counting per id is an ordinary partial aggregation, so the counts are
    exact and no sketch is needed.
    """
    ids = items.where(F.col("product_id").isNotNull()).select(F.trim("product_id").alias("product_id"))
    counts = materialize(ids.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.agg(F.sum("est_lines").alias("t")).first()["t"] or 0
    return counts.where(F.col("est_lines") >= F.lit(min_share * total))


def product_size_audit(products: DataFrame) -> DataFrame:
    # The rule is judged on the raw size; silver sizes are already cleaned, which the rules do first anyway.
    return products.groupBy(weight_rule("product_size").alias("rule")).agg(
        F.count(F.lit(1)).alias("products"), F.count(F.when(F.col("peso_em_g") == 0, 1)).alias("zero_weight"),
        F.sum("peso_em_g").alias("total_grams"))


def catalogue_price_changes(catalogue_rows: DataFrame) -> DataFrame:
    """Per product and catalogue file: its list price there, the price in its previous file, and the change.

    ``catalogue_rows`` are accepted catalogue lines (``source_file``, ``line_no``,
    ``code_product_id``, ``list_price`` text).  A product listed twice in one file
    takes its last line there; prices are read like line prices (decimal comma
    accepted).  The window is per product over its files, so it holds one row
    per file that lists the product.
    """
    per_file = dedupe_latest(
        catalogue_rows.where(F.col("code_product_id").isNotNull()).select(
            "code_product_id", "source_file", "line_no", "list_price"),
        ["code_product_id", "source_file"], ["line_no"])
    priced = per_file.select("code_product_id", F.col("source_file").alias("file_name"),
                             read_loose_decimal("list_price").alias("list_price"))
    w = Window.partitionBy("code_product_id").orderBy("file_name")
    out = priced.withColumn("previous_price", F.lag("list_price").over(w))
    return out.withColumn("change", F.col("list_price") - F.col("previous_price"))


def order_cycle_times(orders: DataFrame) -> DataFrame:
    """Per delivery region, creation month and final status (canceled or complete): hours to the last update.

    ``orders`` carry their load time.  They need valid creation and update
    times, with the update neither before creation nor after the load, as a
    date far in the future says nothing.  The median is the lower median, found from per-value counts so
    a large region never lands in one task.
    """
    status = status_key("status")
    timed = orders.where(status.isin("canceled", "complete") & (valid_timestamp("date_update") <= F.col("datalog"))).select(
        region_key("region_delivery").alias("region_delivery"), valid_month("date_create").alias("order_month"),
        status.alias("status"),
        ((F.unix_micros(valid_timestamp("date_update")) - F.unix_micros(valid_timestamp("date_create"))) / 3.6e9)
        .alias("hours")).where(F.col("hours").isNotNull() & (F.col("hours") >= 0))
    keys = ["region_delivery", "order_month", "status"]
    stats = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"),
                                     F.max("hours").alias("max_hours"))
    median = lower_median_by_group(timed, keys, "hours", "median_hours")
    cond = [stats[k].eqNullSafe(median[k]) for k in keys]
    out = stats.join(median, cond[0] & cond[1] & cond[2], "left")
    return out.select(*[stats[k] for k in keys], "orders", "mean_hours", "median_hours", "max_hours")
