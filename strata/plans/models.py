"""Models over the silver orders: customer segments, cancellation risk and product demand.

Training runs on Spark: features are DataFrame expressions, the estimators
are Spark ML's, and the k-means refinement is a loop of grouped
aggregations whose only driver-side state is the k centres.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import valid_month, valid_timestamp
from strata.functions.numbers import read_loose_decimal
from strata.functions.text import region_key, status_key
from strata.plans.metrics import buyers, matched_lines, order_lines
from strata.session import materialize, usable_checkpoint_dir


# ---------------------------------------------------------------- segments

def rfm_features(orders: DataFrame, as_of: str = "2024-10-01 00:00:00") -> DataFrame:
    """Standardised ln(1+frequency), ln(1+monetary) and recency days per buying customer."""
    from strata.functions.dates import timestamp_literal

    per = buyers(orders).groupBy("code_customer_id").agg(
        F.max("order_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("val_paid", F.lit(0.0))).alias("monetary"))
    raw = materialize(per.select("code_customer_id",
                     F.log1p("frequency").alias("f1"), F.log1p("monetary").alias("f2"),
                     F.floor((F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("_last")) / 86_400_000_000)
                     .cast("double").alias("f3")))
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("f1", "f2", "f3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("f1", "f2", "f3")]).first()
    cols = []
    for c in ("f1", "f2", "f3"):
        mean, std = stats[f"m{c}"], stats[f"s{c}"]
        cols.append((F.lit(0.0) if not std else (F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return raw.select("code_customer_id", *cols)


def _nearest(centres: list[list[float]]):
    dist = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(("f1", "f2", "f3"), centre)) for centre in centres]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        best = F.when(dist[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dist[i])
    return best


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """``(code_customer_id, segment)`` at a fixed point of Lloyd's iteration.

    Spark ML's k-means|| picks the starting centres; rounds of "assign to the
    nearest centre, move each centre to its members' mean" then repeat until
    no assignment changes, so every customer is nearest its own segment's
    mean.  A segment left empty is restarted at the point farthest from its
    centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = features.persist()
    vectors = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="v").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50).fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = data.withColumn("segment", _nearest(centres))
    checkpointing = usable_checkpoint_dir(features.sparkSession) is not None
    for round_no in range(max_rounds):
        means = {r["segment"]: [r["f1"], r["f2"], r["f3"]] for r in
                 assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in ("f1", "f2", "f3")]).collect()}
        for s in range(k):
            if s not in means:
                far = assigned.orderBy(F.desc(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(
                    ("f1", "f2", "f3"), centres[s])))).first()
                means[s] = [far["f1"], far["f2"], far["f3"]]
        centres = [means[s] for s in range(k)]
        moved = data.withColumn("segment", _nearest(centres))
        moved = moved.checkpoint() if checkpointing and round_no % 5 == 4 else moved.persist()
        changed = moved.join(assigned.select("code_customer_id", F.col("segment").alias("_old")),
                             "code_customer_id").where(F.col("segment") != F.col("_old")).limit(1).count()
        assigned = moved
        if changed == 0 and len(means) == k:
            break
    else:
        raise RuntimeError(f"customers still change segment after {max_rounds} rounds")
    return assigned.select("code_customer_id", F.col("segment").cast("int").alias("segment"))


# ---------------------------------------------------------------- cancellation risk

TERMINAL = ("complete", "closed", "canceled")


def order_features(orders: DataFrame) -> DataFrame:
    """Facts known when an order is placed, one row per order with a final status."""
    final = orders.withColumn("_status", status_key("status")).where(F.col("_status").isin(*TERMINAL))
    qty = F.aggregate(F.coalesce("items", F.array()), F.lit(0.0),
                      lambda acc, e: acc + F.coalesce(read_loose_decimal(e["qty_ordered"]), F.lit(0.0)))
    created = valid_timestamp("date_create")
    return final.select(
        "code_order_id", "code_customer_id", "items",
        (F.col("_status") == "canceled").alias("label"),
        F.log1p(F.greatest(F.coalesce("val_ordered", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.col("val_ordered").isNull().cast("double").alias("value_missing"),
        F.coalesce(F.size("items"), F.lit(0)).cast("double").alias("lines"),
        F.least(F.coalesce(F.size("items"), F.lit(0)), F.lit(12)).cast("string").alias("line_bucket"),
        F.log1p(F.greatest(qty, F.lit(0.0))).alias("log_qty"),
        F.coalesce(region_key("region_delivery"), F.lit("?")).alias("region"),
        F.coalesce(F.hour(created), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(created), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.month(created), F.lit(0)).cast("double").alias("month"),
        F.coalesce((F.col("code_customer_id") == 100).cast("double"), F.lit(0.0)).alias("marketplace"),
        F.col("code_customer_id").isNull().cast("double").alias("no_customer"))


def cancellation_scores(orders: DataFrame, holdout: int = 5) -> DataFrame:
    """Logistic regression trained on orders whose id is not a multiple of ``holdout``; scores the rest.

    Features are the delivery region, the number of lines (as categories, so
    a step in risk at some basket size is captured) and the order value.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = order_features(orders).withColumn("y", F.col("label").cast("double"))
    is_test = (F.col("code_order_id") % holdout) == 0
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["region", "line_bucket"], outputCols=["region_ix", "line_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_ix", "line_ix"], outputCols=["region_vec", "line_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["log_value", "value_missing", "region_vec", "line_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(data.where(~is_test))
    scored = model.transform(data.where(is_test))
    return scored.select("code_order_id", "label", vector_to_array("probability")[1].alias("p_canceled"))


# ---------------------------------------------------------------- demand

def monthly_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    lines = matched_lines(order_lines(orders), products)
    monthly = lines.withColumn("order_month", valid_month("date_create")).where(F.col("order_month").isNotNull())
    return monthly.groupBy("code_product_id", "order_month").agg(
        F.coalesce(F.sum(read_loose_decimal("qty_invoiced")), F.lit(0.0)).alias("units"))


def _month_index(month_col) -> F.Column:
    return (F.substring(month_col, 1, 4).cast("int") * 12 + F.substring(month_col, 6, 2).cast("int") - 1)


def demand_forecast(orders: DataFrame, products: DataFrame, last_history: str = "2024-06",
                    horizon=("2024-07", "2024-08"), window: int = 3) -> DataFrame:
    """Forecast units per product for the target months as the mean of its last ``window`` history months.

    Months without lines count as 0.  Averaging the recent months damps the
    month-to-month noise that a last-month forecast carries in full.
    """
    units = monthly_units(orders, products).withColumn("_m", _month_index(F.col("order_month")))
    last = int(last_history[:4]) * 12 + int(last_history[5:7]) - 1
    history = units.where(F.col("_m") <= last)
    active = history.where(F.col("units") > 0).select("code_product_id").distinct()
    recent = history.where(F.col("_m") > last - window).groupBy("code_product_id").agg(
        (F.sum("units") / F.lit(float(window))).alias("forecast"))
    targets = active.select("code_product_id", F.explode(F.array(*[F.lit(m) for m in horizon])).alias("order_month"))
    actual = units.where(F.col("order_month").isin(*horizon)).select("code_product_id", "order_month",
                                                                      F.col("units").alias("actual"))
    out = targets.join(recent, "code_product_id", "left").join(actual, ["code_product_id", "order_month"], "left")
    return out.select("code_product_id", "order_month", F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
                      F.coalesce("actual", F.lit(0.0)).alias("actual"))
