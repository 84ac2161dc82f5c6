"""Quality bounds of the models and approximate reports on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from strata.jobs import model_jobs, report_jobs
from strata.plans import layers, metrics
from tests.conftest import data_dir

SF = data_dir("sf0.01")


@pytest.fixture(scope="module")
def orders(spark):
    return layers.silver_orders(spark.read.parquet(f"{SF}/order_feed.parquet"))


def _auc(pairs):
    ranked = sorted(pairs, key=lambda p: p[1])
    pos = sum(1 for y, _ in pairs if y)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][1] == ranked[i][1]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for y, _ in ranked[i:j] if y)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_cancellation_classifier_quality(spark):
    rows = model_jobs.cancellation_classifier_job(spark, SF).collect()
    assert all(r["code_order_id"] % 5 == 0 and 0 <= r["p_canceled"] <= 1 for r in rows)
    pairs = [(r["label"], r["p_canceled"]) for r in rows]
    assert _auc(pairs) >= 0.62
    assert abs(sum(p for _, p in pairs) / len(pairs) - sum(y for y, _ in pairs) / len(pairs)) <= 0.02


def test_kmeans_is_a_fixed_point(spark, orders):
    from strata.plans.models import kmeans_segments, rfm_features

    feats = rfm_features(orders)
    seg = kmeans_segments(feats).join(feats, "code_customer_id").collect()
    groups = {}
    for r in seg:
        groups.setdefault(r["segment"], []).append((r["f1"], r["f2"], r["f3"]))
    assert sorted(groups) == [0, 1, 2, 3]
    centres = {s: tuple(sum(c) / len(v) for c in zip(*v)) for s, v in groups.items()}
    for r in seg:
        x = (r["f1"], r["f2"], r["f3"])
        own = sum((a - b) ** 2 for a, b in zip(x, centres[r["segment"]]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(x, c)) + 1e-9 for c in centres.values())


def test_forecast_beats_last_month(spark, orders):
    from strata.jobs.layer_jobs import _silver_products
    from strata.plans.models import monthly_units

    fc = model_jobs.product_demand_forecast_job(spark, SF).collect()
    last = {r["code_product_id"]: r["units"] for r in
            monthly_units(orders, _silver_products(spark, SF)).where("order_month = '2024-06'").collect()}
    actual = sum(r["actual"] for r in fc)
    model = sum(abs(r["forecast"] - r["actual"]) for r in fc) / actual
    naive = sum(abs(last.get(r["code_product_id"], 0.0) - r["actual"]) for r in fc) / actual
    assert all(r["forecast"] >= 0 for r in fc) and model <= naive


def test_approx_distinct_within_five_percent(spark, orders):
    approx = {r["order_month"]: r for r in metrics.approx_distinct_customers(orders).collect()}
    exact = orders.where("code_customer_id is not null").groupBy(
        metrics.valid_month("date_create").alias("m")).agg(F.count_distinct("code_customer_id").alias("n"),
                                                           F.count(F.lit(1)).alias("o")).collect()
    for r in exact:
        assert abs(approx[r["m"]]["approx_customers"] - r["n"]) <= 0.05 * r["n"]
        assert approx[r["m"]]["orders"] == r["o"]


def test_quantiles_within_rank_error(spark, orders):
    out = metrics.approx_order_value_quantiles(orders).collect()
    values = orders.where("val_ordered is not null").select(
        metrics.region_key("region_delivery").alias("r"), "val_ordered").collect()
    by_region = {}
    for v in values:
        by_region.setdefault(v["r"], []).append(v["val_ordered"])
    for r in out:
        vals = by_region[r["region_delivery"]]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * len(vals)
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * len(vals)


def test_heavy_products_and_sample(spark, orders):
    items = layers.silver_order_items(orders)
    heavy = {r["product_id"]: r["est_lines"] for r in metrics.approx_heavy_products(items).collect()}
    counts = {r["p"]: r["n"] for r in items.where("product_id is not null").groupBy(
        F.trim("product_id").alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert abs(heavy[p] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert p not in heavy
    a = metrics.sample_orders_by_region(orders.repartition(3), seed=9).collect()
    b = metrics.sample_orders_by_region(orders.repartition(5, "status"), seed=9).collect()
    assert sorted(a) == sorted(b) and len({r["code_order_id"] for r in a}) == len(a)
    strata_n = {r["r"]: r["n"] for r in orders.groupBy(metrics.region_key("region_delivery").alias("r")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for region, n in strata_n.items():
        c = sum(1 for r in a if r["region_delivery"] == region)
        assert abs(c - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_top_customers_keeps_ties(spark, orders):
    out = report_jobs.top_customers_job(spark, SF).collect()
    assert max(r["rank"] for r in out) <= 20 and len(out) >= 20
