"""Physical plans: Python only where YAML is parsed, no cartesian products, pruned scans."""

import re

import pytest

from strata.jobs import layer_jobs, report_jobs
from strata.plans import layers, metrics
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s: layer_jobs.gold_order_items_products_frame(s, SF),
    lambda s: layers.gold_order_customers(layers.silver_orders(s.read.parquet(f"{SF}/order_feed.parquet")),
                                          layers.silver_customers(s.read.parquet(f"{SF}/customer_feed.parquet"))),
    lambda s: report_jobs.customer_metrics_job(s, SF),
    lambda s: report_jobs.weight_shipped_by_region_job(s, SF),
    lambda s: report_jobs.running_customer_value_job(s, SF),
])
def test_no_python_and_no_cartesian(spark, build):
    plan = _plan(build(spark))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = report_jobs.order_metrics_job(spark, SF)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "items" not in scan and "source_file" not in scan


def test_silver_orders_limits_groups_before_the_shuffle(spark):
    plan = _plan(layers.silver_orders(spark.read.parquet(f"{SF}/order_feed.parquet")))
    assert "WindowGroupLimit" in plan


def test_price_history_reads_each_line_once(spark):
    lines = spark.createDataFrame([
        ("7", "1,5", "2024-01-31 23:59:59", 1, 1), ("7", "9", "2024-01-02 00:00:00", 99, 9), ("7", "2.5", "2024-01-31 23:59:59", 2 ** 62, 1),
        ("7", "4", "2024-01-31 23:59:59", 2 ** 62, 2), ("7", "3", "2024-02-01 00:00:00", 5, 1), ("7", "8", "2024-02-31 00:00:00", 6, 1),
        ("7z", "8", "2024-01-31 23:59:59", 6, 1), ("7", None, "2024-01-31 23:59:59", 2 ** 62, 3),
    ], "product_id string, base_price string, date_create string, code_order_id long, item_pos int")
    found = metrics.price_history(lines)
    assert sorted(map(tuple, found.collect())) == [(7, "2024-01", 4, 1.5, 9.0, 4.0), (7, "2024-02", 1, 3.0, 3.0, 3.0)]
    plan = _plan(found)
    assert "Join" not in plan and "SortAggregate" not in plan


def test_tasks_that_form_pairs_follow_the_baskets(spark, monkeypatch):
    monkeypatch.setattr(metrics, "BASKET_ROWS", 1)
    rows = [(order, product) for order in range(5) for product in (1, 2, 1)] + [(9, 1), (9, 3)]
    found = metrics.basket_pairs(spark.createDataFrame(rows, "code_order_id long, code_product_id long"))
    assert [tuple(r)[:5] for r in found.collect()] == [(1, 2, 5, 6, 5)]
    assert re.search(r"hashpartitioning\(code_order_id#\d+L, 13\), REPARTITION_BY_NUM", _plan(found))
