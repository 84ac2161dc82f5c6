"""Bronze landing: every row carries the run time, the descriptor and the run date's partitions."""

import datetime as dt

from pyspark.sql import functions as F

from strata.jobs import layer_jobs
from tests.conftest import data_dir


def test_bronze_orders_metadata_and_rerun(spark):
    src = data_dir("sf0.01")
    first = layer_jobs.bronze_orders_job(spark, src, run_ts="2025-02-03 04:05:06")
    rows = first.withColumn("_micros", F.unix_micros("datalog")).collect()
    expected = int(dt.datetime(2025, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert rows and {r["_micros"] for r in rows} == {expected}
    assert {(r["year_partition"], r["month_partition"], r["day_partition"]) for r in rows} == {("2025", "02", "03")}
    assert {tuple(r["table_infos"]) for r in rows} == {
        ("code_order_id", "datalog", "year_partition,month_partition,day_partition")}
    again = layer_jobs.bronze_orders_job(spark, src, run_ts="2025-02-03 04:05:06")
    as_json = lambda df: sorted(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())
    assert as_json(first) == as_json(again)


def test_bronze_customers_and_products_keep_text(spark):
    src = data_dir("odd")
    customers = layer_jobs.bronze_customers_job(spark, src).collect()
    assert customers and all(r["table_infos"]["table_pk"] == "id" for r in customers)
    products = layer_jobs.bronze_products_job(spark, src).collect()
    assert products and all(r["table_infos"]["table_pk"] == "code_product_id" for r in products)
    assert any(r["list_price"] is not None and "," in r["list_price"] for r in products)
