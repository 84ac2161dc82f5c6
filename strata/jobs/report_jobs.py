"""Report jobs over a data folder: metrics, quality checks and history analyses.

Each job derives the silver frames it needs from the input tables in the
same plan, so Catalyst prunes every scan to the columns the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.layer_jobs import _silver_products
from strata.jobs.refresh import DEFAULT_RUN_TS, Inputs
from strata.plans import layers, metrics, quality


def _orders(spark, data_dir, items: bool = False) -> DataFrame:
    """The newest orders; ``items`` for reports that read their lines."""
    return layers.silver_orders(Inputs(spark, data_dir)("order_feed"), items)


def _matched(spark, data_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    lines = metrics.order_lines(_orders(spark, data_dir, items=True))
    return metrics.matched_lines(lines, _silver_products(spark, data_dir, run_ts))


def customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_metrics(_orders(spark, data_dir), Inputs(spark, data_dir)("customer_feed"))


def order_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_metrics(_orders(spark, data_dir))


def product_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_metrics(_matched(spark, data_dir))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_revenue(_orders(spark, data_dir))


def region_month_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.region_month_rollup(_orders(spark, data_dir))


def top_products_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_products_per_month(_matched(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_customers(_orders(spark, data_dir))


def order_value_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_value_reconciliation(_orders(spark, data_dir, items=True))


def cancellation_rate_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cancellation_rate_by_product(_matched(spark, data_dir))


def weight_shipped_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weight_shipped_by_region(_matched(spark, data_dir))


def status_pivot_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.status_pivot_by_month(_orders(spark, data_dir))


def delivery_time_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delivery_time_by_region(_orders(spark, data_dir))


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_history(metrics.order_lines(_orders(spark, data_dir, items=True)))


def basket_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.basket_pairs(_matched(spark, data_dir), min_orders=5)


def product_size_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_size_audit(_silver_products(spark, data_dir))


def customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_rfm(_orders(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_retention(_orders(spark, data_dir))


def running_customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.running_customer_value(_orders(spark, data_dir))


def days_between_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.days_between_orders(_orders(spark, data_dir))


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_distinct_customers(_orders(spark, data_dir))


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_order_value_quantiles(_orders(spark, data_dir))


def approx_heavy_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_heavy_products(layers.silver_order_items(_orders(spark, data_dir, items=True)))


def sample_orders_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sample_orders_by_region(_orders(spark, data_dir), fraction=0.01, seed=42)


# ---------------------------------------------------------------- quality

def orphan_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    items = layers.silver_order_items(_orders(spark, data_dir, items=True))
    return quality.orphan_order_lines(items, _silver_products(spark, data_dir))


def orders_without_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orders_without_customer(_orders(spark, data_dir), Inputs(spark, data_dir)("customer_feed"))


def customers_without_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = layers.latest_customers(Inputs(spark, data_dir)("customer_feed"))
    return quality.customers_without_orders(latest, _orders(spark, data_dir))


def shared_taxvat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_taxvat(layers.latest_customers(Inputs(spark, data_dir)("customer_feed")))


def email_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.email_duplicates(layers.latest_customers(Inputs(spark, data_dir)("customer_feed")))


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coerce_numeric(layers.silver_order_items(_orders(spark, data_dir, items=True)))


def clean_identifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_identifier(layers.silver_order_items(_orders(spark, data_dir, items=True)))


def invalid_date_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return quality.invalid_date_report(inputs("order_feed"), inputs("customer_feed"))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(Inputs(spark, data_dir)("order_feed"))


def duplicate_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return quality.duplicate_load_report(inputs("order_feed"), inputs("customer_feed"))


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_audit(Inputs(spark, data_dir)("order_feed"))


def order_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_status_changes(Inputs(spark, data_dir)("order_feed"))


def late_loaded_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_loaded_orders(Inputs(spark, data_dir)("order_feed"))


def customer_versions_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.jobs.layer_jobs import _stored

    history = quality.customer_versions_scd2(Inputs(spark, data_dir)("customer_feed"))
    return _stored(spark, "customer_versions", history, data_dir=data_dir)


def catalogue_price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price of every product in every catalogue file, against its previous file."""
    from strata.sources.delimited import read_delimited

    lines = read_delimited(Inputs(spark, data_dir)("product_lines")).withColumnRenamed("file_name", "source_file")
    return metrics.catalogue_price_changes(lines)


def order_cycle_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to last update of canceled and completed orders, per region and month."""
    return metrics.order_cycle_times(layers.latest_orders(Inputs(spark, data_dir)("order_feed"), items=False))
