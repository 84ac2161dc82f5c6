"""Model jobs: customer segments, cancellation scores and demand forecasts over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.layer_jobs import _silver_products
from strata.jobs.refresh import Inputs
from strata.plans import layers, models


def _orders(spark, data_dir):
    return layers.silver_orders(Inputs(spark, data_dir)("order_feed"))


def customer_segments_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kmeans_segments(models.rfm_features(_orders(spark, data_dir)), k=4)


def cancellation_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_scores(_orders(spark, data_dir))


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.demand_forecast(_orders(spark, data_dir), _silver_products(spark, data_dir))
