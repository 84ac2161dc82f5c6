"""Tables by name: switched whole, typed as stored, and loaded from a folder of landing files made up for the test."""

import os

import pytest

from strata.jobs import layer_jobs
from tests.conftest import data_dir


def test_published_tables_and_their_dictionary(spark):
    found = {(r["table_name"], r["column_name"]): r for r in layer_jobs.publish_tables_job(spark, data_dir("sf0.001")).collect()}
    assert {name for name, _ in found} == set(layer_jobs.PUBLISHED)
    assert found["order", "items"]["data_type"].startswith("array<struct<base_price:string,item_id:string,")
    assert found["order", "month_partition"]["data_type"] == "string" and found["order", "val_paid"]["data_type"] == "double"
    assert found["order", "items"]["rows"] == spark.sql("SELECT * FROM context_layer.`order`").count() > 0
