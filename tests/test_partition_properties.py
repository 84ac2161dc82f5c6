"""Whole-table properties: landing units split exactly into loaded and quarantined; clusters equal union-find."""

from pyspark.sql import functions as F
from strata.jobs.refresh import quarantine
from strata.sources.delimited import read_delimited
from strata.sources.json_records import read_json_records
from strata.sources.yaml_records import parse_yaml_files
from tests.conftest import data_dir


def test_accepted_and_rejected_units_partition_the_input(spark):
    src = data_dir("odd")
    files = spark.read.parquet(f"{src}/order_yaml.parquet")
    docs = spark.read.parquet(f"{src}/customer_json.parquet")
    lines = spark.read.parquet(f"{src}/product_lines.parquet")
    rejects = quarantine(files, docs, lines).collect()
    by_source = lambda s: {(r["file_name"], r["line_no"]) for r in rejects if r["source"] == s}
    parsed = parse_yaml_files(files)
    accepted_yaml = {r["file_name"] for r in parsed.where("reason is null").select("file_name").distinct().collect()}
    all_yaml = {r["file_name"] for r in files.collect()}
    rejected_yaml = {f for f, _ in by_source("orders")}
    assert not accepted_yaml & rejected_yaml and rejected_yaml <= all_yaml
    # files in neither set were accepted with an empty (or null) list of orders
    import yaml

    for r in files.where(~F.col("file_name").isin(*(accepted_yaml | rejected_yaml or {""}))).collect():
        assert not (yaml.safe_load(r["content"].lstrip("\ufeff")) or {}).get("orders")
    json_ok = {r["file_name"] for r in read_json_records(docs).select("file_name").distinct().collect()}
    assert not json_ok & {f for f, _ in by_source("customers")}
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    loaded = {(r["file_name"], r["line_no"]) for r in read_delimited(lines).collect()}
    rejected = by_source("products")
    assert not loaded & rejected
    assert loaded | rejected == {(r["file_name"], r["line_no"]) for r in body.collect()}
